"""A type check before a load: which values of a table do not fit the types expected of its columns.

The check works on any table.  Expected types are written as in SQL, with ``varchar(n)`` for text of
limited length, and columns may be nested (``user.id``).  A path through an array, such as
``labels.id``, stands for every element.  All columns are counted in one pass, and a value that does
not fit never fails the job.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse.functions.time import parse_time

#: The whole-number types, by all their SQL names.
WHOLE_TYPES = {"tinyint", "byte", "smallint", "short", "int", "integer", "bigint", "long"}

_LIMITED_TEXT = re.compile(r"(?:var)?char\((\d+)\)")


def _field_of_each(elements: Column, name: str) -> Column:
    return F.transform(elements, lambda e: e.getField(name))


def column_at(schema: T.StructType, path: str) -> tuple[Column, T.DataType, bool]:
    """The column at a dotted path, its type, and whether it holds one value per array element.

    A field name that itself contains dots is found too.  An unknown path raises ``ValueError``.
    """
    column, kind, many = None, schema, False
    rest = path
    while rest:
        if isinstance(kind, T.ArrayType):
            column = F.flatten(column) if many else column
            kind, many = kind.elementType, True
            continue
        names = kind.names if isinstance(kind, T.StructType) else []
        name = max((n for n in names if rest == n or rest.startswith(n + ".")), key=len, default=None)
        if name is None:
            raise ValueError(f"no column {path!r}")
        if column is None:
            column = F.col("`" + name.replace("`", "``") + "`")
        elif many:
            column = _field_of_each(column, name)
        else:
            column = column.getField(name)
        kind, rest = kind[name].dataType, rest[len(name) + 1 :]
    return column, kind, many


def fits(value: Column, kind: T.DataType, expected: str) -> Column:
    """Whether a value of type ``kind`` that is not null fits the ``expected`` type.

    Any value fits its own type.  Whole numbers fit within the range of a whole-number type, also when
    they are written as text in base 10.  Text fits ``varchar(n)`` with at most n characters, trailing
    spaces included, and fits ``timestamp`` as an export time.  In all other cases a value fits if
    Spark can convert it without an error.
    """
    expected = expected.strip().lower()
    text, number = isinstance(kind, T.StringType), isinstance(kind, T.NumericType)
    if limit := _LIMITED_TEXT.fullmatch(expected):
        return F.char_length(value.cast("string")) <= int(limit[1])
    if expected == kind.simpleString():
        return F.lit(True)
    if expected in WHOLE_TYPES:
        if text:
            return value.rlike(r"\A[+-]?[0-9]+\z") & value.try_cast(expected).isNotNull()
        return value.try_cast(expected) == value if number else F.lit(False)
    if expected == "timestamp" and text:
        return parse_time(value).isNotNull()
    if expected == "boolean" and not text:
        return F.lit(False)
    if isinstance(kind, (T.ArrayType, T.StructType, T.MapType, T.BinaryType)):
        return F.lit(False)
    return value.try_cast(expected).isNotNull()


def _misfits(elements: Column, kind: T.DataType, expected: str) -> Column:
    return F.filter(elements, lambda e: ~F.coalesce(fits(e, kind, expected), F.lit(False)))


def check_types(df: DataFrame, expected: dict[str, str]) -> DataFrame:
    """Per expected column, the values that are not null and those of them that do not fit.

    ``expected`` maps dotted column paths to types.  Returns ``column_name``, ``expected_type`` as given,
    ``checked`` and ``misfits``, one row per expected column.  A value below a null struct is null.
    """
    counts = []
    for i, (path, wanted) in enumerate(expected.items()):
        value, kind, many = column_at(df.schema, path)
        if many:
            held = F.filter(value, lambda e: e.isNotNull())
            bad = _misfits(held, kind, wanted)
            both = [F.coalesce(F.sum(F.size(F.coalesce(c, F.array()))), F.lit(0)) for c in (held, bad)]
        else:
            misfit = value.isNotNull() & ~F.coalesce(fits(value, kind, wanted), F.lit(False))
            both = [F.count(value), F.count_if(misfit)]
        counts.append(F.struct(F.lit(path).alias("column_name"), F.lit(wanted).alias("expected_type"),
                               both[0].cast("long").alias("checked"), both[1].cast("long").alias("misfits")))
    if not counts:
        raise ValueError("no expected columns")
    return df.agg(F.array(*counts).alias("found")).select(F.inline("found"))
