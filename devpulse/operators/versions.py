"""Pick the current version of each record among repeated exports.

Exports repeat records: older versions of the same id, exact repeats, late
rows and stale rows that arrive after a newer one.  The current version of an
id is the row with the latest parsed ``updated_at`` (null or unparsable ranks
last), then the latest ``exported_at``.  Exact repeats tie and are equal, so
any of them is the answer.

The choice is a ``max`` over a struct whose leading fields are the ordering
keys, grouped by id.  Spark orders nulls lowest inside structs, which is
exactly "null ranks last" for a maximum.  As an aggregate it combines on the
map side before the shuffle, so an id with very many versions (a hot key)
collapses to one row per task instead of landing whole in one reducer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.functions.time import parse_time


def version_order(updated_text="updated_at", exported="exported_at") -> list:
    """Ordering keys of the version rule: parsed update time, then export time."""
    upd = F.col(updated_text) if isinstance(updated_text, str) else updated_text
    exp = F.col(exported) if isinstance(exported, str) else exported
    return [parse_time(upd), exp]


def latest_per_key(df: DataFrame, key: str, order: list, columns=None) -> DataFrame:
    """One row per ``key`` value: the row with the greatest ``order`` tuple.

    ``order`` is a list of Columns compared left to right with nulls lowest.
    ``columns`` limits the carried payload (defaults to all columns), which
    keeps the shuffle narrow when only a projection is needed downstream.
    Rows whose key is null collapse into one group, like any other value.
    """
    columns = list(columns) if columns is not None else df.columns
    # The payload struct and its expansion are each one expression, however
    # many columns are carried.
    row = F.expr("struct(" + ", ".join(_quoted(c) for c in columns) + ")")
    ranked = df.select(
        F.col(key).alias("_key"),
        F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], row.alias("_row")).alias("_v"),
    )
    best = ranked.groupBy("_key").agg(F.max("_v").alias("_v"))
    return best.select("_v._row.*")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def order_struct(order: list) -> Column:
    """The version ordering as one comparable struct (nulls lowest)."""
    return F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
