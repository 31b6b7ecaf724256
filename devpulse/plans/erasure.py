"""Removing people from the stored exports, so that no later load brings them back.

Exports are never changed in place: a new version of each table is written, and the warehouse is
rebuilt from it.  The caller retires the old version once the new one is in use.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from devpulse.plans import model, storage, warehouse
from devpulse.sources import exports

#: Columns of the exports that hold a person.
PEOPLE = ("user", "closed_by")
_TOKENS = re.compile(r'"(?:[^"\\]|\\.)*"|[{}]', re.DOTALL)


def _no_json(constant: str):
    raise ValueError(f"{constant} is no JSON")


def _parsed(text: str):
    # An id has at most 19 digits; longer numbers are of no interest here.
    return json.loads(text, parse_constant=_no_json, parse_int=lambda digits: int(digits) if len(digits) < 20 else None)


def without_people(text: str, ids: frozenset) -> str | None:
    """The JSON text with ``null`` for every nested object that has a ``login`` and one of the ids.

    All other characters stay as they are.  None if the text is no complete JSON value, or one nested
    too deeply to be read.
    """
    body = text.removeprefix("\ufeff")
    record_start = len(body) - len(body.lstrip(" \t\r\n"))
    try:
        _parsed(body)
        opened, found = [], []
        for token in _TOKENS.finditer(body):
            if token[0] == "{":
                opened.append(token.start())
            elif token[0] == "}":
                start = opened.pop()
                if start == record_start:
                    continue  # the record itself
                record = _parsed(body[start : token.end()])
                if "login" in record and type(record.get("id")) is int and record["id"] in ids:
                    found = [span for span in found if span[0] < start] + [(start, token.end())]
    except (ValueError, RecursionError):
        return None
    for start, end in reversed(found):
        body = f"{body[:start]}null{body[end:]}"
    return "\ufeff" * text.startswith("\ufeff") + body


def _is_one_of(person: str, ids: frozenset) -> Column:
    return F.coalesce(F.col(f"{person}.id").isin(*ids), F.lit(False))


def erase_from_records(records: DataFrame, ids: frozenset) -> DataFrame:
    """The records with null for each of these people, and whether a row was changed, as ``erased``."""
    people = [c for c in PEOPLE if c in records.columns]
    erased = F.greatest(F.lit(False), *[_is_one_of(c, ids) for c in people])
    return records.withColumn("erased", erased).withColumns({c: F.when(~_is_one_of(c, ids), F.col(c)) for c in people})


def erase_from_lines(lines: DataFrame, ids: frozenset, logins: Column) -> DataFrame:
    """The lines with null for each of these people, whether a row was changed, as ``erased``, and its ``fate``.

    A line that is no complete JSON value and quotes one of the logins has the fate ``removed``.
    """
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else without_people(t, ids) for t in texts.to_pylist()], pa.string())

    quoted = F.exists("logins", lambda login: F.contains(F.col("text"), F.concat(F.lit('"'), login, F.lit('"'))))
    cleaned = lines.withColumns({"logins": logins, "cleaned": F.arrow_udf(clean, "string")(F.col("text"))})
    removed = F.coalesce(F.col("cleaned").isNull() & quoted, F.lit(False))
    return cleaned.withColumn("fate", F.when(removed, "removed").otherwise("kept")).withColumn(
        "erased", removed | F.coalesce(F.col("cleaned") != F.col("text"), F.lit(False))
    ).withColumn("text", F.coalesce("cleaned", "text")).drop("cleaned", "logins")


def _logins(tables: list[DataFrame], ids: frozenset) -> Column:
    """All logins that the tables give these people, as one array."""
    people = None
    for table in tables:
        for c in PEOPLE:
            if c in table.columns:
                found = table.where(_is_one_of(c, ids)).select(F.col(f"{c}.login").alias("login"))
                people = found if people is None else people.union(found)
    return people.agg(F.collect_set("login")).scalar()


def erase_people(spark: SparkSession, source_dir: str, ids: frozenset, folder: str) -> DataFrame:
    """Write all exports without these people to ``folder``, and the warehouse built from them to ``folder/warehouse``.

    ``folder`` must not be the one that is read.  Returns ``table_name``, ``erased_rows`` (changed or removed)
    and ``n_rows`` (stored) for each export.  An id that occurs nowhere changes nothing.
    """
    records = {
        "pull_requests": exports.read_pull_requests(spark, source_dir),
        "issues": exports.read_issues(spark, source_dir),
        "pr_reviews": exports.read_pr_reviews(spark, source_dir),
    }
    cleaned = {name: erase_from_records(df, ids) for name, df in records.items()}
    cleaned["pr_json_lines"] = erase_from_lines(
        exports.read_json_lines(spark, source_dir), ids, _logins(list(records.values()), ids))
    counts = []
    for name, df in cleaned.items():
        # Rows are counted while they are written, so each export is read once.
        written = Observation(name)
        kept = F.col("fate") == "kept" if "fate" in df.columns else F.lit(True)
        df = df.observe(written, F.count_if("erased").alias("erased_rows"), F.count_if(kept).alias("n_rows")).where(kept)
        storage.write_table(df.drop("erased", "fate"), exports.table_path(folder, name))
        counts.append((name, written.get["erased_rows"], written.get["n_rows"]))
    tables = model.build_model(exports.read_pull_requests(spark, folder), exports.read_issues(spark, folder))
    warehouse.store_model(spark, tables, f"{folder}/warehouse")
    return spark.createDataFrame(counts, "table_name string, erased_rows bigint, n_rows bigint")
