"""A warehouse load behind a quality gate: only records that pass every rule reach the tables.

Records that break a rule are set aside in a quarantine, with all the rules they break, so they can be
mended and loaded later.
"""

import posixpath
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.functions.time import parse_time
from devpulse.plans import model, storage, warehouse

LONGEST_TITLE = 256
TIMES = ("created_at", "updated_at", "closed_at", "merged_at")


def broken_rules(columns: list) -> Column:
    """Names of the rules that an export record breaks: ``type``, ``not_null`` and ``length``."""
    bad = [F.col(c).isNotNull() & (F.col(c) != "NULL") & parse_time(c).isNull() for c in TIMES if c in columns]
    rules = {"type": reduce(Column.__or__, bad), "not_null": F.col("state").isNull(),
             "length": F.char_length("title") > LONGEST_TITLE}
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))


def load(raw_prs: DataFrame, raw_issues: DataFrame, folder: str) -> DataFrame:
    """Check both exports, store the rejected records and the model built from the others, and report.

    Everything lies under ``folder`` and replaces what an earlier run left there.  Returns ``table_name``,
    ``read_rows``, ``rejected_rows`` and ``n_rows`` (stored) per model table.
    """
    spark, good, counts = raw_prs.sparkSession, {}, {}
    for name, raw in (("pull_requests", raw_prs), ("issues", raw_issues)):
        checked = raw.withColumn("broken_rules", broken_rules(raw.columns))
        path = storage.write_table(checked.where(F.size("broken_rules") > 0), posixpath.join(folder, "quarantine", name))
        good[name] = checked.where(F.size("broken_rules") == 0).drop("broken_rules")
        rejected = spark.read.schema("id long").parquet(path).agg(F.count("*")).scalar()
        counts[name] = raw.agg(F.count("*").alias("read_rows"), rejected.alias("rejected_rows"))
    paths = warehouse.store_model(spark, model.build_model(good["pull_requests"], good["issues"]), folder)
    sources = {name: counts["issues" if name == "dim_issues" else "pull_requests"] for name in paths}
    per_table = reduce(DataFrame.union, [df.select(F.lit(name).alias("table_name"), "*") for name, df in sources.items()])
    return per_table.join(warehouse.stored_row_counts(spark, paths), "table_name")
