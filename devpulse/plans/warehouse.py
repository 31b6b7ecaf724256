"""Storing the warehouse model: whole-model builds, round trips and a partitioned fact table.

Tables are Parquet files under a shared folder.  Every write replaces the
table it targets (``overwrite``), so rerunning a build never stores a
second copy.  Counts are taken from the stored files, so the answer
describes what was really written.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.functions.time import utc_month
from devpulse.plans import metrics, model, storage
from devpulse.sources import read_json_records

MODEL_KEYS = {"fact_pull_requests": "pr_id", "dim_issues": "issue_id", "dim_labels": "pr_id"}


def store_model(spark: SparkSession, tables: dict, folder: str) -> dict:
    """Write each table of the model to ``folder/<name>``; returns the paths."""
    paths = {}
    for name, df in tables.items():
        paths[name] = storage.write_table(df, posixpath.join(folder, name))
    return paths


def read_model(spark: SparkSession, folder: str) -> dict:
    """The three model tables stored by :func:`store_model` under ``folder``.

    The metric and analysis functions take these DataFrames as they take
    freshly built ones; reading the stored tables lets each query scan only
    the columns it uses.
    """
    schemas_by_name = {
        "fact_pull_requests": schemas.FACT_PULL_REQUESTS,
        "dim_issues": schemas.DIM_ISSUES,
        "dim_labels": schemas.DIM_LABELS,
    }
    return {
        name: storage.read_table(spark, posixpath.join(folder, name), schema)
        for name, schema in schemas_by_name.items()
    }


def stored_row_counts(spark: SparkSession, paths: dict) -> DataFrame:
    """(table_name, n_rows) of each stored table."""
    parts = [
        storage.read_table(spark, p).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
        for name, p in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_figures(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, distinct keys and the key range of one table."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(key).alias("n_keys"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
    )


def fingerprint(df: DataFrame) -> tuple:
    """Number of rows and two sums of row hashes: equal for equal rows in any order, and no row is shuffled."""
    # As JSON, a null is told apart from a missing neighbour; times keep their microseconds as numbers.
    row = F.to_json(F.struct(*[
        (F.unix_micros(f.name) if f.dataType.typeName() == "timestamp" else F.col(f.name)).alias(f.name) for f in df.schema.fields]))
    sums = [F.sum(h.cast("decimal(38,0)")) for h in (F.xxhash64(row), F.xxhash64(F.lit(1), row))]
    return tuple(df.agg(F.count("*"), *sums).first())


def check_stored(spark: SparkSession, built: dict, paths: dict) -> None:
    """Raise ``ValueError`` if a stored table does not hold exactly the rows that were built."""
    for name, path in paths.items():
        stored = storage.read_table(spark, path)
        if fingerprint(built[name].select(*stored.columns)) != fingerprint(stored):
            raise ValueError(f"the stored table {name} differs from the one built")


def roundtrip_figures(spark: SparkSession, paths: dict) -> DataFrame:
    """Key figures of each stored table, computed on the rows read back."""
    parts = [key_figures(storage.read_table(spark, p), name, MODEL_KEYS[name]) for name, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_from_json_files(spark: SparkSession, prs_path: str, issues_path: str, folder: str, as_of=None) -> DataFrame:
    """The activity report, straight from two exports of indented JSON arrays.

    Each path names one file or a folder of files.  The three model tables are built and stored under
    ``folder``, replacing earlier ones, and the answers come from the stored tables.  A malformed or
    truncated file fails the job.
    """
    prs = read_json_records(spark, prs_path, schemas.RAW_PULL_REQUESTS)
    issues = read_json_records(spark, issues_path, schemas.RAW_ISSUES)
    store_model(spark, model.build_model(prs, issues), folder)
    stored = read_model(spark, folder)
    return metrics.activity_report(stored["fact_pull_requests"], stored["dim_issues"], stored["dim_labels"], as_of)


def with_created_month(fact: DataFrame) -> DataFrame:
    """The fact table plus ``created_month``, the UTC ``YYYY-MM`` of creation."""
    return fact.withColumn("created_month", utc_month("created_at"))


def store_partitioned_fact(spark: SparkSession, fact: DataFrame, path: str,
                           table: str = "fact_pull_requests") -> DataFrame:
    """Store the fact table partitioned by creation month and register it as ``table``.

    Rows are clustered by month before the write, so each task writes into
    few partitions; adaptive execution splits large months by size and
    merges small ones.  A null creation time goes to the
    default (null) partition.  Returns the registered table.
    """
    monthly = with_created_month(fact)
    (
        monthly.hint("rebalance", "created_month")
        .write.mode("overwrite")
        .partitionBy("created_month")
        .option("path", path)
        .saveAsTable(table)
    )
    return spark.table(table)


def partition_counts(table: DataFrame) -> DataFrame:
    """Rows per ``created_month`` partition of the stored fact table."""
    return table.groupBy("created_month").agg(F.count(F.lit(1)).alias("n_rows"))


def month_slice(spark: SparkSession, month: str, table: str = "fact_pull_requests") -> DataFrame:
    """The stored fact rows of one creation month, read through partition pruning."""
    return spark.table(table).where(F.col("created_month") == F.lit(month))


def build_warehouse(spark: SparkSession, raw_prs: DataFrame, raw_issues: DataFrame, folder: str) -> DataFrame:
    """Build, de-duplicate and store the three model tables; one row per stored table."""
    paths = store_model(spark, model.build_model(raw_prs, raw_issues), folder)
    return stored_row_counts(spark, paths)
