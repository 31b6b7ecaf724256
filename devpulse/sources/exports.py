"""Raw export tables as delivered to the warehouse job.

Each reader takes the folder that holds the exports and reads one table with
its declared schema, so no inference pass runs and a Parquet scan reads only
the columns a plan needs.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from devpulse import schemas


def table_path(source_dir: str, name: str) -> str:
    """Location of the raw table ``name`` under ``source_dir``."""
    return posixpath.join(source_dir.rstrip("/"), f"{name}.parquet")


def read_pull_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw pull-request records, one row per exported version."""
    return spark.read.schema(schemas.RAW_PULL_REQUESTS).parquet(table_path(source_dir, "pull_requests"))


def read_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw issue records, one row per exported version."""
    return spark.read.schema(schemas.RAW_ISSUES).parquet(table_path(source_dir, "issues"))


def read_pr_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw review records, one row per exported version."""
    return spark.read.schema(schemas.RAW_PR_REVIEWS).parquet(table_path(source_dir, "pr_reviews"))


def read_json_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of the JSON Lines pull-request export with their file and position."""
    return spark.read.schema(schemas.RAW_JSON_LINES).parquet(table_path(source_dir, "pr_json_lines"))
