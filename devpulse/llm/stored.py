"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from devpulse.plans.storage import fresh_location, read_table, write_table

#: Whether Spark removes the shuffle files of a query as soon as it has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and return it as read back.

    This cuts the lineage: an executor lost later never makes Spark repeat the work above it.  Nothing
    needs the shuffle files behind the table any more, so they go at once and do not pile up from step to step.
    """
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        path = write_table(df, fresh_location(df.sparkSession, name))
    finally:
        conf.set(FREE_SHUFFLES, before)
    return read_table(df.sparkSession, path, df.schema)
