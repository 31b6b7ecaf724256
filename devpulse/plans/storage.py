"""Where jobs store tables, and how they store them safely.

Stored tables live under a shared folder that every executor can reach.  By
default that is the session's ``spark.checkpoint.dir`` (the cluster names it),
else its warehouse folder; a caller may pass another root.  Writes always go to a fresh location or
replace a whole table, so a retried job never appends a second copy.
"""

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession, root: str | None = None) -> str:
    """The shared folder for stored tables.

    ``root`` when given; else the session's ``spark.checkpoint.dir``; else
    its warehouse folder (``spark.sql.warehouse.dir``), which Spark always
    defines.
    """
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir")
    return configured.rstrip("/")


def fresh_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new, unused folder for one run of the job ``name``."""
    return posixpath.join(shared_root(spark, root), "devpulse", name, uuid.uuid4().hex)


def write_table(df: DataFrame, path: str, partition_by=None) -> str:
    """Store ``df`` as Parquet at ``path``, replacing whatever is there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a table stored by :func:`write_table`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_folder(spark: SparkSession, name: str, root: str | None = None) -> str:
    """The fixed folder of the stored table ``name``; rewriting it replaces the table."""
    return posixpath.join(shared_root(spark, root), "devpulse", "tables", name)

