"""A stored table kept current from a stream, as a change log resolved on read.

Every micro-batch writes its own rows (already reduced to one winner per key
within the batch) to ``<table>/changes/batch_id=<n>``, replacing that folder
if the batch is retried, so a restart after a failure never doubles rows.
The table's current content is the winner per key over all change rows by
the table's version order.  Because the order, not the arrival, decides, a
stale version that arrives late never replaces a newer one and an exact
repeat changes nothing.  Writing a batch costs only the batch; reading
resolves with one partial aggregation per key, with no state kept on the
Spark driver.

:func:`compact` bounds the read cost: it stores the resolved rows up to a
batch as a snapshot (``snapshots/through_batch=<n>``), and readers then take
the latest snapshot plus only the change batches after it.  Older change
folders are left in place for a retention policy to remove.
"""

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse.operators.versions import latest_per_key


def changes_path(table_dir: str) -> str:
    return posixpath.join(table_dir, "changes")


def write_batch(rows: DataFrame, batch_id: int, table_dir: str) -> None:
    """Store one micro-batch of change rows, replacing an earlier attempt of the same batch."""
    rows.write.mode("overwrite").parquet(posixpath.join(changes_path(table_dir), f"batch_id={batch_id}"))


def snapshots_path(table_dir: str) -> str:
    return posixpath.join(table_dir, "snapshots")


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def latest_snapshot(spark: SparkSession, table_dir: str, schema: T.StructType, at_most: int | None = None):
    """The batch id of the newest snapshot (at or below ``at_most``), or None."""
    full = T.StructType(schema.fields + [T.StructField("through_batch", T.LongType())])
    snaps = _read_or_empty(spark, snapshots_path(table_dir), full)
    if at_most is not None:
        snaps = snaps.where(F.col("through_batch") <= F.lit(at_most))
    # One number: a metadata lookup over the snapshot partitions.
    return snaps.agg(F.max("through_batch")).first()[0]


def read_changes(spark: SparkSession, table_dir: str, schema: T.StructType, before_batch: int | None = None):
    """Change rows with their ``batch_id``: the latest snapshot, then the batches after it.

    With ``before_batch`` only rows from batches below it are returned.
    Empty before the first batch.
    """
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    limit = None if before_batch is None else before_batch - 1
    snap = latest_snapshot(spark, table_dir, schema, at_most=limit)
    rows = _read_or_empty(spark, changes_path(table_dir), full)
    if snap is not None:
        rows = rows.where(F.col("batch_id") > F.lit(snap))
        base = spark.read.schema(schema).parquet(
            posixpath.join(snapshots_path(table_dir), f"through_batch={snap}")
        ).withColumn("batch_id", F.lit(snap).cast("long"))
        rows = base.unionByName(rows)
    if before_batch is not None:
        rows = rows.where(F.col("batch_id") < F.lit(before_batch))
    return rows


def resolve(rows: DataFrame, key: str, order: list, columns: list) -> DataFrame:
    """Winner per ``key`` by ``order`` (column names, compared left to right, nulls lowest)."""
    return latest_per_key(rows, key, [F.col(c) for c in order], columns)


def current(spark: SparkSession, table_dir: str, schema: T.StructType, key: str, order: list,
            columns: list) -> DataFrame:
    """The table's current rows."""
    return resolve(read_changes(spark, table_dir, schema), key, order, columns)


def compact(spark: SparkSession, table_dir: str, schema: T.StructType, key: str, order: list,
            through_batch: int) -> None:
    """Store the resolved rows of every batch up to ``through_batch`` as a snapshot.

    The snapshot keeps the version columns, so resolving it together with
    later batches gives the same rows as resolving the whole log.  Writing
    the same snapshot again replaces it.
    """
    rows = read_changes(spark, table_dir, schema, before_batch=through_batch + 1)
    resolved = resolve(rows, key, order, schema.fieldNames())
    resolved.write.mode("overwrite").parquet(
        posixpath.join(snapshots_path(table_dir), f"through_batch={through_batch}")
    )
