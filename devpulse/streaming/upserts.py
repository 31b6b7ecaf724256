"""Streaming jobs that keep the warehouse tables current as export records arrive.

Each job takes a streaming DataFrame of raw records (any Structured
Streaming source: files landing in a folder, a message bus) and returns a
started ``StreamingQuery``.  Progress is checkpointed in ``checkpoint``; a
restarted query resumes after the last committed batch, and the per-batch
sinks replace a retried batch's output, so rows are neither lost nor
doubled.  The stored tables are read back with the ``current_*`` functions.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse import schemas
from devpulse.functions.time import parse_time, utc_hour
from devpulse.operators.versions import latest_per_key
from devpulse.plans import key_ranges, model, running_report, scheduled
from devpulse.sources import json_lines
from devpulse.streaming import changelog

# Hidden version columns stored with every change row: parsed update time, export time.
FACT_ORDER = ["_upd", "_exp"]
FACT_CHANGE_SCHEMA = T.StructType(
    schemas.FACT_PULL_REQUESTS.fields
    + [T.StructField("_upd", T.TimestampType()), T.StructField("_exp", T.TimestampType())]
)
ISSUE_CHANGE_SCHEMA = T.StructType(
    schemas.DIM_ISSUES.fields
    + [T.StructField("_upd", T.TimestampType()), T.StructField("_exp", T.TimestampType())]
)
JSON_ORDER = ["_exp", "source_line_id"]
JSON_CHANGE_SCHEMA = T.StructType(
    schemas.FACT_PULL_REQUESTS.fields
    + [T.StructField("source_line_id", T.LongType()), T.StructField("_exp", T.TimestampType())]
)
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("reason", T.StringType()),
])
LABEL_COUNT_SCHEMA = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("label_name", T.StringType()),
    T.StructField("label_count", T.LongType()),
])
HOUR_DELTA_SCHEMA = T.StructType([
    T.StructField("merge_hour", T.TimestampType()),
    T.StructField("delta", T.LongType()),
])


def _start(df_or_writer, checkpoint: str, trigger: dict | None, each=None, mode: str = "update"):
    writer = df_or_writer.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if each is not None:
        writer = writer.foreachBatch(each)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def fact_changes(raw_prs: DataFrame) -> DataFrame:
    """Fact-shaped rows of raw pull-request records, one winner per id within the input."""
    shaped = raw_prs.select(
        *model.fact_projection(), parse_time("updated_at").alias("_upd"), F.col("exported_at").alias("_exp")
    )
    return latest_per_key(shaped, "pr_id", [F.col(c) for c in FACT_ORDER], FACT_CHANGE_SCHEMA.fieldNames())


def issue_changes(raw_issues: DataFrame) -> DataFrame:
    """Issue-dimension rows of raw issue records, one winner per id within the input."""
    shaped = raw_issues.select(
        *model.issue_projection(), parse_time("updated_at").alias("_upd"), F.col("exported_at").alias("_exp")
    )
    return latest_per_key(shaped, "issue_id", [F.col(c) for c in FACT_ORDER], ISSUE_CHANGE_SCHEMA.fieldNames())


def current_fact(spark: SparkSession, table_dir: str) -> DataFrame:
    """The fact table kept by :func:`upsert_pull_requests`."""
    return changelog.current(spark, table_dir, FACT_CHANGE_SCHEMA, "pr_id", FACT_ORDER, schemas.FACT_COLUMNS)


def current_issues(spark: SparkSession, table_dir: str) -> DataFrame:
    """The issue dimension kept by :func:`upsert_issues`."""
    return changelog.current(spark, table_dir, ISSUE_CHANGE_SCHEMA, "issue_id", FACT_ORDER, schemas.DIM_ISSUE_COLUMNS)


def upsert_pull_requests(stream: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None,
                         compact_every: int = 100):
    """Keep the fact table current from a stream of raw pull-request records.

    Every ``compact_every`` batches the change log is compacted into a
    snapshot, so reading the table stays proportional to the table.
    """
    def each(batch, batch_id):
        changelog.write_batch(fact_changes(batch), batch_id, table_dir)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            changelog.compact(batch.sparkSession, table_dir, FACT_CHANGE_SCHEMA, "pr_id", FACT_ORDER, batch_id)

    return _start(stream, checkpoint, trigger, each)


def upsert_issues(stream: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None,
                  compact_every: int = 100):
    """Keep the issue dimension current from a stream of raw issue records."""
    def each(batch, batch_id):
        changelog.write_batch(issue_changes(batch), batch_id, table_dir)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            changelog.compact(batch.sparkSession, table_dir, ISSUE_CHANGE_SCHEMA, "issue_id", FACT_ORDER, batch_id)

    return _start(stream, checkpoint, trigger, each)


def json_line_changes(classified: DataFrame) -> DataFrame:
    """Good export lines shaped like the fact, the later (exported_at, line_id) winning per id."""
    good = json_lines.typed_records(classified)
    shaped = good.select(
        *model.fact_projection(), F.col("line_id").alias("source_line_id"), F.col("exported_at").alias("_exp")
    )
    return latest_per_key(shaped, "pr_id", [F.col(c) for c in JSON_ORDER], JSON_CHANGE_SCHEMA.fieldNames())


def ingest_json_lines(stream: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str,
                      trigger: dict | None = None):
    """Validate streamed export lines: bad ones to the quarantine, good ones upserted by ``pr_id``."""
    def each(batch, batch_id):
        classified = json_lines.classify_lines(batch).persist()
        bad = classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames())
        changelog.write_batch(bad, batch_id, quarantine_dir)
        changelog.write_batch(json_line_changes(classified), batch_id, table_dir)
        classified.unpersist()

    return _start(stream, checkpoint, trigger, each)


def current_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The fact rows kept by :func:`ingest_json_lines`, with their source line."""
    return changelog.current(
        spark, table_dir, JSON_CHANGE_SCHEMA, "pr_id", JSON_ORDER, schemas.FACT_COLUMNS + ["source_line_id"]
    )


def current_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Every quarantined line once."""
    return changelog.read_changes(spark, quarantine_dir, QUARANTINE_SCHEMA).select(
        *QUARANTINE_SCHEMA.fieldNames()
    ).dropDuplicates(["line_id"])


def count_labels(stream: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None):
    """Keep per-label counts of distinct bridge rows from a stream of raw pull-request records.

    Distinct bridge rows are kept in the stream's state store, so repeats
    and versions sharing a label add nothing; each batch stores the new
    counts of the labels it touched.
    """
    counts = (
        model.label_rows(stream)
        .dropDuplicates(schemas.DIM_LABEL_COLUMNS)
        .groupBy("label_id", "label_name")
        .agg(F.count(F.lit(1)).alias("label_count"))
    )

    def each(batch, batch_id):
        changelog.write_batch(batch, batch_id, table_dir)

    return _start(counts, checkpoint, trigger, each)


def current_label_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Label counts kept by :func:`count_labels` (counts only grow, so the largest is current)."""
    rows = changelog.read_changes(spark, table_dir, LABEL_COUNT_SCHEMA)
    return rows.groupBy("label_id", "label_name").agg(F.max("label_count").alias("label_count"))


def _merge_hour(rows: DataFrame) -> DataFrame:
    merged = (F.col("state") == F.lit("closed")) & F.col("merged_at").isNotNull()
    return rows.where(merged).select(utc_hour("merged_at").alias("merge_hour"))


def count_merges_per_hour(stream: DataFrame, table_dir: str, hours_dir: str, checkpoint: str,
                          trigger: dict | None = None):
    """Keep hourly merge counts from a stream of raw pull-request records.

    Each batch looks up the stored winners of the ids it carries, applies
    the version rule, and stores per-hour deltas: -1 where an id's previous
    winning version counted, +1 where its new one counts.  A late or stale
    record therefore corrects earlier hours and is never dropped.
    """
    spark = stream.sparkSession

    def each(batch, batch_id):
        new = fact_changes(batch).persist()
        stored = changelog.read_changes(spark, table_dir, FACT_CHANGE_SCHEMA, before_batch=batch_id)
        touched = stored.join(new.select("pr_id"), "pr_id", "left_semi")
        before = changelog.resolve(touched, "pr_id", FACT_ORDER, FACT_CHANGE_SCHEMA.fieldNames())
        after = changelog.resolve(before.unionByName(new), "pr_id", FACT_ORDER, FACT_CHANGE_SCHEMA.fieldNames())
        deltas = (
            _merge_hour(before).withColumn("delta", F.lit(-1).cast("long"))
            .unionByName(_merge_hour(after).withColumn("delta", F.lit(1).cast("long")))
            .groupBy("merge_hour").agg(F.sum("delta").alias("delta"))
            .where(F.col("delta") != 0)
        )
        changelog.write_batch(deltas, batch_id, hours_dir)
        changelog.write_batch(new, batch_id, table_dir)
        new.unpersist()

    return _start(stream, checkpoint, trigger, each)


def current_merges_per_hour(spark: SparkSession, hours_dir: str) -> DataFrame:
    """Hourly merge counts kept by :func:`count_merges_per_hour`."""
    deltas = changelog.read_changes(spark, hours_dir, HOUR_DELTA_SCHEMA)
    return deltas.groupBy("merge_hour").agg(F.sum("delta").alias("merged_prs")).where(F.col("merged_prs") > 0)


def count_merges_per_hour_watermarked(stream: DataFrame, out_dir: str, checkpoint: str, lateness: str = "6 hours",
                                      trigger: dict | None = None):
    """Hourly merge counts that drop records later than ``lateness`` and emit each hour once.

    Event time is the merge time.  The watermark trails the latest merge
    time seen by ``lateness``; an hour is written (appended to ``out_dir``)
    once the watermark passes its end, and records for hours already closed
    are dropped.  Repeats of a pull request within the watermark count once.
    """
    merged = stream.select(
        "id", F.col("state"), parse_time("merged_at").alias("merged_at")
    ).where((F.col("state") == F.lit("closed")) & F.col("merged_at").isNotNull())
    counts = (
        merged.withWatermark("merged_at", lateness)
        .dropDuplicatesWithinWatermark(["id"])
        .groupBy(F.window("merged_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("merged_prs"))
        .select(F.col("window.start").alias("merge_hour"), "merged_prs")
    )
    writer = (
        counts.writeStream.outputMode("append").format("parquet")
        .option("path", out_dir).option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def report_stream(pr_stream: DataFrame, issue_stream: DataFrame, state_dir: str, checkpoint: str, as_of,
                  trigger: dict | None = None, ids: int = key_ranges.RANGE_IDS):
    """Keep the activity report current from streams of raw pull requests and issues.

    Both streams feed one query (a union of tagged records).  Each batch is
    folded into the stored model and its running totals (see
    :mod:`devpulse.plans.scheduled`), so it costs what it touches, and a batch
    that is run again after a stop is not applied twice.
    """
    spark = pr_stream.sparkSession
    pr_type = schemas.RAW_PULL_REQUESTS
    issue_type = schemas.RAW_ISSUES
    tagged = pr_stream.select(
        F.struct(*pr_stream.columns).alias("pr"), F.lit(None).cast(issue_type).alias("issue")
    ).unionByName(
        issue_stream.select(F.lit(None).cast(pr_type).alias("pr"), F.struct(*issue_stream.columns).alias("issue"))
    )

    def each(batch, batch_id):
        current, name = key_ranges.last_commit(spark, state_dir), f"{batch_id:012d}"
        if not current or max(r.batch for r in current.values()) < name:
            batch = batch.persist()
            prs = batch.where(F.col("pr").isNotNull()).select("pr.*")
            issues = batch.where(F.col("issue").isNotNull()).select("issue.*")
            scheduled.apply_batch(spark, prs, issues, state_dir, current, name, ids)
            batch.unpersist()
        running_report.report(spark, state_dir, as_of).write.mode("overwrite").parquet(posixpath.join(state_dir, "report"))

    return _start(tagged, checkpoint, trigger, each)


def current_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """The report stored by :func:`report_stream`."""
    return spark.read.parquet(posixpath.join(state_dir, "report"))
