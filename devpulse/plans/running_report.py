"""The activity report kept up to date by sums and counts that can take back a replaced version.

Every row of the model adds its terms to a few running totals; when a batch replaces a row, the terms of
the old version are subtracted again.  A batch thus costs as much as the rows and key ranges it touches,
never a pass over the whole model.

The mean time from issue to merge needs a join by number.  For each number it is enough to know how
many merged pull requests and issues carry it and the sums of their times, as the seconds over all pairs
are ``issues * merge times - merges * creation times``.  These rows are stored by ranges of the number.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse.functions.time import as_instant, epoch_seconds
from devpulse.functions.values import line_changes
from devpulse.operators import top_k, with_share_of_total
from devpulse.plans import key_ranges, metrics

#: Merges and issues of one repository number, with the sums of their times in epoch seconds.
_SIDES = ["merges", "merge_seconds", "issues", "issue_seconds"]
NUMBERS = T.StructType([T.StructField(c, T.LongType()) for c in ["issue_no", *_SIDES]])

#: Running totals: ``open`` pull requests, ``lines`` of each milestone, ``label`` assignments and ``pairs``.
TOTALS = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("key", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("total", T.LongType()),
])


def _total(kind: str, key="NULL", name="NULL", total="0"):
    return F.expr(f"struct('{kind}' AS kind, CAST({key} AS BIGINT) AS key, CAST({name} AS STRING) AS name, "
                  f"sign AS n, CAST(sign * {total} AS BIGINT) AS total)")


def _number(seconds: str, sides: list) -> list:
    """The four sums of a number, with this row counted in two of them."""
    own = {sides[0]: F.col("sign"), sides[1]: F.col("sign") * epoch_seconds(seconds)}
    return ["issue_no", *[own.get(c, F.lit(0)).cast("long").alias(c) for c in _SIDES]]


def _terms(prs: DataFrame, issues: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What rows with a ``sign`` (1 added, -1 taken back) add to the numbers and to the totals."""
    merged = prs.where("state = 'closed' AND merged_at IS NOT NULL AND issue_no IS NOT NULL")
    created = issues.where("created_at IS NOT NULL AND issue_no IS NOT NULL")
    numbers = merged.select(*_number("merged_at", _SIDES[:2])).union(created.select(*_number("created_at", _SIDES[2:])))
    lines = prs.withColumn("lines", line_changes("additions", "deletions"))
    totals = lines.select(F.explode(F.array_compact(F.array(
        F.when(F.expr("state = 'open' AND created_at IS NOT NULL"), _total("open", total="unix_seconds(created_at)")),
        F.when(F.expr("lines IS NOT NULL"), _total("lines", key="milestone_id", total="lines")),
    ))).alias("t")).union(labels.select(_total("label", key="label_id", name="label_name").alias("t")))
    return numbers, totals.select("t.*")


def update(spark: SparkSession, state_dir: str, current: dict, changed: dict, ids: int) -> dict:
    """Bring the report's tables up to date with changed model rows; returns their new states to commit.

    ``changed`` has, for each model table, the rows that a batch added (``sign`` 1) or replaced (-1).
    """
    numbers, totals = _terms(changed["fact_pull_requests"], changed["dim_issues"], changed["dim_labels"])
    held = dict(current["report_numbers"].folders) if current else {}
    touched = key_ranges.touched_ranges(numbers, "issue_no", ids)
    before = key_ranges.read_ranges(spark, held, NUMBERS, touched)
    both = before.withColumn("old", F.lit(True)).union(numbers.withColumn("old", F.lit(False)))
    sums = both.groupBy("issue_no").agg(
        *[F.sum(c).alias(c) for c in _SIDES],
        *[F.coalesce(F.sum(F.when(F.col("old"), F.col(c))), F.lit(0)).alias(f"old_{c}") for c in _SIDES])
    pairs = "{0}merges * {0}issues"
    seconds = "({0}issues * {0}merge_seconds - {0}merges * {0}issue_seconds)"
    merged = sums.select(*NUMBERS.names, *[
        F.expr(f"{what.format('')} - {what.format('old_')}").alias(name) for name, what in (("more_pairs", pairs), ("more_seconds", seconds))])
    folder = key_ranges.write_ranges(merged, "issue_no", ids, state_dir, "report_numbers")

    grown = spark.read.schema("more_pairs long, more_seconds long").parquet(folder).select(
        F.lit("pairs"), F.lit(None).cast("long"), F.lit(None).cast("string"), "more_pairs", "more_seconds")
    earlier = key_ranges.read_ranges(spark, current["report_totals"].folders if current else {}, TOTALS)
    summed = earlier.union(totals).union(grown).groupBy("kind", "key", "name").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")).where("n <> 0")
    # There are only as many totals as milestones and labels, and none at all before the first rows that count.
    small = key_ranges.write_whole(summed, state_dir, "report_totals")
    return {"report_numbers": (0, 0, None, held | dict.fromkeys(touched, folder)), "report_totals": (0, 0, None, {0: small})}


def report(spark: SparkSession, state_dir: str, as_of=None, top_n: int = 3) -> DataFrame:
    """The activity report as of the last commit, equal to :func:`devpulse.plans.metrics.activity_report`."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    current = key_ranges.last_commit(spark, state_dir)
    totals = key_ranges.read_ranges(spark, current["report_totals"].folders if current else {}, TOTALS)

    def mean(kind, total):
        return totals.where(F.col("kind") == kind).agg((F.sum(total) / F.sum("n")).alias("value"))

    age = mean("open", F.col("n") * epoch_seconds(as_instant(as_of)) - F.col("total"))
    lines = totals.where("kind = 'lines'").select(F.col("total").alias("total_lines"))
    labels = totals.where("kind = 'label'").select(F.col("key").alias("label_id"), F.col("name").alias("label_name"), F.col("n").alias("label_count"))
    shares = top_k(with_share_of_total(labels, "label_count", "percentage"),
                   [F.desc("label_count"), F.asc_nulls_last("label_id"), F.asc_nulls_last("label_name")], top_n)
    return metrics.report_rows(
        age.select((F.col("value") / 86400).alias("avg_open_days")),
        mean("pairs", F.col("total")).select((F.col("value") / 3600).alias("avg_resolution_hours")),
        metrics.line_stats(lines), shares.select("label_name", "percentage"))
