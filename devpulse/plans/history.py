"""The model as it stood in the past, rebuilt from what had been exported by then.

``model_snapshot_as_of`` filters the raw export on ``exported_at`` (the
filter reaches the Parquet scan) and applies the ordinary version rule.

``open_pr_age_history`` answers the same question for every month start at
once without building one snapshot per month.  Per pull request, the winning
version only changes when a row is exported, so the winner is constant
between two consecutive export times of that id.  Each such interval during
which the winner is open adds +1 at the first month start inside it and -1
at the first month start after it; a running sum over the month starts then
gives the open count (and, with the creation times, the mean age) at each
month start.  The work is one pass over the export plus a tiny month table,
whatever the number of months.
"""

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.functions.time import as_instant, parse_time
from devpulse.functions.values import percent_of
from devpulse.plans import model


def model_snapshot_as_of(raw_prs: DataFrame, t) -> DataFrame:
    """The fact table built only from rows exported at or before ``t``."""
    return model.fact_pull_requests(raw_prs.where(F.col("exported_at") <= as_instant(t)))


def fact_pull_requests_history(raw_prs: DataFrame) -> DataFrame:
    """Every state that each pull request had in the fact table, with the period in which it was current.

    A period starts at the export that changed the row (``valid_from``) and ends where the next one starts
    (``valid_to``, null for the current state).  Versions that change no column of the fact table, stale
    versions that arrive late, and repeats start no period.
    """
    shaped = raw_prs.select("exported_at", parse_time("updated_at").alias("_upd"), *model.fact_projection())
    row = F.struct(*schemas.FACT_COLUMNS)
    # One candidate per export time, combined before the shuffle; the running maximum is the winner by then.
    exports = shaped.groupBy("pr_id", "exported_at").agg(F.max(F.struct("_upd", "exported_at", row.alias("row"))).alias("v"))
    own = Window.partitionBy("pr_id").orderBy("exported_at")
    states = exports.withColumn("row", F.max("v").over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow))["row"])
    starts = states.withColumn("before", F.lag("row").over(own)).where(~F.equal_null("row", "before"))
    return starts.select("row.*", F.col("exported_at").alias("valid_from"), F.lead("exported_at").over(own).alias("valid_to"))


def _month_starts(first: str, last: str) -> list:
    start = _dt.date.fromisoformat(first[:10])
    end = _dt.date.fromisoformat(last[:10])
    if start.day != 1 or end.day != 1:
        raise ValueError("month starts must be the first day of a month")
    return [start, end, (end.year - start.year) * 12 + (end.month - start.month) + 1]


def _first_month_index_at_or_after(ts: F.Column, start: _dt.date) -> F.Column:
    """Index (from ``start``) of the first UTC month start at or after ``ts``."""
    micros = F.unix_micros(ts)
    day = F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
    month_start = F.make_date(F.year(day), F.month(day), F.lit(1))
    index = (F.year(day) - F.lit(start.year)) * 12 + (F.month(day) - F.lit(start.month))
    after = micros > F.unix_date(month_start).cast("long") * F.lit(86_400_000_000)
    return index + F.when(after, F.lit(1)).otherwise(F.lit(0))


def open_pr_age_history(spark: SparkSession, raw_prs: DataFrame, first: str = "2019-02-01",
                        last: str = "2025-01-01") -> DataFrame:
    """Open pull requests and their mean age in days at each UTC month start.

    ``first`` and ``last`` are the first and last month starts (inclusive).
    """
    start, _, n_months = _month_starts(first, last)
    shaped = raw_prs.select(
        "id",
        "exported_at",
        F.struct(
            parse_time("updated_at").alias("upd"),
            F.col("exported_at").alias("exp"),
            F.col("state").alias("state"),
            F.unix_seconds(parse_time("created_at")).alias("created"),
        ).alias("v"),
    )
    # Rows exported at the same instant become visible together: keep their best.
    per_export = shaped.groupBy("id", "exported_at").agg(F.max("v").alias("v"))
    w = Window.partitionBy("id").orderBy("exported_at")
    winners = per_export.select(
        "exported_at",
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("w"),
        F.lead("exported_at").over(w).alias("next_export"),
    ).where(F.col("w.state") == F.lit("open"))
    lo = F.greatest(_first_month_index_at_or_after(F.col("exported_at"), start), F.lit(0))
    hi = F.when(F.col("next_export").isNull(), F.lit(n_months)).otherwise(
        F.least(_first_month_index_at_or_after(F.col("next_export"), start), F.lit(n_months))
    )
    spans = winners.select(lo.alias("lo"), hi.alias("hi"), F.col("w.created").alias("created")).where(
        F.col("lo") < F.col("hi")
    )
    has_created = F.when(F.col("created").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    events = spans.select(
        F.explode(
            F.array(
                F.struct(F.col("lo").alias("m"), F.lit(1).alias("dn"), has_created.alias("dc"),
                         F.coalesce(F.col("created"), F.lit(0)).alias("ds")),
                F.struct(F.col("hi").alias("m"), F.lit(-1).alias("dn"), (-has_created).alias("dc"),
                         (-F.coalesce(F.col("created"), F.lit(0))).alias("ds")),
            )
        ).alias("e")
    ).select("e.*").where(F.col("m") < F.lit(n_months))
    deltas = events.groupBy("m").agg(
        F.sum("dn").alias("dn"), F.sum("dc").alias("dc"), F.sum(F.col("ds").cast("long")).alias("ds")
    )
    months = spark.range(n_months).select(F.col("id").cast("int").alias("m"))
    # The month table has one row per month start (a parameter, not the data),
    # so ordering it in one window is cheap.
    running = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_month = months.join(F.broadcast(deltas), "m", "left").select(
        "m",
        F.coalesce(F.sum("dn").over(running), F.lit(0)).cast("long").alias("open_prs"),
        F.coalesce(F.sum("dc").over(running), F.lit(0)).cast("long").alias("with_created"),
        F.coalesce(F.sum("ds").over(running), F.lit(0)).cast("long").alias("created_sum"),
    )
    month_date = F.add_months(F.lit(start), F.col("m"))
    t_secs = F.unix_date(month_date).cast("long") * F.lit(86400)
    return per_month.select(
        F.timestamp_seconds(t_secs).alias("month_start"),
        "open_prs",
        F.when(
            F.col("with_created") > 0,
            (F.col("with_created") * t_secs - F.col("created_sum")).cast("double")
            / F.col("with_created").cast("double")
            / F.lit(86400.0),
        ).alias("avg_open_days"),
    )


def issue_reopen_rate(raw_issues: DataFrame) -> DataFrame:
    """Per milestone of the current issue version: issues, and those ever reopened after a close.

    An issue counts as reopened when a version has the state reason
    ``reopened``, or when among its exported versions with a valid update time
    one with state ``closed`` is followed by a later one with state ``open``.
    Exact repeats and stale late arrivals do
    not reorder the history, because the order is the parsed update time,
    then the export time.  Computed per issue with a window over its own
    versions (an issue has a handful), after collapsing exact repeats.
    """
    versions = raw_issues.select(
        "id",
        parse_time("updated_at").alias("upd"),
        "exported_at",
        "state",
        F.equal_null("state_reason", F.lit("reopened")).alias("marked"),
        F.col("milestone.id").alias("milestone_id"),
    ).distinct()
    w = Window.partitionBy("id").orderBy(F.asc_nulls_first("upd"), "exported_at", "state", "milestone_id")
    flagged = versions.select(
        "id",
        "milestone_id",
        F.max(F.when((F.col("state") == F.lit("closed")) & F.col("upd").isNotNull(), F.lit(1)).otherwise(F.lit(0)))
        .over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_closed_before"),
        "state",
        "marked",
        F.row_number().over(w.orderBy(F.desc_nulls_last("upd"), F.desc("exported_at"), F.desc("state"),
                                      F.desc("milestone_id"))).alias("_rn_desc"),
    )
    per_issue = flagged.groupBy("id").agg(
        F.max(F.when(F.col("marked") | ((F.col("state") == F.lit("open")) & (F.col("_closed_before") == 1)), F.lit(1))
              .otherwise(F.lit(0))).alias("reopened"),
        F.max(F.when(F.col("_rn_desc") == 1, F.struct(F.lit(1).alias("_c"), F.col("milestone_id").alias("m"))))
        .alias("_cur"),
    )
    counts = per_issue.groupBy(F.col("_cur.m").alias("milestone_id")).agg(
        F.count(F.lit(1)).alias("issues"), F.sum("reopened").cast("long").alias("reopened_issues")
    )
    return counts.withColumn("reopened_pct", percent_of("reopened_issues", "issues"))
