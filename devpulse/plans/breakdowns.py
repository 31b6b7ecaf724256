"""Breakdowns of the activity metrics by milestone, author, age band and calendar time.

All of them are grouped aggregations over the warehouse model.  Spark
aggregates partially in every task before the shuffle, so a very large group
(the ``Backlog`` milestone, the bot author, the no-milestone group) shrinks
to one row per task before it moves.  Calendar grouping uses UTC whatever the
session time zone is.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions.time import age_days, as_instant, elapsed_hours, utc_date, utc_month
from devpulse.functions.values import line_changes, percent_of
from devpulse.operators.joins import join_null_safe
from devpulse.operators.quantiles import lower_quantile
from devpulse.operators.ranking import top_k
from devpulse.plans import metrics

# Age bands of open pull requests: name, lower bound in days (inclusive), upper bound (exclusive).
AGE_BANDS = [
    ("lt_1d", None, 1),
    ("1_7d", 1, 7),
    ("7_30d", 7, 30),
    ("30_90d", 30, 90),
    ("90_365d", 90, 365),
    ("ge_365d", 365, None),
]


def _is_merged() -> F.Column:
    return (F.col("state") == F.lit("closed")) & F.col("merged_at").isNotNull()


def open_pr_age_by_milestone(fact: DataFrame, as_of) -> DataFrame:
    """Count and mean age in days of still-open pull requests per milestone."""
    ages = metrics.filter_open_prs(fact).select(
        "milestone_id", age_days("created_at", as_instant(as_of)).alias("age_days")
    )
    return ages.groupBy("milestone_id").agg(
        F.count(F.lit(1)).alias("open_prs"), F.avg("age_days").alias("avg_open_days")
    )


def issue_to_merge_by_milestone(fact: DataFrame, issues: DataFrame) -> DataFrame:
    """Issue-to-merge pairs and their mean hours per milestone of the pull request."""
    pairs = metrics.pr_issue_join(fact, issues, extra=("milestone_id",))
    hours = metrics.issue_to_merge_hours(pairs, extra=("milestone_id",))
    return hours.groupBy("milestone_id").agg(F.count(F.lit(1)).alias("pairs"), F.avg("hours").alias("avg_hours"))


def issue_to_merge_by_month(fact: DataFrame, issues: DataFrame) -> DataFrame:
    """Issue-to-merge pairs and their mean hours per UTC month of the merge."""
    pairs = metrics.pr_issue_join(fact, issues)
    hours = pairs.select(
        utc_month("pr_merged_at").alias("merge_month"),
        elapsed_hours("issue_created_at", "pr_merged_at").alias("hours"),
    )
    return hours.groupBy("merge_month").agg(F.count(F.lit(1)).alias("pairs"), F.avg("hours").alias("avg_hours"))


def milestone_pr_summary(fact: DataFrame) -> DataFrame:
    """Per milestone: pull requests, open ones, merged ones and lines changed."""
    return fact.groupBy("milestone_id").agg(
        F.count(F.lit(1)).alias("prs"),
        F.count_if(F.col("state") == F.lit("open")).alias("open_prs"),
        F.count_if(_is_merged()).alias("merged_prs"),
        F.sum(line_changes()).alias("total_lines"),
        F.avg(line_changes()).alias("avg_lines_per_pr"),
    )


def author_pr_summary(fact: DataFrame) -> DataFrame:
    """Per author: pull requests, merged ones, lines added and deleted, mean comments."""
    return fact.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("prs"),
        F.count_if(_is_merged()).alias("merged_prs"),
        F.sum("additions").alias("total_additions"),
        F.sum("deletions").alias("total_deletions"),
        F.avg("comments").alias("avg_comments"),
    )


def top_authors_by_lines(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authors with the most lines changed; ties go to the lower user id.

    The ranking is a bounded top-k (no global sort); only the ``k`` winners
    are numbered.
    """
    totals = (
        fact.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum(line_changes()).alias("total_lines"), F.count(F.lit(1)).alias("prs"))
        .where(F.col("total_lines").isNotNull())
    )
    best = top_k(totals, [F.desc("total_lines"), F.asc("user_id")], k)
    # At most k rows remain, so numbering them in one window is cheap.
    w = Window.orderBy(F.desc("total_lines"), F.asc("user_id"))
    return best.select(F.row_number().over(w).alias("rank"), "user_id", "total_lines", "prs")


def _band(age: F.Column) -> F.Column:
    expr = F.when(age.isNull(), F.lit("unknown"))
    for name, low, high in AGE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (age >= F.lit(float(low)))
        if high is not None:
            cond = cond & (age < F.lit(float(high)))
        expr = expr.when(cond, F.lit(name))
    return expr


def open_pr_age_buckets(fact: DataFrame, as_of) -> DataFrame:
    """Open pull requests per age band, every band present even when empty.

    One global aggregation counts all bands at once (one ``count_if`` per
    band), then the single row is unpivoted into one row per band.
    """
    age = age_days("created_at", as_instant(as_of))
    names = [b[0] for b in AGE_BANDS] + ["unknown"]
    banded = metrics.filter_open_prs(fact).select(_band(age).alias("band"))
    counts = banded.agg(*[F.count_if(F.col("band") == F.lit(n)).alias(f"_{i}") for i, n in enumerate(names)])
    stacked = ", ".join(f"'{n}', _{i}" for i, n in enumerate(names))
    return counts.select(F.expr(f"stack({len(names)}, {stacked}) AS (band, open_prs)"))


def merged_prs_per_day(fact: DataFrame) -> DataFrame:
    """Merged pull requests per UTC calendar day of the merge."""
    merged = metrics.filter_merged_prs(fact).select(utc_date("merged_at").alias("merge_date"))
    return merged.groupBy("merge_date").agg(F.count(F.lit(1)).alias("merged_prs"))


def pr_monthly_activity(fact: DataFrame) -> DataFrame:
    """Pull requests created, closed and merged per UTC month.

    Each fact row emits up to three month events in one pass (no union of
    three scans); a null time emits nothing.
    """
    events = F.array(
        F.struct(utc_month("created_at").alias("month"), F.lit(1).alias("c"), F.lit(0).alias("cl"), F.lit(0).alias("m")),
        F.struct(utc_month("closed_at").alias("month"), F.lit(0).alias("c"), F.lit(1).alias("cl"), F.lit(0).alias("m")),
        F.struct(
            F.when(_is_merged(), utc_month("merged_at")).alias("month"),
            F.lit(0).alias("c"), F.lit(0).alias("cl"), F.lit(1).alias("m"),
        ),
    )
    exploded = fact.select(F.explode(events).alias("e")).select("e.*").where(F.col("month").isNotNull())
    return exploded.groupBy("month").agg(
        F.sum("c").cast("long").alias("created"),
        F.sum("cl").cast("long").alias("closed"),
        F.sum("m").cast("long").alias("merged"),
    )


def merged_prs_without_issue(fact: DataFrame, issues: DataFrame) -> DataFrame:
    """Merged pull requests with no issue of their number (null numbers included)."""
    merged = metrics.filter_merged_prs(fact).select("pr_id", "issue_no", "merged_at")
    return merged.join(issues.select("issue_no").where(F.col("issue_no").isNotNull()), "issue_no", "left_anti") \
        .select("pr_id", "issue_no", "merged_at")


def issues_without_pr(fact: DataFrame, issues: DataFrame) -> DataFrame:
    """Issues whose number belongs to no pull request (null numbers included)."""
    numbers = fact.select("issue_no").where(F.col("issue_no").isNotNull())
    return issues.select("issue_id", "issue_no", "state", "created_at").join(numbers, "issue_no", "left_anti") \
        .select("issue_id", "issue_no", "state", "created_at")


def closed_unmerged_share_by_milestone(fact: DataFrame) -> DataFrame:
    """Per milestone, closed pull requests and the share closed without a merge."""
    closed = fact.where(F.col("state") == F.lit("closed"))
    counts = closed.groupBy("milestone_id").agg(
        F.count(F.lit(1)).alias("closed_prs"),
        F.count_if(F.col("merged_at").isNull()).alias("unmerged_prs"),
    )
    return counts.withColumn("unmerged_pct", percent_of("unmerged_prs", "closed_prs"))


def pr_close_hours_by_author(fact: DataFrame) -> DataFrame:
    """Per author: closed pull requests, mean and exact lower-median hours from creation to close.

    Hours are (closed_at - created_at) in epoch seconds / 3600 over fact rows
    whose state is exactly ``closed``; rows missing either time count in
    ``closed_prs`` but not in the hours.  The median is the exact lower
    median computed without gathering an author's rows in one task, so a
    very prolific author (a bot) is handled like any other.
    """
    closed = fact.where(F.col("state") == F.lit("closed")).select(
        "user_id", elapsed_hours("created_at", "closed_at").alias("hours")
    )
    stats = closed.groupBy("user_id").agg(F.count(F.lit(1)).alias("closed_prs"), F.avg("hours").alias("avg_hours"))
    median = lower_quantile(closed, "hours", 0.5, by=["user_id"], out_col="median_hours").select(
        "user_id", "median_hours"
    )
    return join_null_safe(stats, median, ["user_id"], how="left").select(
        "user_id", "closed_prs", "avg_hours", "median_hours"
    )
