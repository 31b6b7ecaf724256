"""The development-activity metrics over the warehouse model.

* how long still-open pull requests have been open (at an instant ``as_of``),
* hours from an issue's creation to the merge of the pull request with the
  same number,
* the most used labels and their share of all label assignments,
* mean and median, across milestones, of the lines changed per milestone.

``as_of`` pins "now": the same inputs give the same answers whenever they run.
All answers are one-row (or small) DataFrames; nothing is collected.
"""

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions.time import age_days, as_instant, elapsed_hours
from devpulse.functions.values import line_changes
from devpulse.operators.joins import attach_scalars, join_null_safe
from devpulse.operators.quantiles import approx_quantiles, lower_quantile
from devpulse.operators.ranking import top_k
from devpulse.operators.shares import with_share_of_total


def filter_open_prs(fact: DataFrame) -> DataFrame:
    """Fact rows whose current state is exactly ``open`` (case-sensitive)."""
    return fact.where(F.col("state") == F.lit("open"))


def filter_merged_prs(fact: DataFrame) -> DataFrame:
    """Fact rows that are ``closed`` and carry a parsed merge time."""
    return fact.where((F.col("state") == F.lit("closed")) & F.col("merged_at").isNotNull())


def pr_issue_join(fact: DataFrame, issues: DataFrame, extra: tuple = ()) -> DataFrame:
    """Merged pull requests paired with every issue id carrying their number.

    An equi-join on ``issue_no``: null numbers never match and a number held
    by several issue ids yields one row per id.  Both sides grow with the
    data, so no broadcast is forced; adaptive execution may still broadcast a
    side that turns out small, and splits a skewed number across tasks.
    ``extra`` names further fact columns to carry along.
    """
    merged = filter_merged_prs(fact).select(
        "pr_id",
        "issue_no",
        F.col("created_at").alias("pr_created_at"),
        F.col("merged_at").alias("pr_merged_at"),
        F.col("state").alias("pr_state"),
        *extra,
    )
    side = issues.select("issue_id", "issue_no", F.col("created_at").alias("issue_created_at"))
    joined = merged.join(side, on="issue_no", how="inner")
    return joined.select(
        "pr_id", "issue_no", "issue_id", "pr_created_at", "pr_merged_at", "pr_state", "issue_created_at", *extra
    )


def open_pr_age_days(fact: DataFrame, as_of) -> DataFrame:
    """Age in days at ``as_of`` of every still-open pull request."""
    return filter_open_prs(fact).select(
        "pr_id", "created_at", age_days("created_at", as_instant(as_of)).alias("age_days")
    )


def issue_to_merge_hours(pairs: DataFrame, extra: tuple = ()) -> DataFrame:
    """Signed hours from issue creation to pull-request merge per joined pair."""
    return pairs.select(
        "pr_id", "issue_id", elapsed_hours("issue_created_at", "pr_merged_at").alias("hours"), *extra
    )


def pr_line_changes(fact: DataFrame) -> DataFrame:
    """Lines changed by each pull request (null when a counter is null)."""
    return fact.select("pr_id", "milestone_id", line_changes().alias("line_changes"))


def milestone_line_totals(fact: DataFrame) -> DataFrame:
    """Total lines changed per milestone; no milestone is one null group.

    ``sum`` skips nulls and is null for a group of nulls.  Partial
    aggregation absorbs a very large milestone before the shuffle.
    """
    return pr_line_changes(fact).groupBy("milestone_id").agg(F.sum("line_changes").alias("total_lines"))


def avg_open_pr_age(fact: DataFrame, as_of) -> DataFrame:
    """Mean age in days of still-open pull requests at ``as_of``."""
    return open_pr_age_days(fact, as_of).agg(F.avg("age_days").alias("avg_open_days"))


def avg_issue_to_merge(fact: DataFrame, issues: DataFrame) -> DataFrame:
    """Mean hours from issue creation to merge over all joined pairs."""
    hours = issue_to_merge_hours(pr_issue_join(fact, issues))
    return hours.agg(F.avg("hours").alias("avg_resolution_hours"))


def label_counts(labels: DataFrame) -> DataFrame:
    """Label assignments per (label_id, label_name) of the bridge."""
    return labels.groupBy("label_id", "label_name").agg(F.count(F.lit(1)).alias("label_count"))


def label_assignment_total(labels: DataFrame) -> DataFrame:
    """Number of label assignments (rows of the bridge), 0 when empty."""
    return labels.agg(F.count(F.lit(1)).alias("total_assignments"))


def label_share(labels: DataFrame) -> DataFrame:
    """Each label's percentage of all label assignments, rounded to 2 decimals."""
    return with_share_of_total(label_counts(labels), "label_count", "percentage")


def top_labels(labels: DataFrame, top_n: int = 3) -> DataFrame:
    """The ``top_n`` most assigned labels and their share of all assignments.

    Ties on the count go to the lower label id, then the lower name.
    """
    ranked = top_k(
        label_share(labels),
        [F.desc("label_count"), F.asc_nulls_last("label_id"), F.asc_nulls_last("label_name")],
        top_n,
    )
    return ranked.select("label_name", "percentage")


def line_stats(totals: DataFrame, relative_error: float | None = None) -> DataFrame:
    """Mean and median of ``total_lines``, nulls left out."""
    values = totals.where(F.col("total_lines").isNotNull()).select(F.col("total_lines").cast("double").alias("v"))
    mean = values.agg(F.avg("v").alias("avg_lines"))
    if relative_error is None:
        median = lower_quantile(values, "v", 0.5, out_col="median_lines").select("median_lines")
    else:
        accuracy = max(1, int(round(1.0 / relative_error)))
        median = values.agg(F.percentile_approx("v", 0.5, accuracy).cast("double").alias("median_lines"))
    # One row always: the mean row exists even on empty input; the (at most one
    # row) median is broadcast onto it.
    return attach_scalars(mean, median, how="left").select("avg_lines", "median_lines")


def milestone_line_stats(fact: DataFrame, include_unassigned: bool = True,
                         relative_error: float | None = None) -> DataFrame:
    """Mean and median across milestones of per-milestone total lines changed.

    By default the median is exact: the lower median (position ``ceil(n/2)``).
    ``relative_error`` switches to a sketch whose rank may be off by that
    fraction of ``n``.  ``include_unassigned=False`` leaves out the group of
    pull requests without a milestone.
    """
    totals = milestone_line_totals(fact)
    if not include_unassigned:
        totals = totals.where(F.col("milestone_id").isNotNull())
    return line_stats(totals, relative_error)


def median_issue_to_merge_hours(fact: DataFrame, issues: DataFrame) -> DataFrame:
    """Number of issue-to-merge pairs with hours and their exact lower median."""
    hours = issue_to_merge_hours(pr_issue_join(fact, issues)).where(F.col("hours").isNotNull())
    pairs = hours.agg(F.count(F.lit(1)).alias("pairs"))
    median = lower_quantile(hours, "hours", 0.5, out_col="median_hours").select("median_hours")
    return attach_scalars(pairs, median, how="left").select("pairs", "median_hours")


def approx_merge_hours_percentiles(fact: DataFrame, issues: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of issue-to-merge hours.

    Each value is an input value whose rank is within ``n / accuracy`` of
    the target rank (the sketch is mergeable, so no task holds all values).
    """
    hours = issue_to_merge_hours(pr_issue_join(fact, issues)).where(F.col("hours").isNotNull())
    q = approx_quantiles(hours, "hours", [0.5, 0.9, 0.99], accuracy)
    return q.select(
        "n",
        *[F.when(F.col("n") > 0, F.col(f"q{i}")).alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


def activity_report(fact: DataFrame, issues: DataFrame, labels: DataFrame, as_of=None, top_n: int = 3) -> DataFrame:
    """The four answers as rows (metric, label, value), values rounded to 2 decimals.

    ``as_of`` defaults to the start of the current UTC second, fixed once for
    the whole report.
    """
    if as_of is None:
        as_of = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    when = as_instant(as_of)
    return report_rows(avg_open_pr_age(fact, when), avg_issue_to_merge(fact, issues), milestone_line_stats(fact),
                       top_labels(labels, top_n))


def report_rows(open_age: DataFrame, resolution: DataFrame, lines: DataFrame, shares: DataFrame) -> DataFrame:
    """The rows of the report from its four answers: three of one row each, and the top labels."""
    null_label = F.lit(None).cast("string")
    # The scalar answers are one row each; joined into one row and unpivoted,
    # every input pipeline appears once in the plan.
    scalars = attach_scalars(attach_scalars(open_age, resolution), lines).select(F.expr(
        "stack(4, 0, 'avg_open_days', avg_open_days, 1, 'avg_resolution_hours', avg_resolution_hours, "
        "3, 'avg_lines', avg_lines, 4, 'median_lines', median_lines) AS (_ord, metric, value)"
    )).select("metric", null_label.alias("label"), F.col("value").cast("double").alias("value"), "_ord")
    shares = shares.select(
        F.lit("percentage").alias("metric"), F.col("label_name").alias("label"),
        F.col("percentage").alias("value"), F.lit(2).alias("_ord"))
    report = scalars.unionByName(shares).orderBy("_ord", F.desc("value"), "label")
    return report.select("metric", "label", F.round(F.col("value").cast("double"), 2).alias("value"))


def issue_state_reason_counts(issues: DataFrame) -> DataFrame:
    """Current issues per (state, state_reason), nulls as groups."""
    return issues.groupBy("state", "state_reason").agg(F.count(F.lit(1)).alias("issues"))


def issue_close_hours_by_reason(issues: DataFrame) -> DataFrame:
    """Closed issues per closing reason: count, mean and exact lower-median hours open.

    The median uses the distributed exact quantile, so a reason holding most
    issues is never sorted or gathered in one task.
    """
    closed = issues.where(F.col("state") == F.lit("closed")).select(
        "state_reason", elapsed_hours("created_at", "closed_at").alias("hours")
    )
    stats = closed.groupBy("state_reason").agg(
        F.count(F.lit(1)).alias("issues"), F.avg("hours").alias("avg_hours")
    )
    median = lower_quantile(closed, "hours", 0.5, by=["state_reason"], out_col="median_hours").select(
        "state_reason", "median_hours"
    )
    return join_null_safe(stats, median, ["state_reason"], how="left").select(
        "state_reason", "issues", "avg_hours", "median_hours"
    )
