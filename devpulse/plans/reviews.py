"""How long pull requests wait for reviews, and who writes them.

A review counts when its time is readable and its author did not write the pull request.  That test
needs only the reviewer and the pull request, so reviews are first summed up per pair of both: a pull
request or reviewer with very many reviews is small before it meets the fact table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions.time import elapsed_hours, parse_time, utc_month
from devpulse.functions.values import line_changes
from devpulse.operators.versions import latest_per_key


def current_reviews(raw_reviews: DataFrame) -> DataFrame:
    """The latest exported version of each review with a readable time."""
    shaped = raw_reviews.select(
        F.col("id").alias("review_id"),
        F.col("pull_request_id").alias("reviewed_id"),
        F.col("user.id").alias("reviewer_id"),
        "state",
        parse_time("submitted_at").alias("submitted_at"),
        "exported_at",
    )
    columns = ["reviewed_id", "reviewer_id", "state", "submitted_at"]
    return latest_per_key(shaped, "review_id", [F.col("exported_at")], columns).where("submitted_at IS NOT NULL")


def _by_others():
    """True unless reviewer and author are known to be the same."""
    return F.coalesce(F.col("reviewer_id") != F.col("user_id"), F.lit(True))


def _first_reviews(fact: DataFrame, raw_reviews: DataFrame, *columns: str) -> DataFrame:
    """Reviews of each pull request by others, and when the first one and the first approval came."""
    approved_at = F.when(F.col("state") == "APPROVED", F.col("submitted_at"))
    pairs = current_reviews(raw_reviews).groupBy("reviewed_id", "reviewer_id").agg(
        F.count("*").alias("reviews"), F.min("submitted_at").alias("review_at"), F.min(approved_at).alias("approval_at")
    )
    return fact.join(pairs, (F.col("pr_id") == F.col("reviewed_id")) & _by_others(), "left").groupBy(
        "pr_id", *columns
    ).agg(
        F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
        F.count("reviewer_id").alias("reviewers"),
        F.min("review_at").alias("first_review_at"),
        F.min("approval_at").alias("first_approval_at"),
    )


def pr_review_latency(fact: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Reviews of each pull request by others, and hours until the first one and the first approval.

    An approval that was dismissed later is a review but no approval.  Pull requests without reviews
    have 0 reviews and null times.
    """
    return _first_reviews(fact, raw_reviews, "created_at").select(
        "pr_id", "reviews", "reviewers", "first_review_at",
        elapsed_hours("created_at", "first_review_at").alias("first_review_hours"),
        elapsed_hours("created_at", "first_approval_at").alias("first_approval_hours"),
    )


def merge_lead_time_stages(merged: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Where the time to merge goes: mean hours until the first review, until approval and until the merge.

    Means are taken per UTC month of the merge, over pull requests that went through all stages in order.
    """
    times = ["created_at", "first_review_at", "first_approval_at", "merged_at"]
    staged = F.coalesce(F.expr(" AND ".join(f"{a} <= {b}" for a, b in zip(times, times[1:]))), F.lit(False))
    stages = ["wait_hours", "review_hours", "merge_hours"]
    return _first_reviews(merged, raw_reviews, "created_at", "merged_at").groupBy(
        utc_month("merged_at").alias("merge_month")
    ).agg(
        F.count("*").alias("merged_prs"), F.count_if(staged).alias("staged_prs"),
        *[F.avg(F.when(staged, elapsed_hours(a, b))).alias(name) for name, a, b in zip(stages, times, times[1:])],
    )


def reviewer_load(fact: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Reviews, pull requests, changed lines and share of all reviews per UTC month and reviewer.

    Reviews of pull requests that are not in the fact table count, but add no lines.
    """
    pairs = current_reviews(raw_reviews).groupBy(
        utc_month("submitted_at").alias("month"), "reviewer_id", "reviewed_id"
    ).agg(F.count("*").alias("reviews"))
    loads = pairs.join(fact, F.col("pr_id") == F.col("reviewed_id"), "left").where(_by_others()).groupBy(
        "month", "reviewer_id"
    ).agg(
        F.sum("reviews").alias("reviews"),
        F.count("*").alias("pull_requests"),
        F.sum(line_changes()).alias("line_changes"),
    )
    # One row per reviewer and month is left here.
    of_month = F.sum("reviews").over(Window.partitionBy("month"))
    return loads.withColumn("share", F.col("reviews") / of_month)
