"""How long a new pull request will take to merge, learned from past merges.

The model is a regression of the logarithm of the hours on who opened the pull request: people differ
far more from each other than merges of one person do.  Each author's mean is drawn towards that of
their account type, and that towards the mean of all, by as much as ``PRIOR_MERGES`` further merges
there would do.  So an author with few merges, or none, gets a sensible forecast.  Both are known when a
pull request opens; nothing that changes later is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.functions.time import as_instant, elapsed_hours
from devpulse.operators.joins import attach_scalars, join_null_safe

PRIOR_MERGES = 10
#: The forecast if there is no past merge to learn from.
DEFAULT_HOURS = 24.0


def _drawn(towards: str) -> Column:
    """The mean of ``n`` values that add up to ``total``, drawn towards another mean."""
    return (F.col("total") + PRIOR_MERGES * F.col(towards)) / (F.col("n") + PRIOR_MERGES)


def predict_merge_hours(prs: DataFrame, t) -> DataFrame:
    """Forecast for every pull request created at or after ``t``, learned from merges before ``t``.

    ``prs`` has one row per pull request with ``pr_id``, ``state``, ``created_at``, ``merged_at``, ``user_id``
    and ``user_type``.  Returns ``pr_id``, ``predicted_hours`` (always positive) and ``actual_hours``
    (null if not merged).
    """
    merged = F.expr("state = 'closed' AND merged_at IS NOT NULL")
    hours = F.when(merged, elapsed_hours("created_at", "merged_at"))
    past = prs.where(merged & (F.col("merged_at") < as_instant(t)) & (hours > 0)).select(
        "user_id", "user_type", F.log(hours).alias("y"))
    authors = past.groupBy("user_id", "user_type").agg(F.count("*").alias("n"), F.sum("y").alias("total"))
    overall = past.agg(F.avg("y").alias("all_mean"))
    types = attach_scalars(past.groupBy("user_type").agg(F.count("*").alias("n"), F.sum("y").alias("total")), overall)
    types = types.select("user_type", _drawn("all_mean").alias("type_mean"))
    authors = join_null_safe(authors, types, ["user_type"])
    authors = authors.select("user_id", "user_type", _drawn("type_mean").alias("author_mean"))

    new = prs.where(F.col("created_at") >= as_instant(t)).select("pr_id", "user_id", "user_type", hours.alias("actual_hours"))
    known = join_null_safe(join_null_safe(new, authors, ["user_id", "user_type"], "left"), types, ["user_type"], "left")
    known = attach_scalars(known, overall)
    return known.select("pr_id", F.coalesce(
        F.exp(F.coalesce("author_mean", "type_mean", "all_mean")), F.lit(DEFAULT_HOURS)).alias("predicted_hours"), "actual_hours")
