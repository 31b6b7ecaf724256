"""Developments over months: returning contributors, milestone burndown and label changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions.time import parse_time, utc_date


def contributor_retention(fact: DataFrame) -> DataFrame:
    """Per cohort of first-time authors, how many opened pull requests again in each later month.

    A cohort is the UTC month of an author's first pull request.  Months without any returning author
    have no row.
    """
    active = fact.where("user_id IS NOT NULL AND created_at IS NOT NULL").select(
        "user_id", F.trunc(utc_date("created_at"), "month").alias("month")
    ).distinct()
    months = active.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = months.groupBy("cohort", since.alias("months_since")).agg(F.count("*").alias("active_authors"))
    # Every author of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_authors"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since", "active_authors", "cohort_size",
        (F.col("active_authors") / F.col("cohort_size")).alias("retention"),
    )


def milestone_burndown(issues: DataFrame, first: str, last: str) -> DataFrame:
    """Issues opened, closed and remaining per milestone before each UTC month start from ``first`` to ``last``.

    Issues without a creation time, and closed ones without a closing time, are left out.  Issues are
    counted per month first; only these counts are then carried on to the later month starts.
    """
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    is_closed = F.coalesce(F.col("state") == "closed", F.lit(False))
    placed = issues.where(F.col("created_at").isNotNull() & (~is_closed | F.col("closed_at").isNotNull()))

    def counted_from(instant):
        return F.greatest(F.add_months(F.trunc(utc_date(instant), "month"), 1), first)

    opened = F.struct(counted_from(F.col("created_at")).alias("start"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    closed = F.when(is_closed, F.struct(
        counted_from(F.greatest("created_at", "closed_at")).alias("start"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    changes = placed.select("milestone_id", F.explode(F.array_compact(F.array(opened, closed))).alias("c")).groupBy(
        "milestone_id", "c.start").agg(F.sum("c.opened").alias("opened"), F.sum("c.closed").alias("closed"))
    starts = F.explode(F.sequence("start", last, F.expr("interval 1 month"))).alias("month")
    totals = changes.where(F.col("start") <= last).select("milestone_id", starts, "opened", "closed").groupBy(
        "milestone_id", "month").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    return totals.select(
        "milestone_id", F.timestamp_seconds(F.unix_date("month").cast("long") * 86400).alias("month_start"),
        "opened", "closed", (F.col("opened") - F.col("closed")).alias("remaining"),
    )


def label_churn_by_version(raw_prs: DataFrame) -> DataFrame:
    """Labels added and removed between consecutive versions of each pull request.

    Versions are ordered by update and export time; rows equal in both are one version with the labels
    of all of them.  Rows without a readable update time are left out.  A label is its id and name.
    """
    labels = F.transform("labels", lambda x: F.struct(x["id"].alias("label_id"), x["name"].alias("label_name")))
    versions = raw_prs.select(
        F.col("id").alias("pr_id"), parse_time("updated_at").alias("updated_at"), "exported_at",
        F.coalesce(labels, F.array().cast("array<struct<label_id: bigint, label_name: string>>")).alias("labels"),
    ).where("updated_at IS NOT NULL").groupBy("pr_id", "updated_at", "exported_at").agg(
        F.array_distinct(F.flatten(F.collect_set("labels"))).alias("labels"))
    own = Window.partitionBy("pr_id").orderBy("updated_at", "exported_at")
    compared = versions.withColumn("before", F.lag("labels").over(own)).where("before IS NOT NULL")

    def changes(kept, lost, change):
        return F.transform(F.array_except(kept, lost), lambda x: F.struct(x.label_id, x.label_name, F.lit(change).alias("change")))

    both = F.concat(changes("labels", "before", "added"), changes("before", "labels", "removed"))
    return compared.select("pr_id", "updated_at", "exported_at", F.inline(both).alias("label_id", "label_name", "change"))
