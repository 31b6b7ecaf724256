"""Dimensions that give the ids of people and milestones in the warehouse their names.

Both take every exported row, old versions included, so each id in the model tables has its row.  The
newest export that knows a value wins; it is found by a maximum, which is combined before the shuffle,
so a bot or milestone that most rows carry is one row per task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.functions.time import parse_time


def _newest(column: str) -> Column:
    """The value of the latest export that has one; null if none has."""
    known = F.when(F.col(column).isNotNull(), F.struct("exported_at", column))
    return F.max(known)[column].alias(column)


def dim_users(raw_prs: DataFrame, raw_issues: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """One row per person or bot seen in any export: ``user_id``, ``login`` and ``type``."""
    seen = [df.select("exported_at", "user.id", "user.login", "user.type") for df in (raw_prs, raw_issues, raw_reviews)]
    closers = raw_issues.select("exported_at", "closed_by.id", "closed_by.login", F.lit(None).cast("string").alias("type"))
    people = reduce(DataFrame.union, [*seen, closers]).where("id IS NOT NULL")
    return people.groupBy(F.col("id").alias("user_id")).agg(_newest("login"), _newest("type"))


def dim_milestones(raw_prs: DataFrame, raw_issues: DataFrame) -> DataFrame:
    """One row per milestone, with all values from the latest export that carries it."""
    seen = [df.select("exported_at", "milestone.*") for df in (raw_prs, raw_issues)]
    newest = seen[0].union(seen[1]).where("id IS NOT NULL").groupBy(F.col("id").alias("milestone_id")).agg(
        F.max(F.struct("exported_at", "number", "title", "state", "due_on")).alias("m"))
    return newest.select("milestone_id", "m.number", "m.title", "m.state", parse_time("m.due_on").alias("due_on"))
