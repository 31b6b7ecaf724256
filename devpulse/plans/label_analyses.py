"""Label analyses over the bridge: per-milestone shares, co-occurrence, sizes, conflicts.

The bridge is small per pull request (a handful of labels), but a label or a
milestone may be very large, so every step aggregates before it shuffles
and nothing collects a label's or a milestone's rows in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions.values import line_changes
from devpulse.operators.ranking import top_k_per_group
from devpulse.operators.shares import with_share_of_total


def _with_milestone(labels: DataFrame, fact: DataFrame) -> DataFrame:
    # One fact row per pr_id, so the join never multiplies bridge rows.
    return labels.join(fact.select("pr_id", "milestone_id"), "pr_id", "left")


def label_share_by_milestone(labels: DataFrame, fact: DataFrame) -> DataFrame:
    """Per (milestone, label): bridge rows and their percent of the milestone's rows.

    The milestone total is a window sum over the aggregated counts, which
    hold one row per label and milestone, not one per assignment.
    """
    counts = _with_milestone(labels, fact).groupBy("milestone_id", "label_id", "label_name").agg(
        F.count(F.lit(1)).alias("label_count")
    )
    return with_share_of_total(counts, "label_count", "percentage", by=["milestone_id"])


def top_labels_per_milestone(labels: DataFrame, fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most used labels in each milestone, ties to the lower id then name."""
    ranked = top_k_per_group(
        label_share_by_milestone(labels, fact),
        ["milestone_id"],
        [F.desc("label_count"), F.asc_nulls_last("label_id"), F.asc_nulls_last("label_name")],
        k,
    )
    return ranked.select(
        "milestone_id", F.col("rank").cast("int").alias("rank"), "label_id", "label_name", "label_count", "percentage"
    )


def label_cooccurrence(labels: DataFrame) -> DataFrame:
    """Pairs of different labels carried by the same pull request, and how many do.

    Each pull request's distinct label ids become one sorted set; identical
    sets are counted first, so the pairs are generated once per distinct set
    (weighted by its count), not once per pull request.  The pairs of a set
    come from array functions inside one row, so no self-join is needed.
    """
    sets = (
        labels.where(F.col("label_id").isNotNull())
        .select("pr_id", "label_id")
        .distinct()
        .groupBy("pr_id")
        .agg(F.array_sort(F.collect_list("label_id")).alias("ids"))
        .where(F.size("ids") >= 2)
    )
    weighted = sets.groupBy("ids").agg(F.count(F.lit(1)).alias("n"))
    pairs = weighted.select(
        "n",
        F.explode(
            F.flatten(
                F.transform(
                    "ids",
                    lambda a, i: F.transform(
                        F.slice("ids", i + 2, F.size("ids")), lambda b: F.struct(a.alias("label_a"), b.alias("label_b"))
                    ),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy(F.col("p.label_a").alias("label_a"), F.col("p.label_b").alias("label_b")).agg(
        F.sum("n").alias("prs")
    )


def lines_per_label(labels: DataFrame, fact: DataFrame) -> DataFrame:
    """Per label: pull requests carrying it and their total and mean lines changed.

    A pull request counts once per (label id, name) however many colours
    the label had, because the bridge is first reduced to distinct triples.
    """
    carried = labels.select("pr_id", "label_id", "label_name").distinct()
    sized = carried.join(fact.select("pr_id", line_changes().alias("line_changes")), "pr_id", "left")
    return sized.groupBy("label_id", "label_name").agg(
        F.count(F.lit(1)).alias("prs"),
        F.sum("line_changes").alias("total_lines"),
        F.avg("line_changes").alias("avg_lines"),
    )


def label_color_conflicts(raw_prs: DataFrame) -> DataFrame:
    """Label ids seen with more than one colour or more than one name in the export.

    The distinct values are gathered per label id after removing repeats,
    so each set holds only the (few) distinct colours or names.
    """
    elements = raw_prs.select(F.explode("labels").alias("l")).select(
        F.col("l.id").alias("label_id"), F.col("l.color").alias("color"), F.col("l.name").alias("name")
    ).where(F.col("label_id").isNotNull())
    variants = elements.groupBy("label_id", "color", "name").agg(F.count(F.lit(1)).alias("n"))
    per_label = variants.groupBy("label_id").agg(
        F.array_sort(F.collect_set("color")).alias("colors"),
        F.array_sort(F.collect_set("name")).alias("names"),
        F.sum("n").alias("n_rows"),
    )
    return per_label.where((F.size("colors") > 1) | (F.size("names") > 1))
