"""Top-k selection, globally and per group, with explicit tie-breaking."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows by ``order``.

    Spark plans sort-plus-limit as a bounded top-k per task followed by a
    merge of at most ``k`` rows per task, so no global sort happens.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, by: list, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group of ``by``, numbered in ``rank_col``.

    ``row_number`` with a rank filter lets Spark insert a group limit before
    the shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
