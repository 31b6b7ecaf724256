"""Shares of a total computed inside one plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions.values import percent_of
from devpulse.operators.joins import attach_scalars


def with_share_of_total(counts: DataFrame, count_col: str, out_col: str = "percentage",
                        by: list | None = None, total_col: str = "_total") -> DataFrame:
    """Add ``out_col`` = rounded percent of ``count_col`` in the total of its group.

    The total is the sum of the already aggregated counts, so the input is
    scanned once.  Without ``by`` the total is a single row, broadcast to the
    counts (its size is one row by construction); with ``by`` it is a window
    sum over the (small) aggregated table.
    """
    if by:
        from pyspark.sql import Window

        w = Window.partitionBy(*by)
        out = counts.withColumn(total_col, F.sum(count_col).over(w))
    else:
        total = counts.agg(F.sum(count_col).alias(total_col))
        out = attach_scalars(counts, total)
    return out.withColumn(out_col, percent_of(count_col, total_col)).drop(total_col)
