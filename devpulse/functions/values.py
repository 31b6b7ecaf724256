"""Scalar value expressions shared by the metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_changes(additions="additions", deletions="deletions") -> Column:
    """Lines changed by a pull request; null when either counter is null."""
    a = F.col(additions) if isinstance(additions, str) else additions
    d = F.col(deletions) if isinstance(deletions, str) else deletions
    return a + d


def percent_of(part, whole, digits: int = 2) -> Column:
    """``round(part / whole * 100, digits)``, dividing first and rounding half up.

    A zero or null ``whole`` gives null rather than an error.
    """
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.round(F.try_divide(p.cast("double"), w.cast("double")) * F.lit(100.0), digits)
