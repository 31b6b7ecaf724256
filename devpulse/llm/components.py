"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.stored import stored


def _state(links: DataFrame) -> tuple:
    """A fingerprint of a set of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns ``a`` and ``b``) to the smallest node it can reach.

    Returns ``node`` and ``component``.  Nodes are compared by value and must not be null; repeated
    links and links of a node with itself do no harm.  In each round every node first ties its
    larger neighbours, then its smaller ones, to the smallest it knows, until only stars are left.
    The number of rounds grows with the logarithm of the longest path.  Minima are taken before the
    shuffle, and only node pairs travel, so a node with very many links is split like any other row.
    """
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    stars = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before, now = None, _state(stars)
    while now != before:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Now a > b in each link.
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a")
        stars = stored(
            small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(smallest).distinct(),
            "links",
        )
        before, now = now, _state(stars)
    return nodes.join(stars.select(F.col("a").alias("node"), F.col("b").alias("m")), "node", "left").select(
        "node", F.coalesce("m", "node").alias("component")
    )
