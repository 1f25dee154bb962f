"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import stored


def _nearest(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (a, b) with the smallest node among itself and its partners ``b``."""
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(_nearest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    near = _nearest(links)
    moved = links.join(near, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(near.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (two columns of numbers) with the smallest node they can reach.

    Large-star and small-star steps alternate until the links stop changing; the number
    of rounds grows with the logarithm of the longest chain. Every step is a grouping
    with partial results and a join, so a node with very many links is spread by Spark.
    Links from a node to itself and repeated links do no harm; without links the result
    is empty. Returns ``node`` and ``component`` for each node that has a link.
    """
    a, b = links.columns
    now = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b").distinct(), "links")
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            break
        mark = seen
        now = stored(_small_star(_large_star(now).distinct()).distinct(), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
