"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import store


def _digest(edges: DataFrame) -> tuple:
    """What tells one set of distinct links from another: their number and two sums of hashes."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node in ``links`` (``a``, ``b``); the root is the smallest node.

    Each round points every node at the smallest node it can see and then
    replaces links by links to that node, so paths shorten by a constant factor
    and the number of rounds grows with the logarithm of the longest path. A
    node with very many links is only ever reduced to a minimum, never gathered.
    """
    edges = store(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    before = _digest(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours move to the smallest neighbour (or the node itself) ...
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        moved = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        kept = lowest.where("low < a").select("a", F.col("low").alias("b"))
        large = moved.unionByName(kept).distinct()
        # ... then smaller neighbours do.
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        smaller = large.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        after = store(smaller.unionByName(least.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = _digest(after)
        if now == before:
            break
        edges, before = after, now
    inner = edges.select(F.col("a").alias("node"))
    roots = edges.select(F.col("b").alias("node")).distinct().join(inner, "node", "left_anti")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root"))
    )
