"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from propensity.sources.tables import materialize, release


def _star(links: DataFrame, upward: bool) -> DataFrame:
    """Connect each node's neighbours (larger ones, or smaller ones and itself) to its smallest neighbour."""
    if upward:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        moved = down.join(least, "a").select("b", "least").toDF("a", "b").union(least.toDF("a", "b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; the component is its smallest node.

    Alternates large-star and small-star steps until the links stop changing,
    which takes a number of steps that grows with the logarithm of the longest
    chain.  Each step is written to the shared folder, so a lost executor costs
    one step at most.  An empty table of links gives an empty result.
    """
    now = materialize(links.select("a", "b").where("a <> b").distinct(), "components-0")
    mark, step = None, 0
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        mark, step = seen, step + 1
        before = now
        now = materialize(_star(_star(before, upward=True), upward=False), f"components-{step}")
        release(before)
