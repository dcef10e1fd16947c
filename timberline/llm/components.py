"""Connected components of a graph given as a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberline.llm.scratch import Scratch


def _lowest(pairs: DataFrame) -> DataFrame:
    """Smallest neighbour of each node, combined on every task before the shuffle."""
    return pairs.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Columns (a, b): each linked node but the smallest of its component, and that smallest node.

    ``links`` has columns (a, b) of a type with an order; direction, repeats and self
    links do not matter, null ends are ignored.  Each round links every node to the
    smallest of its neighbours, first on the larger side, then on the smaller side, so
    that the number of rounds grows with the logarithm of a component's width.  Nodes
    with very many links only pass through partial minima and joins.
    """
    table = scratch.keep("links-0", links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state, turn = None, 0
    while True:
        both = table.union(table.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _lowest(both).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = scratch.keep(f"large-{turn}", large)
        low = _lowest(large)
        small = large.join(low, "a")
        small = small.select("a", F.col("low").alias("b")).union(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        turn += 1
        following = scratch.keep(f"links-{turn}", small.distinct())
        scratch.drop(f"large-{turn - 1}", f"links-{turn - 1}")
        table = following
        seen = table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return table
        state = seen
