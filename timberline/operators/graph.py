"""Reachability over an edge list, by breadth-first expansion with joins.

Each round joins the current frontier (pairs first reached in the previous
round) with the edges and keeps pairs not reached before, so every pair is
found at its shortest distance.  The number of rounds is the longest shortest
path, at most the number of nodes; each round is one distributed join, and its
result is written to the shared checkpoint folder to keep the plan from
growing with the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberline.session import materialize


def shortest_reach(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int | None = None) -> DataFrame:
    """All (src, reachable, min_steps) pairs joined by a path of one or more edges."""
    e = materialize(edges.select(F.col(src).alias("_a"), F.col(dst).alias("_b")).filter(
        F.col("_a").isNotNull() & F.col("_b").isNotNull()
    ).distinct(), "edges")
    reached = materialize(e.select(F.col("_a").alias("src"), F.col("_b").alias("reachable"), F.lit(1).alias("min_steps")), "reach")
    frontier = reached
    steps = 1
    while True:
        if max_rounds is not None and steps >= max_rounds:
            break
        nxt = (
            frontier.join(e, frontier["reachable"] == e["_a"])
            .select(frontier["src"], e["_b"].alias("reachable"))
            .distinct()
            .join(reached.select("src", "reachable"), ["src", "reachable"], "left_anti")
            .withColumn("min_steps", F.lit(steps + 1))
        )
        nxt = materialize(nxt, "frontier")
        if nxt.isEmpty():
            break
        reached = materialize(reached.unionByName(nxt), "reach")
        frontier = nxt
        steps += 1
    return reached
