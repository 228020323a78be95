"""Connected components of a distributed edge table.

Alternating star contraction: every node points to the smallest node it knows, first over
larger neighbours, then over smaller ones, until each component is a star around its smallest
node. All steps are joins and aggregates that Spark can split, no component meets in one task,
and each pass is written to the shared folder, so a lost executor costs one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.llm.tables import Written


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low"))).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("node"), F.col("m").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("low").alias("m"))
    moved = edges.join(least, "node").where("low > m").select(F.col("low").alias("node"), F.col("m").alias("low"))
    return least.select("node", F.col("m").alias("low")).union(moved)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of every component.

    ``edges`` has two columns of node ids of one ordered type; direction, repeats and loops do
    not matter, and an edge with a null end is no edge. Returns ``(node, root)`` for the nodes
    that are not the smallest of their component; every other node is its own root.
    """
    a, b = edges.columns
    rows = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct()
    state, before = Written(rows, "components"), None
    while True:
        n, seen = state.rows.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if n == 0 or (n, seen) == before:
            return state.rows.select("node", F.col("low").alias("root"))
        before = (n, seen)
        after = Written(_small_star(_large_star(state.rows)).distinct(), "components")
        state.drop()
        state = after
