"""Connected components of an edge table, by stars.

Every round hangs each node's larger neighbours, then its smaller ones, on
the smallest node near it.  The number of rounds grows with the logarithm of
the longest chain.  A round joins and aggregates edges only; what reaches the
driver is one count and one checksum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One half of a round on ``(a, b)`` edges, ``a > b``."""
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = edges.unionByName(back) if larger else edges
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = near.join(least, "a")
    if larger:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return out.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the ``(a, b)`` edges: root is the
    smallest node reachable.  Direction, loops, nulls and repeated edges do
    not matter; a node with no edge to another has no row."""
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "edges")
    seen = None
    while True:
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        seen = now
        edges = stored(_star(_star(edges, larger=True), larger=False), "edges")
