"""Iterative graph algorithms over an edge DataFrame ``(src, dst)``.

The loops run on the driver but only steer: each step is a distributed join
and aggregation, and the only values brought back are single counts or sums
used to decide when to stop.  Intermediate results are checkpointed to the
session's checkpoint folder every few steps so lineage stays short and a lost
executor recomputes from the last checkpoint.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.sinks import scratch_root

import logging

_log = logging.getLogger(__name__)

CHECKPOINT_EVERY = 4


def _checkpoint(df: DataFrame) -> DataFrame:
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


class _Cached:
    """Frames cached between checkpoints.  ``keep`` caches a step's result,
    or checkpoints it every few steps; ``release`` drops the caches that an
    eager checkpoint no longer depends on, once the caller is done with them."""

    def __init__(self) -> None:
        self.frames: list[DataFrame] = []
        self.stale: list[DataFrame] = []

    def keep(self, df: DataFrame, step: int) -> DataFrame:
        if step % CHECKPOINT_EVERY == 0:
            self.stale, self.frames = self.frames, []
            return _checkpoint(df)
        out = df.persist()
        self.frames.append(out)
        return out

    def release(self) -> None:
        for old in self.stale:
            old.unpersist()
        self.stale = []


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All pairs ``(src, dst)`` joined by a chain of one or more edges.

    Semi-naive evaluation: each round extends only the pairs found in the
    previous round by one edge, so every pair is joined with the edge list
    once.  Rounds equal the longest shortest chain.  The closure is at most
    nodes x nodes rows: bounded by the number of airports, not of flights.
    """
    e = _checkpoint(edges.select("src", "dst").distinct())
    reach = e
    delta = e
    cached = _Cached()
    for step in itertools.count(1):
        d = delta.alias("d")
        b = e.alias("e")
        longer = d.join(b, F.col("d.dst") == F.col("e.src")).select(
            F.col("d.src").alias("src"), F.col("e.dst").alias("dst")
        )
        delta = longer.distinct().join(reach, ["src", "dst"], "left_anti").persist()
        if delta.isEmpty():
            return reach
        # the union is checkpointed or cached; the delta, still needed for
        # the next round, is released at the checkpoint after that
        reach = cached.keep(reach.unionByName(delta), step)
        cached.release()
        cached.frames.append(delta)
    return reach


def hop_distances(edges: DataFrame, start) -> DataFrame:
    """Fewest edges from ``start`` (a one-row DataFrame with column ``node``)
    to every reachable node: breadth-first search, one join per level."""
    e = _checkpoint(edges.select("src", "dst").distinct())
    visited = _checkpoint(start.select("node", F.lit(0).cast("bigint").alias("legs")))
    frontier = visited
    level = 0
    while True:
        level += 1
        nxt = (
            frontier.join(e, frontier["node"] == e["src"])
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(visited, "node", "left_anti")
        )
        nxt = _checkpoint(nxt.select("node", F.lit(level).cast("bigint").alias("legs")))
        if nxt.isEmpty():
            return visited
        visited = _checkpoint(visited.unionByName(nxt))
        frontier = nxt


def pagerank(
    weights: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    max_iterations: int = 1000,
) -> DataFrame:
    """Stationary scores of the random walk that follows a weighted edge with
    probability ``damping`` and otherwise jumps to a uniform node; a node
    without out-edges always jumps uniformly.

    ``weights``: ``src, dst, w``; ``nodes``: ``node``.  Returns ``node, score``.
    Each iteration is one job over the cached previous scores; scores are
    checkpointed every few iterations, and iteration stops when the largest
    relative change of a score falls below ``tolerance``.  Raises RuntimeError
    if that takes more than ``max_iterations``.
    """
    n = nodes.count()
    out = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = _checkpoint(
        weights.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    )
    dangling_nodes = _checkpoint(nodes.join(out.select(F.col("src").alias("node")), "node", "left_anti"))
    node_list = _checkpoint(nodes.select("node"))
    scores = _checkpoint(node_list.select("node", F.lit(1.0 / n).alias("score")))
    cached = _Cached()
    for i in range(1, max_iterations + 1):
        dangling = scores.join(dangling_nodes, "node").agg(F.coalesce(F.sum("score"), F.lit(0.0))).scalar()
        flow = (
            scores.join(trans, scores["node"] == trans["src"])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
        )
        nxt = (
            node_list.join(flow, "node", "left")
            .select(
                "node",
                (
                    F.lit((1.0 - damping) / n)
                    + F.lit(damping / n) * dangling
                    + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))
                ).alias("score"),
            )
        )
        nxt = cached.keep(nxt, i)
        change = (
            nxt.alias("n")
            .join(scores.alias("o"), "node")
            .agg(F.max(F.abs(F.col("n.score") - F.col("o.score")) / F.col("n.score")))
            .first()[0]
        )
        scores = nxt
        cached.release()
        if change is None or change < tolerance:  # no change: no nodes
            _log.info("pagerank stopped after %d iterations", i)
            return scores
    raise RuntimeError(f"pagerank: scores still change by {change:.3g} after {max_iterations} iterations")
