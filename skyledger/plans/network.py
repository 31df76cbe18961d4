"""The flight network: airports as nodes, flight lines as directed edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.graph import hop_distances, pagerank, transitive_closure
from skyledger.operators.ranking import top_k
from skyledger.sources.sinks import materialize


def route_edges(flights: DataFrame) -> DataFrame:
    """Weighted directed edges: flight lines per (origin, dest).  Written once,
    so that the graph steps never go back to the lines."""
    edges = flights.groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst")).agg(F.count(F.lit(1)).alias("w"))
    return materialize(edges, "route-edges")


def reachable_airports(flights: DataFrame) -> DataFrame:
    """Per origin, how many other airports a chain of flights reaches."""
    edges = route_edges(flights)
    closure = transitive_closure(edges)
    origins = edges.select(F.col("src").alias("origin")).distinct()
    counts = closure.where(F.col("src") != F.col("dst")).groupBy(F.col("src").alias("origin")).agg(
        F.count(F.lit(1)).alias("reachable")
    )
    return origins.join(counts, "origin", "left").select(
        "origin", F.coalesce("reachable", F.lit(0)).cast("bigint").alias("reachable")
    )


def busiest_origin(edges: DataFrame) -> DataFrame:
    """The origin with the most flight lines, ties to the larger code."""
    counts = edges.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col("node").desc()], 1).select("node")


def min_legs_from_hub(flights: DataFrame) -> DataFrame:
    edges = route_edges(flights)
    return hop_distances(edges, busiest_origin(edges)).select(F.col("node").alias("airport"), "legs")


def airport_pagerank(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    edges = route_edges(flights)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    scores = pagerank(edges, nodes, damping)
    return scores.select(F.col("node").alias("airport"), "score")
