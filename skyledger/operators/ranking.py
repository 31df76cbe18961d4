"""Ranking operators.

``order`` arguments are lists of sort columns (``F.col('x').desc()`` etc.).
Ranks are 1-based ``bigint`` columns; rank 1 is always the best row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(order) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def top_k(df: DataFrame, order, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k.

    Planned as a distributed take-ordered (each partition keeps its own best
    ``k``), so only ``k`` rows per partition reach the final merge.
    """
    order = _cols(order)
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_k_per_group(df: DataFrame, group, order, k: int, rank_col: str = "rank") -> DataFrame:
    """Up to ``k`` rows per group in ``order``, numbered 1..k without sharing.

    Spark applies the limit both before and after the shuffle, so a large
    group sends at most ``k`` rows per input partition across the network.
    """
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w).cast("bigint")).where(F.col(rank_col) <= k)


def competition_rank(df: DataFrame, metric: str, rank_col: str = "rank") -> DataFrame:
    """Rank rows by ``metric`` descending; equal values share the smallest rank
    and the next value skips (1, 2, 2, 2, 5).

    Computed from the histogram of distinct metric values: a row's rank is one
    plus the number of rows with a larger value.  Only the histogram, one row
    per distinct value, is ordered globally; rows are never gathered into one
    partition.
    """
    hist = df.groupBy(metric).agg(F.count(F.lit(1)).alias("_n"))
    larger = Window.orderBy(F.col(metric).desc()).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(
        metric, (F.coalesce(F.sum("_n").over(larger), F.lit(0)) + 1).cast("bigint").alias(rank_col)
    )
    return df.join(hist, metric)


def ordinal_rank(df: DataFrame, metric: str, name: str, rank_col: str = "rank") -> DataFrame:
    """Number all rows 1, 2, 3, ... by ``metric`` descending, equal metrics by
    ``name`` descending; no rank is shared.

    The offset of each metric value comes from the histogram of distinct
    values; rows are numbered only within their own metric value.
    """
    hist = df.groupBy(metric).agg(F.count(F.lit(1)).alias("_n"))
    larger = Window.orderBy(F.col(metric).desc()).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(metric, F.coalesce(F.sum("_n").over(larger), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(metric).orderBy(F.col(name).desc())
    return (
        df.join(hist, metric)
        .withColumn(rank_col, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_offset")
    )


def bottom_k(df: DataFrame, metric: str, name: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` smallest ``metric`` values, equal values by ``name``
    ascending, numbered 1..k."""
    return top_k(df, [F.col(metric).asc(), F.col(name).asc()], k, rank_col)


def largest_k(df: DataFrame, metric: str, name: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` largest ``metric`` values, equal values by ``name``
    descending, numbered 1..k."""
    return top_k(df, [F.col(metric).desc(), F.col(name).desc()], k, rank_col)
