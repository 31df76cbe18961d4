"""Aggregation operators.  All use Spark's two-phase (partial, then final)
aggregation, so a hot key is combined on the map side before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, keys, name: str = "count") -> DataFrame:
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_by_key(df: DataFrame, keys, value: str, name: str = "avg_delay") -> DataFrame:
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.avg(value).alias(name))


def argmin_by_key(df: DataFrame, keys, order, name: str = "best") -> DataFrame:
    """Per key, the lexicographically smallest tuple of the ``order`` columns,
    as a struct column ``name``.  Ties on the first column are broken by the
    following ones, so the result does not depend on row order."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.min(F.struct(*order)).alias(name))


def stack_endpoints(df: DataFrame, left: str = "origin", right: str = "dest", name: str = "airport") -> DataFrame:
    """Both endpoints of every row as one column, duplicates kept (a single
    scan instead of a UNION ALL of two)."""
    return df.select(F.explode(F.array(F.col(left), F.col(right))).alias(name))


def with_grand_total(df: DataFrame, value: str, name: str) -> DataFrame:
    """Attach the sum of ``value`` over all rows as column ``name``, computed
    as a scalar subquery (one value, no join)."""
    return df.withColumn(name, df.agg(F.sum(value)).scalar())


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least squares of ``y = intercept + slope * x``, one pass of
    partial aggregates.  One row: slope, intercept, r_squared, points; the fit
    is undefined (nulls) when every x is equal."""
    return df.agg(
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.regr_r2(F.col(y), F.col(x)).alias("r_squared"),
        F.count(F.lit(1)).alias("points"),
    )
