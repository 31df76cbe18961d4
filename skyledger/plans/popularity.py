"""Airport popularity from ticket coupons.

Two definitions are kept: *departures* (coupons by origin, used for the top
ten) and *touches* (each coupon adds one to its origin and one to its dest,
used for the full popularity ranking and its rank-frequency chart).  Codes
compare exactly; the empty string is an airport.  Equal counts are ordered
by code descending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.aggregates import count_by_key, linear_fit, stack_endpoints, with_grand_total
from skyledger.operators.ranking import competition_rank, largest_k, top_k


def departures(coupons: DataFrame) -> DataFrame:
    return count_by_key(coupons.withColumnRenamed("origin", "airport"), ["airport"], "frequency")


def touches(coupons: DataFrame) -> DataFrame:
    return count_by_key(stack_endpoints(coupons), ["airport"], "frequency")


def _busiest(counts: DataFrame, k: int) -> DataFrame:
    return largest_k(counts, "frequency", "airport", k).select("rank", "airport", "frequency")


def top_airports(coupons: DataFrame, k: int = 10) -> DataFrame:
    return _busiest(departures(coupons), k)


def airport_popularity(coupons: DataFrame, k: int = 10000) -> DataFrame:
    return _busiest(touches(coupons), k)


def rank_frequency_points(counts: DataFrame) -> DataFrame:
    """Competition ranks of ``frequency`` with base-10 logarithms."""
    ranked = competition_rank(counts, "frequency")
    return ranked.select(
        "rank",
        "frequency",
        F.log10("rank").alias("log10_rank"),
        F.log10("frequency").alias("log10_frequency"),
    )


def popularity_distribution(coupons: DataFrame) -> DataFrame:
    return rank_frequency_points(touches(coupons))


def zipf_exponent_fit(coupons: DataFrame) -> DataFrame:
    """Least-squares line of log10 frequency on log10 rank."""
    return linear_fit(popularity_distribution(coupons), "log10_rank", "log10_frequency")


def busiest_coupon_routes(coupons: DataFrame, k: int = 10) -> DataFrame:
    counts = count_by_key(coupons, ["origin", "dest"], "coupons")
    order = [F.col("coupons").desc(), F.col("origin").desc(), F.col("dest").desc()]
    return top_k(counts, order, k).select("rank", "origin", "dest", "coupons")


def airport_departure_arrival_balance(coupons: DataFrame) -> DataFrame:
    """Departures, arrivals and their difference per airport, in one shuffle."""
    ends = coupons.select(
        F.explode(
            F.array(
                F.struct(F.col("origin").alias("airport"), F.lit(1).alias("d"), F.lit(0).alias("a")),
                F.struct(F.col("dest").alias("airport"), F.lit(0).alias("d"), F.lit(1).alias("a")),
            )
        ).alias("e")
    )
    return (
        ends.groupBy(F.col("e.airport").alias("airport"))
        .agg(F.sum("e.d").cast("bigint").alias("departures"), F.sum("e.a").cast("bigint").alias("arrivals"))
        .withColumn("net", F.col("departures") - F.col("arrivals"))
    )


def approx_heavy_hitter_airports(coupons: DataFrame, share: float = 0.01) -> DataFrame:
    """Airports holding at least ``share`` of all coupon endpoints.

    Counts are combined on the map side, so the shuffle carries one row per
    airport and partition; the total is a scalar subquery.
    """
    counts = with_grand_total(touches(coupons), "frequency", "endpoints")
    return counts.where(F.col("frequency") >= F.lit(share) * F.col("endpoints")).select(
        "airport", F.col("frequency").cast("double").alias("est_frequency")
    )
