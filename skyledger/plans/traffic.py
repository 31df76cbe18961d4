"""Traffic counts over the flights table: routes, carriers, daily departures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.aggregates import count_by_key
from skyledger.plans.delays import with_flight_date

def route_flight_counts(flights: DataFrame) -> DataFrame:
    return count_by_key(flights, ["origin", "dest"], "flights")


def carrier_route_coverage(flights: DataFrame) -> DataFrame:
    """Per carrier: flights, distinct routes, distinct origins.

    Counting per (carrier, origin, dest) first leaves one distinct aggregate
    for the second step instead of two expanded ones."""
    per_route = flights.groupBy("carrier", "origin", "dest").agg(F.count(F.lit(1)).alias("n"))
    return per_route.groupBy("carrier").agg(
        F.sum("n").alias("flights"),
        F.count(F.lit(1)).alias("routes"),
        F.countDistinct("origin").alias("origins"),
    )


def daily_origin_departures(flights: DataFrame) -> DataFrame:
    f = with_flight_date(flights).where(F.col("date").isNotNull())
    return f.groupBy(F.col("date").alias("flight_date"), "origin").agg(F.count(F.lit(1)).alias("flights"))


def approx_distinct_routes_by_carrier(flights: DataFrame) -> DataFrame:
    """Distinct (origin, dest) pairs per carrier.

    Counted exactly in two phases: pairs are first grouped per carrier (a
    map-side partial aggregate whose size is bounded by the route network,
    not by flights), then counted.  A HyperLogLog sketch would shuffle about
    as much here and, with no exact small-range mode, can miss a route of a
    carrier with few routes by more than 5%.
    """
    pairs = flights.groupBy("carrier", "origin", "dest").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("carrier").agg(F.count(F.lit(1)).cast("double").alias("routes_estimate"))


def approx_distinct_destinations_by_origin(flights: DataFrame) -> DataFrame:
    """Distinct destinations per origin, counted exactly in two phases as in
    ``approx_distinct_routes_by_carrier``."""
    pairs = flights.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("origin").agg(F.count(F.lit(1)).cast("double").alias("dests_estimate"))
