"""Delay totals under the three policies, and per-carrier delay statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skyledger.functions.delays import (
    CAUSE_COLUMNS,
    cause_values,
    lenient_total,
    strict_total,
    zero_fill_total,
)
from skyledger.functions.numerals import numeral_value, valid_flight_date, whole_number_value

POLICIES = {"strict": "strict_total", "lenient": "lenient_total", "zero_fill": "zero_fill_total"}


def with_policy_totals(flights: DataFrame) -> DataFrame:
    """Add ``strict_total``, ``lenient_total`` and ``zero_fill_total``.

    Each cause is parsed once, behind a one-row generator so that filters on
    the totals do not pull the parsing into every condition; the three
    totals are then plain arithmetic on the parsed values.
    """
    parsed = flights.select("*", F.inline(F.array(F.struct(*cause_values()))))
    return parsed.select(
        *flights.columns,
        strict_total(parsed=True).alias("strict_total"),
        lenient_total(parsed=True).alias("lenient_total"),
        zero_fill_total(parsed=True).alias("zero_fill_total"),
    )


def delay_policy_totals(flights: DataFrame) -> DataFrame:
    return with_policy_totals(flights).select(
        "file_name", "line_no", "strict_total", "lenient_total", "zero_fill_total"
    )


def delay_policy_coverage(flights: DataFrame) -> DataFrame:
    """Per carrier, the lines each policy keeps."""
    t = with_policy_totals(flights)
    return t.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("strict_total").alias("strict_lines"),
        F.count("lenient_total").alias("lenient_lines"),
        F.count("zero_fill_total").alias("zero_fill_lines"),
    )


def policy_mean_gap_by_origin_carrier(flights: DataFrame) -> DataFrame:
    """Per origin and carrier, strict and lenient means and their gap."""
    t = with_policy_totals(flights).where(
        F.col("strict_total").isNotNull() | F.col("lenient_total").isNotNull()
    )
    return (
        t.groupBy("origin", "carrier")
        .agg(
            F.count("strict_total").alias("strict_n"),
            F.count("lenient_total").alias("lenient_n"),
            F.avg("strict_total").alias("strict_mean"),
            F.avg("lenient_total").alias("lenient_mean"),
        )
        .withColumn("gap", F.col("lenient_mean") - F.col("strict_mean"))
    )


def carrier_delay_cause_breakdown(flights: DataFrame) -> DataFrame:
    """Per carrier, minutes by cause and the mean total, over flights that
    report all five causes."""
    t = with_policy_totals(flights).where(F.col("strict_total").isNotNull())
    names = {
        "carrier_delay": "carrier_minutes",
        "weather_delay": "weather_minutes",
        "nas_delay": "nas_minutes",
        "security_delay": "security_minutes",
        "late_aircraft_delay": "late_aircraft_minutes",
    }
    return t.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        *[F.sum(numeral_value(c)).alias(names[c]) for c in CAUSE_COLUMNS],
        F.avg("strict_total").alias("avg_delay"),
    )


def departure_hour_delay_profile(flights: DataFrame) -> DataFrame:
    """Mean zero-fill delay per scheduled departure hour (0 to 24)."""
    t = with_policy_totals(flights).withColumn("_t", whole_number_value("crs_dep_time"))
    t = t.where(F.col("_t").between(0, 2400) & F.col("zero_fill_total").isNotNull())
    return t.groupBy(F.floor(F.col("_t") / 100).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg("zero_fill_total").alias("avg_delay")
    )


def approx_delay_quantiles(flights: DataFrame, key: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of the strict total per
    ``key``; each is a value of the data with rank error at most
    ``flights / accuracy``.  The sketches are merged across partitions, so a
    hub holding a third of the rows is summarised on the map side."""
    t = with_policy_totals(flights).where(F.col("strict_total").isNotNull())
    q = t.groupBy(key).agg(
        F.count(F.lit(1)).alias("flights"),
        F.percentile_approx("strict_total", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        key,
        "flights",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_delay_quantiles_by_carrier(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    return approx_delay_quantiles(flights, "carrier", accuracy)


def approx_delay_quantiles_by_origin(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per origin airport, the delay percentiles a traveller can expect when
    departing there, to publish beside the per-origin rankings."""
    return approx_delay_quantiles(flights, "origin", accuracy)


def with_flight_date(flights: DataFrame) -> DataFrame:
    """Add ``date`` (null for an invalid flight date)."""
    return flights.withColumn("date", valid_flight_date("flight_date"))


# minutes of total delay below which a flight counts as on time
ON_TIME_MINUTES = 15.0


def carrier_on_time_share(flights: DataFrame, threshold: float = ON_TIME_MINUTES) -> DataFrame:
    """Per carrier, the flight lines with a zero-fill total and the share of
    them delayed less than ``threshold`` minutes.  Causes are reported only
    for flights 15 minutes late or more, so blank causes count as on time."""
    t = with_policy_totals(flights).where(F.col("zero_fill_total").isNotNull())
    g = t.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("zero_fill_total") < threshold, 1)).alias("on_time"),
    )
    return g.withColumn("share", F.col("on_time") / F.col("flights"))


def carrier_delay_like_for_like(flights: DataFrame) -> DataFrame:
    """Each carrier's mean strict delay beside the one expected of it: that of
    its competitors on the same routes, weighted by its own flights there.

    Only flights on routes with a competitor compare.  Totals per route and
    carrier are summed first, so that a busy route is a few rows.
    """
    totals = with_policy_totals(flights).where(F.col("strict_total").isNotNull())
    own = totals.groupBy("origin", "dest", "carrier").agg(F.sum("strict_total").alias("delay"), F.count(F.lit(1)).alias("n"))
    route = W.partitionBy("origin", "dest")
    others = F.sum("n").over(route) - F.col("n")
    mean = (F.sum("delay").over(route) - F.col("delay")) / F.when(others > 0, others)
    compared = own.select("carrier", "delay", F.when(others > 0, F.col("n")).alias("n"), (mean * F.col("n")).alias("expected"))
    means = compared.groupBy("carrier").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("flights"),
        F.count("n").alias("routes"),
        (F.sum(F.when(F.col("n").isNotNull(), F.col("delay"))) / F.sum("n")).alias("avg_delay"),
        (F.sum("expected") / F.sum("n")).alias("expected_delay"),
    )
    return means.withColumn("ratio", F.col("avg_delay") / F.when(F.col("expected_delay") != 0, F.col("expected_delay")))
