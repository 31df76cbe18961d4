"""Ticket demand beside flight delay: where delays meet many travellers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.lines import COUPON_HEADER_MARKERS, COUPON_LAYOUT, COUPON_MIN_POSITIONS
from skyledger.functions.numerals import is_whole_number
from skyledger.operators.cleaning import drop_headers, drop_short_rows, project_fields
from skyledger.plans.delays import with_policy_totals

#: Zero-based positions of the coupon fields that chain coupons to a trip.
TRIP_LAYOUT = {**COUPON_LAYOUT, "itinerary": 0, "sequence": 2}


def route_delay_exposure(coupons: DataFrame, flights: DataFrame) -> DataFrame:
    """Per directed route of either input: ticket coupons, flights with a
    zero-fill total, their mean, and coupons times mean.  The mean is null
    without flights.  Both inputs are counted before they are joined."""
    booked = coupons.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("coupons"))
    flown = with_policy_totals(flights).where(F.col("zero_fill_total").isNotNull())
    flown = flown.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("zero_fill_total").alias("avg_delay")
    )
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return booked.join(flown, ["origin", "dest"], "full").select(
        "origin", "dest", count("coupons"), count("flights"), "avg_delay"
    ).withColumn("exposed_minutes", F.col("coupons") * F.col("avg_delay"))


def trip_coupons(coupon_lines: DataFrame) -> DataFrame:
    """Distinct coupons of each itinerary with a whole sequence number."""
    fields = drop_headers(drop_short_rows(project_fields(coupon_lines, TRIP_LAYOUT), COUPON_MIN_POSITIONS), COUPON_HEADER_MARKERS)
    number = F.trim("sequence").try_cast("decimal(38,0)").alias("n")
    numbered = fields.where(is_whole_number("sequence")).select("itinerary", number, "origin", "dest")
    return numbered.where("n is not null").distinct()


def booked_connections(coupon_lines: DataFrame, best: DataFrame) -> DataFrame:
    """Connections X, Y, Z booked on one ticket: a coupon X to Y followed by
    one Y to Z.  ``tickets`` counts itineraries, ``dates`` and
    ``avg_best_delay`` cover the days with a best itinerary for the triple.
    Repeated coupon lines change nothing."""
    coupons = trip_coupons(coupon_lines)
    first = coupons.select("itinerary", F.try_add("n", F.lit(1)).cast("decimal(38,0)").alias("n"), "origin", F.col("dest").alias("via"))
    second = coupons.select("itinerary", "n", F.col("origin").alias("via"), "dest")
    trips = first.join(second, ["itinerary", "n", "via"]).select("itinerary", "origin", "via", "dest").distinct()
    booked = trips.groupBy("origin", "via", "dest").agg(F.count(F.lit(1)).alias("tickets"))
    known = best.groupBy("origin", "via", "dest").agg(
        F.count(F.lit(1)).alias("dates"), F.avg("total_delay").alias("avg_best_delay")
    )
    return booked.join(known, ["origin", "via", "dest"], "left").select(
        "origin", "via", "dest", "tickets", F.coalesce("dates", F.lit(0)).alias("dates"), "avg_best_delay"
    )
