"""Trips that people booked, rebuilt from ticket coupons.

A ticket's itinerary has one coupon for each flight leg, numbered from 1.  A
trip ends where a coupon marks a break, and with the last coupon; airports in
between are those where the traveller changes planes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skyledger.functions.lines import COUPON_HEADER_MARKERS, COUPON_LAYOUT, COUPON_MIN_POSITIONS
from skyledger.functions.numerals import is_whole_number, numeral_value
from skyledger.operators.cleaning import drop_headers, drop_short_rows, project_fields
from skyledger.sources.sinks import materialize

#: Zero-based positions of the coupon fields that make up a trip.
TICKET_LAYOUT = {**COUPON_LAYOUT, "itinerary": 0, "sequence": 2, "coupons": 3, "trip_break": 22, "passengers": 27}
TICKET_MIN_POSITIONS = 28

def checked_coupon_lines(lines: DataFrame) -> DataFrame:
    """The coupon data lines with ``reason``, why a line can't be part of a
    trip: ``short``, ``bad_number``, ``incomplete`` (its itinerary lacks
    coupons) or null."""
    fields = project_fields(lines, TICKET_LAYOUT, keep=("file_name", "line_no", "landed_at", "line"))
    fields = drop_headers(drop_short_rows(fields, COUPON_MIN_POSITIONS), COUPON_HEADER_MARKERS)
    numbers = is_whole_number("sequence") & is_whole_number("coupons")
    reason = F.when(F.col("positions") < TICKET_MIN_POSITIONS, "short").when(~numbers, "bad_number")
    whole = lambda c: F.when(numbers, F.trim(c).try_cast("decimal(38,0)"))
    fields = fields.withColumn("reason", reason).withColumns({"sequence": whole("sequence"), "coupons": whole("coupons")})
    # the coupons of a complete itinerary are numbered from 1 to their number, which each of them names
    sound = fields.where("reason is null").groupBy("itinerary", "sequence").agg(
        F.min_by("coupons", F.struct("landed_at", "file_name", "line_no")).alias("coupons")
    )
    sizes = sound.groupBy("itinerary").agg(
        F.count(F.lit(1)).alias("n"), F.min("sequence").alias("first"), F.max("sequence").alias("last"),
        F.min("coupons").alias("least"), F.max("coupons").alias("most"), F.count("coupons").alias("named"),
    )
    complete = sizes.where("first = 1 and last = n and least = n and most = n and named = n").select("itinerary", F.lit(True).alias("complete"))
    missing = F.when(F.col("complete").isNull(), "incomplete")
    return fields.join(complete, "itinerary", "left").withColumn("reason", F.coalesce("reason", missing)).drop("complete")


def _trips(checked: DataFrame) -> DataFrame:
    """One row for each trip, with the airports of its changes as a list."""
    delivery = F.struct("landed_at", "file_name", "line_no", "origin", "dest", "trip_break", "passengers")
    coupons = checked.where("reason is null").groupBy("itinerary", "sequence").agg(F.min(delivery).alias("c"))
    coupons = coupons.select("itinerary", "sequence", "c.origin", "c.dest", "c.trip_break", "c.passengers")
    before = W.partitionBy("itinerary").orderBy("sequence").rowsBetween(W.unboundedPreceding, -1)
    ended = F.coalesce(F.sum(F.when(F.col("trip_break") != "", 1).otherwise(0)).over(before), F.lit(0))
    legs = F.sort_array(F.collect_list(F.struct("sequence", "origin", "dest", "passengers"))).alias("legs")
    trips = coupons.withColumn("trip_no", ended + 1).groupBy("itinerary", "trip_no").agg(legs)
    return trips.select(
        "itinerary",
        "trip_no",
        F.col("legs")[0]["origin"].alias("origin"),
        F.element_at("legs", -1)["dest"].alias("dest"),
        F.slice("legs.origin", F.lit(2), F.size("legs")).alias("changes"),
        F.size("legs").cast("bigint").alias("legs"),
        numeral_value(F.col("legs")[0]["passengers"]).alias("passengers"),
    )


def ticket_trips(coupon_lines: DataFrame) -> DataFrame:
    """Where each booked trip starts, changes planes and ends.  A line that is
    delivered again changes nothing."""
    trips = _trips(checked_coupon_lines(coupon_lines))
    return trips.select("itinerary", "trip_no", "origin", "dest", F.array_join("changes", " ").alias("via"), "legs", "passengers")


def write_ticket_trips(coupon_lines: DataFrame, root: str) -> DataFrame:
    """Write the trips to ``<root>/trips`` and the rejected lines with their
    reason to ``<root>/quarantine``; return the trips as written."""
    rejected = checked_coupon_lines(coupon_lines).where("reason is not null")
    rejected.select("file_name", "line_no", "reason", "line").write.mode("overwrite").parquet(f"{root}/quarantine")
    trips = ticket_trips(coupon_lines)
    trips.write.mode("overwrite").parquet(f"{root}/trips")
    return coupon_lines.sparkSession.read.schema(trips.schema).parquet(f"{root}/trips")


def airport_transfer_share(coupon_lines: DataFrame) -> DataFrame:
    """Per airport: trips that start and end there, changes of planes, and the
    share of changes in all three."""
    trips = materialize(_trips(checked_coupon_lines(coupon_lines)).select("origin", "dest", "changes"), "trips")
    at = lambda airport, what: trips.select(airport.alias("airport"), F.lit(what).alias("what"))
    uses = at(F.col("origin"), "start").unionByName(at(F.col("dest"), "end")).unionByName(at(F.explode("changes"), "transfer"))
    number = lambda what, name: F.count(F.when(F.col("what") == what, 1)).alias(name)
    counts = uses.groupBy("airport").agg(number("start", "starts"), number("end", "ends"), number("transfer", "transfers"))
    return counts.withColumn("transfer_share", F.col("transfers") / (F.col("starts") + F.col("ends") + F.col("transfers")))
