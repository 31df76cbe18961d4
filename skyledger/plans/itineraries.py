"""Two-leg itinerary search.

A *first leg* departs before the cutoff (12:00), a *second leg* after it; a
12:00 departure is neither and 2400 is a second leg on its listed date.  A
first leg X->Y on day d connects with every second leg Y->Z on d + 2 days
(Z may equal X).  Leg delay is the zero-fill total, so a cancelled flight with
blank causes scores 0 and can win.  Only lines with a valid date, a
whole-number departure time and a zero-fill total are legs.

The best pair for a (d, X, Y, Z) is the best first leg of (d, X, Y) with the
best second leg of (d, Y, Z), because the two legs are chosen independently:
each side is reduced to its minimum ``(delay, carrier)`` before the join, so
the join never produces the pairs that would lose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.aggregates import argmin_by_key
from skyledger.operators.cleaning import fence, parse_schedule, total_delay_zero_fill
from skyledger.operators.ranking import top_k_per_group
from skyledger.sources.sinks import merge_updates

CUTOFF = 1200
GAP_DAYS = 2

ITINERARY_COLUMNS = [
    "trip_date",
    "origin",
    "via",
    "dest",
    "first_carrier",
    "second_carrier",
    "total_delay",
    "route",
    "depart_date",
]
STORE_COLUMNS = ["route", "depart_date", "origin_carrier", "dest_carrier", "delay"]


def legs(flights: DataFrame, cutoff: int = CUTOFF) -> DataFrame:
    """Leg lines: ``date, origin, dest, carrier, delay, leg`` (first/second)."""
    t = total_delay_zero_fill(parse_schedule(flights), "delay")
    leg = F.when(F.col("dep_time") < cutoff, "first").when(F.col("dep_time") > cutoff, "second")
    return t.select("date", "origin", "dest", "carrier", "delay", leg.alias("leg")).where(F.col("leg").isNotNull())


def split_legs(leg_lines: DataFrame, gap_days: int = GAP_DAYS):
    """First legs keyed by (trip_date, via = dest) and second legs keyed by
    (trip_date = date - gap, via = origin), so connecting is an equi-join on
    an exact date: no range join is needed."""
    first = leg_lines.where(F.col("leg") == "first").select(
        F.col("date").alias("trip_date"),
        "origin",
        F.col("dest").alias("via"),
        F.col("carrier").alias("first_carrier"),
        F.col("delay").alias("first_delay"),
    )
    second = leg_lines.where(F.col("leg") == "second").select(
        F.date_sub("date", gap_days).alias("trip_date"),
        F.col("origin").alias("via"),
        "dest",
        F.col("carrier").alias("second_carrier"),
        F.col("delay").alias("second_delay"),
    )
    return first, second


def connect_legs(first: DataFrame, second: DataFrame) -> DataFrame:
    """Inner equi-join of first and second legs on the connecting airport and
    trip date, adding the two delays.  Many-to-many within a key; skewed hub
    keys are split by adaptive execution's skew-join handling."""
    return first.join(second, ["trip_date", "via"]).withColumn(
        "total_delay", F.col("first_delay") + F.col("second_delay")
    )


def best_legs_per_day(flights: DataFrame) -> DataFrame:
    """Per flight date, directed pair and leg kind: the least-delayed flight
    (ties to the smaller carrier) and the number of leg lines."""
    g = legs(flights).groupBy(F.col("date").alias("flight_date"), "origin", "dest", "leg").agg(
        F.min(F.struct("delay", "carrier")).alias("_best"), F.count(F.lit(1)).alias("flights")
    )
    return g.select(
        "flight_date",
        "origin",
        "dest",
        "leg",
        F.col("_best.carrier").alias("best_carrier"),
        F.col("_best.delay").alias("best_delay"),
        "flights",
    )


def connecting_leg_pairs(flights: DataFrame) -> DataFrame:
    """Every connecting pair of leg lines; repeated lines multiply pairs.

    Pairs are many more than legs, so that each leg is read and sent once, to its
    trip date and connecting airport, and the lists of first and second legs that
    meet there are multiplied in place.  The number of tasks is fixed, as the size
    of the legs says little about that of their pairs.
    """
    spark = flights.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    is_first = F.col("leg") == "first"
    place = {
        "trip_date": F.when(is_first, F.col("date")).otherwise(F.date_sub("date", GAP_DAYS)),
        "via": F.when(is_first, F.col("dest")).otherwise(F.col("origin")),
    }
    first = F.struct("origin", F.col("carrier").alias("first_carrier"), F.col("delay").alias("first_delay"))
    second = F.struct("dest", F.col("carrier").alias("second_carrier"), F.col("delay").alias("second_delay"))
    met = legs(flights).withColumns(place).repartition(tasks, *place).groupBy(*place).agg(
        F.collect_list(F.when(is_first, first)).alias("_first"), F.collect_list(F.when(~is_first, second)).alias("_second")
    )
    pairs = met.select(*place, "_second", F.inline("_first")).select("*", F.inline("_second"))
    return pairs.select(
        "trip_date",
        "origin",
        "via",
        "dest",
        "first_carrier",
        "second_carrier",
        "first_delay",
        "second_delay",
        (F.col("first_delay") + F.col("second_delay")).alias("total_delay"),
    )


def with_itinerary_keys(df: DataFrame) -> DataFrame:
    """Add ``route`` ("X Y Z") and ``depart_date`` (yyyymmdd as an int)."""
    return df.withColumn("route", F.concat_ws(" ", "origin", "via", "dest")).withColumn(
        "depart_date", F.date_format("trip_date", "yyyyMMdd").cast("int")
    )


def best_legs(leg_lines: DataFrame) -> DataFrame:
    """The least-delayed line per (leg kind, date, origin, dest), ties to the
    smaller carrier: one aggregation, combined on the map side, serves both
    sides of the connection."""
    g = argmin_by_key(leg_lines, ["leg", "date", "origin", "dest"], ["delay", "carrier"], "_b")
    best = g.select(
        "leg", "date", "origin", "dest", F.col("_b.delay").alias("delay"), F.col("_b.carrier").alias("carrier")
    )
    # fenced so that both sides of the connection reuse one aggregate and the
    # lines are read and parsed once
    return fence(best)


def split_best_legs(best: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``split_legs`` of the best legs, with the trip date as ``depart_date``
    (yyyymmdd as an int)."""
    day = F.expr("year(trip_date) * 10000 + month(trip_date) * 100 + day(trip_date)").alias("depart_date")
    first, second = split_legs(best)
    return (
        first.select(day, "origin", "via", "first_carrier", "first_delay"),
        second.select(day, "via", "dest", "second_carrier", "second_delay"),
    )


def without_replaced(stored: DataFrame, best: DataFrame) -> DataFrame:
    """The stored rows for whose route and date the legs ``best`` give no
    itinerary.  Codes may hold spaces, so that a route is read in every way in
    which it can be cut into three codes."""
    cuts = """flatten(transform(sequence(1, size(_text) - 2), i -> transform(sequence(i + 1, size(_text) - 1), j -> struct(
        array_join(slice(_text, 1, i), ' ') as origin, array_join(slice(_text, i + 1, j - i), ' ') as via,
        array_join(slice(_text, j + 1, size(_text)), ' ') as dest))))"""
    first, second = split_best_legs(best)
    key = ["route", "depart_date"]
    read = stored.select(*key, F.split("route", " ", -1).alias("_text"))
    read = read.select(*key, F.inline(F.when(F.size("_text") >= 3, F.expr(cuts))))
    met = read.join(first, ["depart_date", "origin", "via"], "left_semi").join(second, ["depart_date", "via", "dest"], "left_semi")
    return stored.join(met, key, "left_anti")


def connect_by_partition(best: DataFrame, kept: DataFrame, partition, groups: int, tasks: int) -> DataFrame:
    """The itineraries of the best legs and the rows ``kept``, in the stored
    table's shape, with all rows of a table partition in one task.

    Itineraries are many more than legs, so that only legs are shuffled: first
    legs by month and group of origins, the second legs of a month to each of
    its ``groups``.  ``partition`` adds the partition columns ``origin_part``
    and ``month_part`` to rows with a route and date.  Kept rows travel with
    the first legs and connect with nothing.  First legs are sorted before they
    connect, so that itineraries come out one partition after the other.
    """
    first, second = split_best_legs(best)
    # the beginning of a route tells its partition as well as the whole
    start = F.concat_ws(" ", "origin", "via").alias("route")
    rows = first.select(start, "depart_date", "via", F.col("first_carrier").alias("origin_carrier"), F.col("first_delay").alias("delay"))
    rows = partition(rows.unionByName(kept, allowMissingColumns=True))
    rows = rows.withColumn("_group", F.pmod(F.hash("origin_part"), F.lit(groups)))
    ends = partition(second.withColumn("route", F.lit(""))).drop("route", "origin_part")
    ends = ends.withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    place = ["month_part", "_group"]
    rows = rows.repartition(tasks, *place).sortWithinPartitions("month_part", "origin_part", "route", "depart_date")
    # Spark drops a sort right below a join, but not one below a generator
    rows = rows.select("*", F.explode(F.array(F.lit(1))).alias("_one"))
    joined = rows.join(ends.repartition(tasks, *place).hint("shuffle_hash"), [*place, "depart_date", "via"], "left")
    met = F.col("dest").isNotNull()
    return joined.where(met | F.col("via").isNull()).select(
        F.when(met, F.concat("route", F.lit(" "), "dest")).otherwise(F.col("route")).alias("route"),
        "depart_date",
        "origin_carrier",
        F.when(met, F.col("second_carrier")).otherwise(F.col("dest_carrier")).alias("dest_carrier"),
        F.when(met, F.col("delay") + F.col("second_delay")).otherwise(F.col("delay")).alias("delay"),
        "origin_part",
        "month_part",
    )


def connect_best_legs(best: DataFrame) -> DataFrame:
    pairs = connect_legs(*split_legs(best))
    return with_itinerary_keys(pairs).select(*ITINERARY_COLUMNS)


def best_itineraries_from_legs(leg_lines: DataFrame) -> DataFrame:
    return connect_best_legs(best_legs(leg_lines))


def best_itineraries(flights: DataFrame) -> DataFrame:
    """One row per (date, X, Y, Z): the pair with the smallest
    (total_delay, first_carrier, second_carrier)."""
    return best_itineraries_from_legs(legs(flights))


def best_itineraries_top5(flights: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` best carrier pairs per (date, X, Y, Z).

    Any pair among the best ``k`` uses a first leg among the best ``k`` of its
    side and a second leg among the best ``k`` of its side, so each side is cut
    to ``k`` lines before the join.  They are joined as one list per side: a
    joined row then holds all candidates of its (date, X, Y, Z) and is ranked
    by itself, so that pairs are never shuffled.
    """
    key = ["leg", "date", "origin", "dest"]
    cut = top_k_per_group(legs(flights), key, [F.col("delay"), F.col("carrier")], k, "_r")
    lists = cut.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("delay", "carrier"))).alias("best"))
    # the lists take the place of the single carrier of a leg
    first, second = split_legs(fence(lists.select(*key, F.col("best").alias("carrier"), F.lit(None).alias("delay"))))
    joined = first.join(second, ["trip_date", "via"])

    # the pair at (i, j) has (i + 1) * (j + 1) - 1 pairs before it that are no worse
    pairs = f"""flatten(transform(first_carrier, (a, i) -> transform(slice(second_carrier, 1, cast({k} div (i + 1) as int)), b ->
        struct(a.delay + b.delay as total_delay, a.carrier as first_carrier, b.carrier as second_carrier))))"""
    # ranked in a projection of its own: Spark does not compile a generator over such
    # an expression, and then also interprets the sorting
    listed = joined.select("trip_date", "origin", "via", "dest", F.slice(F.sort_array(F.expr(pairs)), 1, k).alias("_best"))
    # no list is empty; the outer form spares a filter that would rank twice
    ranked = listed.select("trip_date", "origin", "via", "dest", F.posexplode_outer("_best").alias("_at", "_pair"))
    return ranked.select(
        "trip_date", "origin", "via", "dest", (F.col("_at") + 1).cast("bigint").alias("rank"),
        "_pair.first_carrier", "_pair.second_carrier", "_pair.total_delay",
    )


def round_trip_itineraries(best: DataFrame) -> DataFrame:
    return best.where(F.col("origin") == F.col("dest")).select(
        "trip_date", "origin", "via", "first_carrier", "second_carrier", "total_delay"
    )


def hub_connection_counts(best: DataFrame) -> DataFrame:
    return best.groupBy("via").agg(
        F.count(F.lit(1)).alias("itineraries"),
        F.countDistinct("trip_date").alias("dates"),
        F.countDistinct("origin").alias("origins"),
        F.countDistinct("dest").alias("dests"),
        F.avg("total_delay").alias("avg_total_delay"),
    )


def best_connecting_airports(best: DataFrame, k: int = 10) -> DataFrame:
    """Where to change planes: for each pair of end airports, up to ``k``
    connecting airports whose best itineraries have the lowest mean delay."""
    means = best.groupBy("origin", "dest", "via").agg(F.count(F.lit(1)).alias("dates"), F.avg("total_delay").alias("avg_delay"))
    ranked = top_k_per_group(means, ["origin", "dest"], [F.col("avg_delay"), F.col("via")], k)
    return ranked.select("origin", "dest", F.col("rank").cast("bigint").alias("rank"), "via", "dates", "avg_delay")


def interline_itinerary_share(best: DataFrame) -> DataFrame:
    g = best.groupBy("via").agg(
        F.count(F.lit(1)).alias("itineraries"),
        F.count(F.when(F.col("first_carrier") == F.col("second_carrier"), 1)).alias("same_carrier"),
    )
    return g.withColumn("share", F.col("same_carrier") / F.col("itineraries"))


def as_store_rows(best: DataFrame) -> DataFrame:
    """Best itineraries in the stored table's shape."""
    return best.select(
        "route",
        "depart_date",
        F.col("first_carrier").alias("origin_carrier"),
        F.col("second_carrier").alias("dest_carrier"),
        F.col("total_delay").alias("delay"),
    )


def merge_itineraries(stored: DataFrame, best: DataFrame) -> DataFrame:
    """The stored table after upserting ``best``: a fresh row replaces the
    stored row with the same (route, depart_date); other stored rows stay."""
    return merge_updates(stored.select(*STORE_COLUMNS), as_store_rows(best), ["route", "depart_date"])


def stale_itinerary_rows(stored: DataFrame, best: DataFrame) -> DataFrame:
    """Stored rows whose values differ from a fresh computation."""
    fresh = as_store_rows(best).select(
        "route",
        "depart_date",
        F.col("origin_carrier").alias("new_origin_carrier"),
        F.col("dest_carrier").alias("new_dest_carrier"),
        F.col("delay").alias("new_delay"),
    )
    old = stored.select(
        "route",
        "depart_date",
        F.col("origin_carrier").alias("stored_origin_carrier"),
        F.col("dest_carrier").alias("stored_dest_carrier"),
        F.col("delay").alias("stored_delay"),
    )
    differs = (
        ~F.col("stored_origin_carrier").eqNullSafe(F.col("new_origin_carrier"))
        | ~F.col("stored_dest_carrier").eqNullSafe(F.col("new_dest_carrier"))
        | ~F.col("stored_delay").eqNullSafe(F.col("new_delay"))
    )
    return old.join(fresh, ["route", "depart_date"]).where(differs)
