"""Plan shape: jobs stay in the JVM, never build Cartesian products, read
only the line column, and lookups on a published table read one partition."""

import os

import pytest
from pyspark.sql import functions as F

from skyledger import queries
from skyledger.plans import ingest, itineraries, popularity, rankings
from tests.fixtures import flight_line, lines_df


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rankings_read_only_the_line_column(spark, data_root):
    df = queries.best_carriers_by_origin(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<line:string>" in plan


def test_results_ignore_order_and_partitioning(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    lines = queries.flight_lines(spark, folder)
    shuffled = lines.orderBy(F.rand(7)).repartition(5)
    a = rankings.best_carriers_by_route(ingest.ingest_flights(lines))
    b = rankings.best_carriers_by_route(ingest.ingest_flights(shuffled))
    assert sorted(a.collect()) == sorted(b.collect())


def test_popularity_frequencies_sum_to_twice_the_coupons(spark, data_root):
    coupons = queries.coupons(spark, os.path.join(data_root, "sf0.01"))
    total = popularity.airport_popularity(coupons).agg(F.sum("frequency")).first()[0]
    assert total == 2 * coupons.count()


def test_top_pairs_are_ranked_where_they_are_joined(spark, data_root):
    """Only single legs are sorted in a window, not the pairs made of them."""
    plan = _plan(queries.best_itineraries_top5(spark, os.path.join(data_root, "sf0.001")))
    after_join = plan[: plan.index("Join")]
    assert "Window" not in after_join and "Exchange" not in after_join


def test_top_pairs_are_ranked_before_they_are_exploded(spark, data_root):
    """Spark compiles the explosion of a column, but not that of a ranking."""
    plan = _plan(queries.best_itineraries_top5(spark, os.path.join(data_root, "sf0.001")))
    exploded = [line for line in plan.splitlines() if "Generate posexplode" in line]
    assert len(exploded) == 1 and "sort_array" not in exploded[0] and plan.count("sort_array(flatten") == 1


def test_top_pairs_of_repeated_and_blank_lines(spark):
    """Lines that come twice, equal delays and empty codes: made up for the test."""
    first = [("", "3"), ("AA", "3"), ("AA", "3"), ("UA", "0.1"), ("WN", ""), ("DL", "7"), ("DL", "x")]
    second = [("AA", "0.2"), ("", "4"), ("", "4"), ("DL", "4")]
    texts = [flight_line("2008-02-28", c, "AAA", "", "0900", [d, "", "", "", ""]) for c, d in first]
    texts += [flight_line("2008-03-01", c, "", "AAA", "1300", [d, "", "", "", ""]) for c, d in second]
    flights = ingest.ingest_flights(lines_df(spark, texts))
    place, found = ["trip_date", "origin", "via", "dest"], ["total_delay", "first_carrier", "second_carrier"]
    pairs = sorted(tuple(r) for r in itineraries.connecting_leg_pairs(flights).select(*found).collect())
    got = itineraries.best_itineraries_top5(flights).orderBy("rank").select(*place, "rank", *found).collect()
    assert len(pairs) == 24 and [r["rank"] for r in got] == [1, 2, 3, 4, 5]
    assert [tuple(r)[5:] for r in got] == pairs[:5] and {(r.origin, r.via, r.dest) for r in got} == {("AAA", "", "AAA")}


def test_merge_computes_fresh_itineraries_once(spark):
    fresh = spark.range(7, 10).selectExpr(
        "concat('A B ', id) route", "20250101 depart_date", "'X' first_carrier", "'Y' second_carrier", "1.0D total_delay"
    )
    rows = [("A B 8", 20250101, "O", "O", 5.0), ("A B 8", 20250102, "O", "O", 5.0)]
    stored = spark.createDataFrame(rows, "route string, depart_date int, origin_carrier string, dest_carrier string, delay double")
    merged = itineraries.merge_itineraries(stored, fresh)
    assert _plan(merged).count("Range (7, 10") == 1
    got = sorted((r.route, r.depart_date, r.origin_carrier, r.delay) for r in merged.collect())
    assert got == [("A B 7", 20250101, "X", 1.0), ("A B 8", 20250101, "X", 1.0), ("A B 8", 20250102, "O", 5.0), ("A B 9", 20250101, "X", 1.0)]
