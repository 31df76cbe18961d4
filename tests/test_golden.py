"""Hand-worked cases: three delay policies, batch rankings, the itinerary
search, coupon popularity and shared ranks."""

from pyspark.sql import functions as F

from skyledger.operators.ranking import competition_rank
from skyledger.plans import delays, ingest, itineraries, popularity, rankings
from tests.fixtures import GOLDEN_FLIGHTS, golden_coupon_texts, golden_flight_texts, lines_df


def _flights(spark):
    return ingest.ingest_flights(lines_df(spark, golden_flight_texts()))


def test_ingest_drops_header_and_short_line(spark):
    f = _flights(spark).orderBy("line_no").collect()
    assert len(f) == len(GOLDEN_FLIGHTS)
    assert [r.origin for r in f] == [g[2] for g in GOLDEN_FLIGHTS]
    assert f[0].carrier == "AA" and f[0].crs_dep_time == "0900" and f[0].dest == "BBB"


def test_three_policies(spark):
    t = delays.delay_policy_totals(_flights(spark)).orderBy("line_no").collect()
    for row, g in zip(t, GOLDEN_FLIGHTS):
        assert (row.strict_total, row.lenient_total, row.zero_fill_total) == tuple(
            None if v is None else float(v) for v in g[6:9]
        ), g


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_best_carriers(spark):
    r = rankings.best_carriers(_flights(spark)).orderBy("rank")
    assert _rows(r, ["rank", "carrier", "avg_delay"]) == [(1, "DL", 0.0), (2, "UA", 7.0), (3, "WN", 7.0), (4, "AA", 14.0)]
    two = rankings.best_carriers(_flights(spark), k=2).orderBy("rank")
    assert _rows(two, ["carrier"]) == [("DL",), ("UA",)]


def test_best_carriers_by_origin(spark):
    r = rankings.best_carriers_by_origin(_flights(spark)).orderBy("origin", "rank")
    assert _rows(r, ["origin", "rank", "carrier", "avg_delay"]) == [
        ("AAA", 1, "DL", 0.0), ("AAA", 2, "AA", 10.0), ("AAA", 3, "UA", 10.0),
        ("BBB", 1, "UA", 4.0), ("BBB", 2, "AA", 16.0),
        ("CCC", 1, "WN", 7.0),
    ]


def test_best_destinations_by_origin(spark):
    r = rankings.best_destinations_by_origin(_flights(spark)).orderBy("origin", "rank")
    got = _rows(r, ["origin", "dest", "avg_delay"])
    assert got[0][:2] == ("AAA", "BBB") and abs(got[0][2] - 20 / 3) < 1e-12
    assert got[1:] == [("BBB", "DDD", 2.0), ("BBB", "CCC", 17.0), ("CCC", "BBB", 7.0)]


def test_best_carriers_by_route(spark):
    r = rankings.best_carriers_by_route(_flights(spark)).orderBy("origin", "dest", "rank")
    assert _rows(r, ["origin", "dest", "carrier", "avg_delay"]) == [
        ("AAA", "BBB", "DL", 0.0), ("AAA", "BBB", "AA", 10.0), ("AAA", "BBB", "UA", 10.0),
        ("BBB", "CCC", "UA", 4.0), ("BBB", "CCC", "AA", 30.0),
        ("BBB", "DDD", "AA", 2.0),
        ("CCC", "BBB", "WN", 7.0),
    ]


def test_lenient_rankings(spark):
    r = rankings.best_carriers_by_origin(_flights(spark), policy="lenient").where("origin = 'BBB'").orderBy("rank")
    assert _rows(r, ["carrier", "avg_delay"]) == [("WN", 0.5), ("UA", 4.0), ("DL", 5.0), ("AA", 16.0)]
    d = rankings.best_destinations_by_origin(_flights(spark), policy="lenient").where("origin = 'BBB'").orderBy("rank")
    assert _rows(d, ["dest", "avg_delay"]) == [("DDD", 1.0), ("AAA", 5.0), ("CCC", 17.0)]


def test_best_itineraries(spark):
    r = itineraries.best_itineraries(_flights(spark)).orderBy("dest")
    got = _rows(r, ["trip_date", "origin", "via", "dest", "first_carrier", "second_carrier", "total_delay", "route", "depart_date"])
    assert [g[1:] for g in got] == [
        ("AAA", "BBB", "AAA", "AA", "DL", 15.0, "AAA BBB AAA", 20080228),
        ("AAA", "BBB", "CCC", "AA", "UA", 10.0, "AAA BBB CCC", 20080228),
    ]
    assert all(g[0].isoformat() == "2008-02-28" for g in got)


def test_best_itineraries_equal_all_pairs(spark):
    f = _flights(spark)
    pairs = itineraries.connecting_leg_pairs(f)
    brute = (
        pairs.groupBy("trip_date", "origin", "via", "dest")
        .agg(F.min(F.struct("total_delay", "first_carrier", "second_carrier")).alias("m"))
        .select("trip_date", "origin", "via", "dest", "m.*")
    )
    fast = itineraries.best_itineraries(f).select(
        "trip_date", "origin", "via", "dest", "total_delay", "first_carrier", "second_carrier"
    )
    assert sorted(brute.collect()) == sorted(fast.collect())
    top = itineraries.best_itineraries_top5(f)
    assert top.where("rank = 1").count() == fast.count()


def _coupons(spark):
    return ingest.ingest_coupons(lines_df(spark, golden_coupon_texts()))


def test_top_airports(spark):
    r = popularity.top_airports(_coupons(spark)).orderBy("rank")
    assert _rows(r, ["rank", "airport", "frequency"]) == [(1, "AAA", 3), (2, "DDD", 1), (3, "CCC", 1), (4, "BBB", 1)]


def test_airport_popularity(spark):
    r = popularity.airport_popularity(_coupons(spark)).orderBy("rank")
    assert _rows(r, ["rank", "airport", "frequency"]) == [
        (1, "AAA", 5), (2, "DDD", 2), (3, "CCC", 2), (4, "BBB", 2), (5, "EEE", 1)
    ]


def test_popularity_distribution(spark):
    r = popularity.popularity_distribution(_coupons(spark)).orderBy("rank")
    assert _rows(r, ["rank", "frequency"]) == [(1, 5), (2, 2), (2, 2), (2, 2), (5, 1)]


def test_shared_ranks(spark):
    freqs = [5000, 4840, 4820, 4315, 4315, 3788, 3715, 3396]
    df = spark.createDataFrame([(f"A{i}", f) for i, f in enumerate(freqs)], "airport string, frequency bigint")
    ranks = [r["rank"] for r in competition_rank(df, "frequency").orderBy(F.col("frequency").desc()).collect()]
    assert ranks == [1, 2, 3, 4, 4, 6, 7, 8]


def test_cleaning_operators_follow_the_policy_table(spark):
    from skyledger.functions.lines import FLIGHT_LAYOUT
    from skyledger.operators import cleaning

    fields = cleaning.project_fields(lines_df(spark, golden_flight_texts()), FLIGHT_LAYOUT)
    assert fields.count() == len(GOLDEN_FLIGHTS) + 2
    flights = cleaning.drop_headers(cleaning.drop_short_rows(fields, 57), [("year", "Year")])
    assert flights.count() == len(GOLDEN_FLIGHTS)
    by_line = {r.line_no: r for r in flights.collect()}

    def kept(df):
        return {r.line_no: r.total_delay for r in df.collect()}

    strict = kept(cleaning.total_delay_strict(flights))
    lenient = kept(cleaning.total_delay_lenient(flights))
    zero = kept(cleaning.total_delay_zero_fill(flights))
    for i, g in enumerate(GOLDEN_FLIGHTS, start=2):
        assert by_line[i].origin == g[2]
        assert strict.get(i) == (None if g[6] is None else float(g[6]))
        assert lenient.get(i) == (None if g[7] is None else float(g[7]))
        assert zero.get(i) == (None if g[8] is None else float(g[8]))
    schedule = {r.line_no for r in cleaning.parse_schedule(flights).collect()}
    assert schedule == set(range(2, 2 + len(GOLDEN_FLIGHTS))) - {11, 12}
