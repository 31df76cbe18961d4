"""Booked trips and fair comparisons, worked out by hand.  All coupons and
flights are made up for the tests."""

import pytest

from skyledger.plans import delays, ingest, itineraries, trips
from tests.fixtures import flight_line, lines_df


def coupon(itinerary, sequence, coupons, origin, dest, end="", passengers="1.00", positions=35):
    tok = [""] * 35
    for at, value in {0: itinerary, 2: sequence, 3: coupons, 6: origin, 14: dest, 22: end, 27: passengers}.items():
        tok[at] = f'"{value}"' if at in (0, 6, 14, 22) else str(value)
    return ",".join(tok[:positions])


TEXTS = [
    # out with a change, back without
    coupon("t1", 2, 3, "HUB", "BBB", "X"),
    coupon("t1", 1, 3, "AAA", "HUB", passengers="2.0"),
    coupon("t1", " +3 ", 3, "BBB", "AAA", "X", "x"),
    coupon("t1", 1, 3, "ZZZ", "ZZZ"),  # delivered later: ignored
    coupon("t2", 1, 2, "AAA", "BBB"),  # its second coupon is missing
    coupon("t3", 1, 1, "", "CCC "),
    coupon("t4", "one", 1, "AAA", "BBB"),
    coupon("t5", 1, 1, "AAA", "BBB", positions=20),
    coupon("t6", 1, 2, "AAA", "BBB"),
    coupon("t6", 2, 3, "BBB", "CCC"),  # names another number of coupons
]


def test_ticket_trips(spark, workdir):
    got = trips.write_ticket_trips(lines_df(spark, TEXTS), workdir)
    assert sorted(map(tuple, got.collect())) == [
        ("t1", 1, "AAA", "BBB", "HUB", 2, 2.0),
        ("t1", 2, "BBB", "AAA", "", 1, None),
        ("t3", 1, "", "CCC ", "", 1, 1.0),
    ]
    rejected = {r.line_no: r.reason for r in spark.read.parquet(f"{workdir}/quarantine").collect()}
    assert rejected == {5: "incomplete", 7: "bad_number", 8: "short", 9: "incomplete", 10: "incomplete"}


def test_transfer_share(spark):
    got = {r.airport: tuple(r)[1:] for r in trips.airport_transfer_share(lines_df(spark, TEXTS)).collect()}
    assert got == {"AAA": (1, 1, 0, 0.0), "BBB": (1, 1, 0, 0.0), "HUB": (0, 0, 1, 1.0), "": (1, 0, 0, 0.0), "CCC ": (0, 1, 0, 0.0)}


def test_like_for_like(spark):
    fly = lambda carrier, dest, delay: flight_line("2008-02-28", carrier, "AAA", dest, "0900", [str(delay), "0", "0", "0", "0"])
    texts = [fly("DL", "BBB", 10), fly("DL", "BBB", 20), fly("UA", "BBB", 30), fly("WN", "BBB", 60), fly("DL", "CCC", 99), fly("AA", "DDD", 5), fly("UA", "EEE", 8), fly("DL", "EEE", 0)]
    got = {r.carrier: tuple(r)[1:] for r in delays.carrier_delay_like_for_like(ingest.ingest_flights(lines_df(spark, texts))).collect()}
    # DL: two flights against a mean of 45, one against 8; UA: 30 against 30, 8 against 0
    assert got["DL"] == pytest.approx((3, 2, 10.0, 98 / 3, 30 / 98))
    assert got["UA"] == pytest.approx((2, 2, 19.0, 15.0, 19 / 15))
    assert got["WN"] == pytest.approx((1, 1, 60.0, 20.0, 3.0))
    assert got["AA"] == (0, 0, None, None, None)


def test_connecting_airports(spark):
    best = [("A", "B", "V1", 4.0), ("A", "B", "V1", 8.0), ("A", "B", "V0", 6.0), ("A", "B", "V2", 1.0), ("B", "A", "V1", 0.0)]
    frame = spark.createDataFrame(best, "origin string, dest string, via string, total_delay double")
    got = sorted(map(tuple, itineraries.best_connecting_airports(frame, k=2).collect()))
    assert got == [("A", "B", 1, "V2", 1, 1.0), ("A", "B", 2, "V0", 1, 6.0), ("B", "A", 1, "V1", 1, 0.0)]
