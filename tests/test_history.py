"""The flight history, the service report and ticket demand on lines made up
for the tests."""

import datetime

from skyledger.plans import demand, history, ingest
from tests.fixtures import coupon_line, flight_line, lines_df


def _line(date="2025-3-4", time="0900", arr="15.00", cancelled="0.00", cause="", city='"Town, ST"'):
    f = ["2025"] + [""] * 60
    f[5], f[8], f[11], f[12], f[17], f[23] = date, '"AA"', '"AAA"', city, '"BBB"', f'"{time}"'
    f[36], f[41], f[43], f[50] = arr, cancelled, "0.00", cause
    return ",".join(f) + ","


def test_history_keeps_the_first_delivery_and_quarantines_the_rest(spark, workdir):
    good, odd_city = _line(), _line(city='"Town, Old, ST"', arr="-3", cancelled="1.00")
    texts = [good, good + "\r", odd_city, _line(time="2401"), _line(date="2025-02-30"), _line(cause="x"), "Year" + good[4:], good[:40]]
    first = lines_df(spark, texts, "b.csv", datetime.datetime(2025, 4, 2))
    resent = lines_df(spark, [good], "a.csv", datetime.datetime(2025, 4, 1))
    rows = history.write_flight_history(first.unionByName(resent), workdir)
    got = sorted((r.file_name, r.line_no, r.dest, r.crs_dep_time, r.cancelled, r.arr_delay) for r in rows.collect())
    assert got == [("a.csv", 1, "BBB", 900, False, 15.0), ("b.csv", 3, "BBB", 900, True, -3.0)]
    rejected = {r.line_no: r.reason for r in spark.read.parquet(f"{workdir}/quarantine").collect()}
    assert rejected == {4: "bad_time", 5: "bad_date", 6: "bad_cause", 7: "header", 8: "short"}
    report = [tuple(r) for r in history.monthly_service_report(rows).collect()]
    assert report == [(datetime.date(2025, 3, 1), "AA", 2, 1, 0, 1, 6.0)]


def test_route_exposure_counts_both_inputs(spark):
    zero, late = ["", "", "", "", ""], ["30", "", "", "", ""]
    flights = [flight_line("2025-03-04", "AA", "AAA", d, "0900", c) for d, c in (("BBB", zero), ("BBB", late), ("CCC", late))]
    coupons = [coupon_line("AAA", "BBB")] * 2 + [coupon_line("BBB", "AAA")]
    out = demand.route_delay_exposure(
        ingest.ingest_coupons(lines_df(spark, coupons)), ingest.ingest_flights(lines_df(spark, flights))
    )
    assert sorted(tuple(r) for r in out.collect()) == [
        ("AAA", "BBB", 2, 2, 15.0, 30.0), ("AAA", "CCC", 0, 1, 30.0, 0.0), ("BBB", "AAA", 1, 0, None, None)
    ]


def test_connections_booked_on_one_ticket(spark):
    def coupon(ticket, n, origin, dest):
        f = coupon_line(origin, dest).split(",")
        f[0], f[2] = f'"{ticket}"', n
        return ",".join(f)

    trips = [("1", "1", "AAA", "BBB"), ("1", " 2", "BBB", "CCC"), ("1", "3", "CCC", "AAA"), ("2", "1", "AAA", "BBB"), ("2", "2", "BBB", "CCC")]
    # the same coupon twice, a gap in the numbers, another ticket, no number
    trips += [trips[0], ("3", "1", "AAA", "BBB"), ("3", "3", "BBB", "CCC"), ("4", "2", "BBB", "DDD"), ("2", "x", "BBB", "DDD")]
    best = spark.createDataFrame([("AAA", "BBB", "CCC", 4.0), ("AAA", "BBB", "CCC", 5.0)], "origin string, via string, dest string, total_delay double")
    out = demand.booked_connections(lines_df(spark, [coupon(*t) for t in trips]), best)
    assert sorted(tuple(r) for r in out.collect()) == [("AAA", "BBB", "CCC", 2, 2, 4.5), ("BBB", "CCC", "AAA", 1, 0, None)]
