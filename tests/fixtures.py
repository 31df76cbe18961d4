"""Small hand-made inputs with known answers.  All codes, dates and delays
are made up for the tests."""

from __future__ import annotations

import datetime

from skyledger.sources.tables import LINE_SCHEMA

FLIGHT_POSITIONS = 98
HEADER = "Year,Quarter,Month," + ",".join(f"F{i}" for i in range(3, FLIGHT_POSITIONS - 1)) + ","


def flight_line(date, carrier, origin, dest, dep_time, causes, year="2008") -> str:
    tok = [""] * FLIGHT_POSITIONS
    tok[0] = year
    tok[5] = date
    tok[6] = tok[8] = f'"{carrier}"'
    tok[11] = f'"{origin}"'
    # a quoted city name holding a comma takes two positions
    tok[12], tok[13] = '"Town', ' ST"'
    tok[18] = f'"{dest}"'
    tok[25] = f'"{dep_time}"'
    for i, c in enumerate(causes):
        tok[52 + i] = c
    return ",".join(tok)


# date, carrier, origin, dest, time, causes, strict, lenient, zero-fill
GOLDEN_FLIGHTS = [
    ("2008-02-28", "AA", "AAA", "BBB", "0900", ["10", "0", "0", "0", "0"], 10, 10, 10),
    ("2008-02-28", "UA", "AAA", "BBB", "1159", ["0", "4", "6", "0", "0"], 10, 10, 10),
    ("2008-02-28", "DL", "AAA", "BBB", "1200", ["0", "0", "0", "0", "0"], 0, 0, 0),
    ("2008-03-01", "AA", "BBB", "CCC", "1201", ["20", "0", "0", "0", "10"], 30, 30, 30),
    ("2008-03-01", "UA", "BBB", "CCC", "1800", ["", "", "", "", ""], None, None, 0),
    ("2008-03-01", "DL", "BBB", "AAA", "2400", ["5", "", "", "", ""], None, 5, 5),
    ("2008-03-01", "WN", "BBB", "DDD", "1500", ["x", "1", "0", "0", "0"], None, 1, None),
    ("2008-02-29", "AA", "BBB", "DDD", "1500", ["2", "0", "0", "0", "0"], 2, 2, 2),
    ("2008-03-01", "WN", "BBB", "DDD", "1600", ["x", "", "", "", ""], None, 0, None),
    ("2008-13-01", "UA", "BBB", "CCC", "1300", ["4", "0", "0", "0", "0"], 4, 4, 4),
    ("2008-02-28", "WN", "CCC", "BBB", "", ["7", "0", "0", "0", "0"], 7, 7, 7),
]


def golden_flight_texts() -> list[str]:
    """A header, the golden rows, and row 1 cut to 30 positions."""
    rows = [flight_line(*g[:6]) for g in GOLDEN_FLIGHTS]
    short = ",".join(rows[0].split(",")[:30])
    return [HEADER] + rows + [short]


def lines_df(spark, texts, file_name="f.csv", landed=datetime.datetime(2025, 1, 1)):
    data = [(file_name, i + 1, landed, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(data, LINE_SCHEMA)


def coupon_line(origin, dest) -> str:
    tok = [""] * 35
    tok[6] = f'"{origin}"'
    tok[14] = f'"{dest}"'
    return ",".join(tok)


COUPON_HEADER = ",".join(['"Origin"' if i == 6 else '"Dest"' if i == 14 else f'"C{i}"' for i in range(34)]) + ","
GOLDEN_COUPONS = [("AAA", "BBB"), ("AAA", "CCC"), ("BBB", "AAA"), ("CCC", "AAA"), ("DDD", "DDD"), ("AAA", "EEE")]


def golden_coupon_texts() -> list[str]:
    return [COUPON_HEADER] + [coupon_line(o, d) for o, d in GOLDEN_COUPONS]
