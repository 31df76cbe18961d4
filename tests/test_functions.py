import decimal
import math
from pyspark.sql import functions as F

from skyledger.functions import (
    is_numeral,
    is_whole_number,
    numeral_value,
    valid_flight_date,
    whole_number_value,
)
from skyledger.functions.lines import split_positions, strip_carriage_return, token


def _one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_numerals(spark):
    good = {"7": 7.0, " 7.00": 7.0, "+3.00": 3.0, "1e1": 10.0, "-2.5": -2.5, ".5": 0.5, "3.": 3.0, "0.00": 0.0}
    bad = ["nan", "inf", "1d", "1f", "7.0.0", "NA", "x", "-", "", " ", "N/A", "1e", "e1", "Infinity"]
    rows = [(k,) for k in list(good) + bad]
    df = spark.createDataFrame(rows, "v string").select("v", is_numeral("v").alias("ok"), numeral_value("v").alias("x"))
    got = {r.v: (r.ok, r.x) for r in df.collect()}
    for k, v in good.items():
        assert got[k] == (True, v), k
    for k in bad:
        assert got[k] == (False, None), k


def test_whole_numbers(spark):
    df = spark.createDataFrame([("0900",), (" 12 ",), ("+5",), ("-0",), ("12.0",), ("h:mm",), ("",), ("9:30",)], "v string")
    got = {r.v: (r.ok, r.x) for r in df.select("v", is_whole_number("v").alias("ok"), whole_number_value("v").alias("x")).collect()}
    assert got["0900"] == (True, 900.0)
    assert got[" 12 "] == (True, 12.0)
    assert got["+5"] == (True, 5.0)
    assert got["-0"] == (True, 0.0)
    for k in ("12.0", "h:mm", "", "9:30"):
        assert got[k] == (False, None)


def test_flight_dates(spark):
    cases = {
        "2025-3-4": "2025-03-04",
        "2025-03-04": "2025-03-04",
        "2008-02-29": "2008-02-29",
        "2025-02-29": None,
        "2025-02-30": None,
        "2025/03/04": None,
        "2008-13-01": None,
        "0000-01-01": None,
        "25-03-04": None,
        "2025-003-04": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string").select("v", valid_flight_date("v").alias("d"))
    got = {r.v: (r.d.isoformat() if r.d else None) for r in df.collect()}
    assert got == cases


def test_split_keeps_trailing_positions_and_ignores_quotes(spark):
    line = 'a,"Town, ST",b,\r'
    r = spark.createDataFrame([(line,)], "line string").select(
        split_positions(strip_carriage_return("line")).alias("t")
    ).select(F.size("t").alias("n"), token("t", 1).alias("t1"), token("t", 2).alias("t2"), token("t", 9).alias("t9")).first()
    assert (r.n, r.t1, r.t2, r.t9) == (5, "Town", " ST", None)


def _exact(x: float) -> float:
    q = decimal.Decimal(x).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return float(q)
