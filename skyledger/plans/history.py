"""One clean, typed flight history from all delivered on-time files.

Unlike the ranking jobs, which address fields after splitting on every comma,
the history reads quoted fields as one: a comma between double quotes does not
split, so a second comma in a city name shifts nothing.  Files are resent and
lines repeat; each line text counts once, as first delivered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.delays import CAUSE_COLUMNS
from skyledger.functions.lines import strip_carriage_return
from skyledger.functions.numerals import is_numeral, numeral_value, valid_flight_date, whole_number_value
from skyledger.sources.sinks import cluster_for_write

#: Zero-based fields of an on-time line whose quoted commas do not split.
HISTORY_LAYOUT = {
    "year": 0,
    "flight_date": 5,
    "carrier": 8,
    "origin": 11,
    "dest": 17,
    "crs_dep_time": 23,
    "arr_delay": 36,
    "cancelled": 41,
    "diverted": 43,
    **dict(zip(CAUSE_COLUMNS, range(50, 55))),
}
HISTORY_MIN_FIELDS = 55
HISTORY_COLUMNS = [
    "file_name",
    "line_no",
    "flight_date",
    "carrier",
    "origin",
    "dest",
    "crs_dep_time",
    "cancelled",
    "diverted",
    "arr_delay",
    *CAUSE_COLUMNS,
]


def split_quoted(line: Column | str) -> Column:
    """Fields of a line, double quotes deleted; a comma after an odd number of
    quotes belongs to its field.  A text line holds no line feed, so one can
    stand for the commas that do split."""
    parts = F.split(line, '"', -1)
    marked = F.transform(parts, lambda part, i: F.when(i % 2 == 0, F.translate(part, ",", "\n")).otherwise(part))
    return F.split(F.array_join(marked, ""), "\n", -1)


def checked_history_lines(lines: DataFrame) -> DataFrame:
    """Every line with its fields as text and the first check it fails
    (``short, header, bad_date, bad_time, bad_cause``), or a null reason."""
    text = lines.select("*", strip_carriage_return("line").alias("text"))
    split = text.select("*", split_quoted("text").alias("_fields"))
    fields = [F.size("_fields").alias("n_fields")] + [F.get("_fields", i).alias(n) for n, i in HISTORY_LAYOUT.items()]
    # out of a one-row generator, so that filters do not repeat the split
    f = split.select("file_name", "line_no", "landed_at", "line", "text", F.inline(F.array(F.struct(*fields))))
    time = whole_number_value("crs_dep_time")
    bad_cause = reduce(lambda a, b: a | b, [(F.col(c) != "") & ~is_numeral(c) for c in CAUSE_COLUMNS])
    reason = (
        F.when(F.coalesce("n_fields", F.lit(0)) < HISTORY_MIN_FIELDS, "short")
        .when(F.col("year") == "Year", "header")
        .when(valid_flight_date("flight_date").isNull(), "bad_date")
        .when(time.isNull() | ~time.between(0, 2400), "bad_time")
        .when(bad_cause, "bad_cause")
    )
    return f.select("*", F.inline(F.array(F.struct(reason.alias("reason")))))


def _history(checked: DataFrame) -> DataFrame:
    """Typed rows of the accepted lines, each text once.  Lines meet by a
    256-bit digest of their text and are combined before the shuffle."""
    flag = lambda c: F.coalesce(numeral_value(c) == 1, F.lit(False)).alias(c)
    typed = checked.where(F.col("reason").isNull()).select(
        F.unhex(F.sha2("text", 256)).alias("digest"),
        "landed_at",
        "file_name",
        "line_no",
        valid_flight_date("flight_date").alias("flight_date"),
        "carrier",
        "origin",
        "dest",
        whole_number_value("crs_dep_time").cast("int").alias("crs_dep_time"),
        flag("cancelled"),
        flag("diverted"),
        *[numeral_value(c).alias(c) for c in ("arr_delay", *CAUSE_COLUMNS)],
    )
    delivery = F.struct("landed_at", *HISTORY_COLUMNS)
    return typed.groupBy("digest").agg(F.min(delivery).alias("first")).select(*[f"first.{c}" for c in HISTORY_COLUMNS])


def flight_history(lines: DataFrame) -> DataFrame:
    """One typed row for every distinct accepted on-time line: its first
    delivery by ``(landed_at, file_name, line_no)``.  Delivering a file again
    adds no row."""
    return _history(checked_history_lines(lines))


def write_flight_history(lines: DataFrame, root: str) -> DataFrame:
    """Write the history, partitioned by flight month, to ``<root>/history``
    and the rejected lines with their reason to ``<root>/quarantine``; return
    the history as written."""
    checked = checked_history_lines(lines)
    rejected = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
    rejected.write.mode("overwrite").parquet(f"{root}/quarantine")
    rows = _history(checked)
    dated = rows.withColumn("month", F.date_format("flight_date", "yyyy-MM"))
    writer = cluster_for_write(dated, "month").write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("month").parquet(f"{root}/history")
    return lines.sparkSession.read.schema(rows.schema).parquet(f"{root}/history").select(*HISTORY_COLUMNS)


def monthly_service_report(history: DataFrame) -> DataFrame:
    """Per flight month and carrier: flights, cancellations, diversions,
    arrivals 15 minutes late or more, and the mean arrival delay of the flights
    that have one (early arrivals count as negative)."""
    return history.groupBy(F.trunc("flight_date", "month").alias("month"), "carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if("cancelled").alias("cancelled"),
        F.count_if("diverted").alias("diverted"),
        F.count_if(F.col("arr_delay") >= 15).alias("late_arrivals"),
        F.avg("arr_delay").alias("avg_arr_delay"),
    )
