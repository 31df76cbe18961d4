"""Ingest of delivered on-time and coupon lines, and line-level data quality.

A line is cleaned by removing one trailing carriage return and split on every
comma; each used token then loses its double quotes.  On-time lines need at
least 57 positions and are headers when position 0 is ``Year``.  Coupon lines
need at least 15 positions and are headers when position 6 is ``Origin`` or
position 14 is ``Dest``.  Short lines and headers are dropped; repeated lines
are kept as separate rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.delays import CAUSE_COLUMNS
from skyledger.functions.lines import (
    COUPON_HEADER_MARKERS,
    COUPON_LAYOUT,
    COUPON_MIN_POSITIONS,
    FLIGHT_HEADER_MARKER,
    FLIGHT_LAYOUT,
    FLIGHT_MIN_POSITIONS,
)
from skyledger.functions.numerals import is_numeral, is_whole_number, valid_flight_date
from skyledger.operators.cleaning import drop_headers, drop_short_rows, is_header, project_fields

FLIGHT_COLUMNS = ["file_name", "line_no", *FLIGHT_LAYOUT.keys()]
COUPON_COLUMNS = ["file_name", "line_no", *COUPON_LAYOUT.keys()]
FLIGHT_HEADERS = (FLIGHT_HEADER_MARKER,)


def _flight_fields(lines: DataFrame, extra=(), text: bool = False) -> DataFrame:
    return project_fields(lines, FLIGHT_LAYOUT, keep=("file_name", "line_no", *extra), text=text)


def _kept_flights(fields: DataFrame) -> DataFrame:
    return drop_headers(drop_short_rows(fields, FLIGHT_MIN_POSITIONS), FLIGHT_HEADERS)


def _kept_coupons(fields: DataFrame) -> DataFrame:
    return drop_headers(drop_short_rows(fields, COUPON_MIN_POSITIONS), COUPON_HEADER_MARKERS)


def ingest_flights(lines: DataFrame) -> DataFrame:
    """Flights table of the eleven used fields, as cleaned text (never null)."""
    return _kept_flights(_flight_fields(lines)).select(*FLIGHT_COLUMNS)


def ingest_coupons(lines: DataFrame) -> DataFrame:
    """Coupons table ``file_name, line_no, origin, dest`` as cleaned text."""
    return _kept_coupons(project_fields(lines, COUPON_LAYOUT)).select(*COUPON_COLUMNS)


def flight_line_checks(lines: DataFrame) -> DataFrame:
    """Every on-time line with the first check it fails, or a null reason.

    Checks in order: ``short`` (fewer than 57 positions), ``header``,
    ``bad_date`` (position 5 is not a real ``yyyy-m-d`` date), ``bad_time``
    (position 25 is not a whole number), ``bad_cause`` (a non-blank cause is not
    a decimal numeral).  Columns: the flights columns, ``reason`` and ``line``.
    """
    f = _flight_fields(lines, extra=["line"])
    bad_cause = reduce(lambda a, b: a | b, [(F.col(c) != "") & ~is_numeral(c) for c in CAUSE_COLUMNS])
    reason = (
        F.when(F.col("positions") < FLIGHT_MIN_POSITIONS, "short")
        .when(is_header(FLIGHT_HEADERS), "header")
        .when(valid_flight_date("flight_date").isNull(), "bad_date")
        .when(~is_whole_number("crs_dep_time"), "bad_time")
        .when(bad_cause, "bad_cause")
    )
    return f.withColumn("reason", reason)


def flight_line_quarantine(lines: DataFrame) -> DataFrame:
    """Rejected on-time lines with the first failed check, the line unchanged."""
    return flight_line_checks(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line"
    )


def split_checked_lines(lines: DataFrame):
    """(accepted flights, quarantined lines) from one pass of the checks."""
    checked = flight_line_checks(lines)
    accepted = checked.where(F.col("reason").isNull()).select(*FLIGHT_COLUMNS)
    rejected = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
    return accepted, rejected


def write_checked_lines(lines: DataFrame, root: str) -> None:
    """Write the lines passing every check to ``<root>/table=flights`` and the
    rejected ones, with reason, to ``<root>/table=quarantine``, in one pass."""
    checked = flight_line_checks(lines)
    rejected = F.col("reason").isNotNull()
    table = F.when(rejected, "quarantine").otherwise("flights").alias("table")
    rows = checked.select(*FLIGHT_COLUMNS, "reason", F.when(rejected, F.col("line")).alias("line"), table)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("table").parquet(root)


def read_checked_lines(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The accepted flights and the quarantined lines below ``root``."""
    text = [f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in [*FLIGHT_COLUMNS, "reason", "line", "table"]]
    rows = spark.read.schema(", ".join(text)).parquet(root)
    accepted = rows.where("table = 'flights'").select(*FLIGHT_COLUMNS)
    return accepted, rows.where("table = 'quarantine'").select("file_name", "line_no", "reason", "line")


def file_ingest_summary(lines: DataFrame) -> DataFrame:
    """Per delivered on-time file: lines, short lines, header lines, kept lines."""
    f = _flight_fields(lines, extra=["landed_at"])
    short = F.col("positions") < FLIGHT_MIN_POSITIONS
    header = ~short & is_header(FLIGHT_HEADERS)
    return f.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(short, 1)).alias("short_lines"),
        F.count(F.when(header, 1)).alias("header_lines"),
        F.count(F.when(~short & ~header, 1)).alias("kept_lines"),
    )


def _duplicates(kept: DataFrame) -> DataFrame:
    """Texts occurring at least twice among ``kept`` (file_name, line_no,
    landed_at, _text).  Lines are grouped by a 256-bit digest of their text,
    so the shuffle moves 32 bytes per line instead of the line itself."""
    keyed = kept.select(
        F.unhex(F.sha2("_text", 256)).alias("digest"),
        "file_name",
        F.struct("landed_at", "file_name", "line_no").alias("occurrence"),
    )
    return (
        keyed.groupBy("digest")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("occurrence").alias("first"),
            F.countDistinct("file_name").alias("files"),
        )
        .where(F.col("copies") >= 2)
        .select(
            F.col("first.file_name").alias("first_file"),
            F.col("first.line_no").alias("first_line_no"),
            "copies",
            "files",
        )
    )


def duplicate_flight_lines(lines: DataFrame) -> DataFrame:
    """On-time data lines delivered more than once, within or across files.
    Copies have equal text after removing one trailing carriage return."""
    return _duplicates(_kept_flights(_flight_fields(lines, extra=["landed_at"], text=True)))


def duplicate_coupon_lines(lines: DataFrame) -> DataFrame:
    """Coupon data lines delivered more than once, within or across files."""
    fields = project_fields(lines, COUPON_LAYOUT, keep=("file_name", "line_no", "landed_at"), text=True)
    return _duplicates(_kept_coupons(fields))
