"""Table-wide cleaning steps shared by batch and streaming ingest.

Lines are addressed by position after splitting on every comma; these steps
pick positions, drop headers and short lines, and type the fields the jobs
use.  Each works on a static or a streaming DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.delays import CAUSE_COLUMNS, lenient_total, strict_total, zero_fill_total
from skyledger.functions.lines import split_positions, strip_carriage_return, token
from skyledger.functions.numerals import valid_flight_date, whole_number_value


def project_fields(lines: DataFrame, layout: dict, keep=("file_name", "line_no"), text: bool = False) -> DataFrame:
    """Split each line once and pick the ``layout`` positions (name ->
    position) as cleaned text, plus ``positions``, the number of positions.

    With ``text`` the cleaned line is kept as ``_text``.  The fields come out
    of a one-row generator, so later filters on them stay above it instead of
    being pushed below with the token expressions inlined into every
    condition: each line is split exactly once.
    """
    keep = list(keep)
    cleaned = lines.select(*keep, strip_carriage_return("line").alias("_text"))
    tok = cleaned.select(*keep, *(["_text"] if text else []), split_positions("_text").alias("_tok"))
    fields = [F.size("_tok").alias("positions")] + [token("_tok", pos).alias(n) for n, pos in layout.items()]
    return tok.select(*keep, *(["_text"] if text else []), F.inline(F.array(F.struct(*fields))))


def fence(df: DataFrame) -> DataFrame:
    """Pass every row through a one-row generator.

    Catalyst pushes a filter below projections, aggregates and windows when
    it can; that duplicates expensive expressions into the filter, and gives
    two differently filtered uses of one result two different plans, each
    computing the shared input again.  Filters written after a fence stay
    above it, so the fenced result is computed once and its exchange is
    reused by every consumer.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def is_header(markers) -> F.Column:
    """True when any (column, marker) pair matches exactly."""
    return reduce(lambda a, b: a | b, [F.col(c) == m for c, m in markers])


def drop_headers(df: DataFrame, markers) -> DataFrame:
    """Drop header lines wherever they occur in a file."""
    return df.where(~is_header(markers))


def drop_short_rows(df: DataFrame, min_positions: int) -> DataFrame:
    """Keep lines with at least ``min_positions`` positions."""
    return df.where(F.col("positions") >= min_positions)


def filter_delay_reported(df: DataFrame, causes=CAUSE_COLUMNS) -> DataFrame:
    """Keep flights with any non-blank cause (``0.00`` is not blank)."""
    return df.where(F.concat(*[F.col(c) for c in causes]) != "")


def _with_total(df: DataFrame, name: str, total) -> DataFrame:
    # the total comes out of a one-row generator so the filter on it does not
    # re-evaluate the cause parsing
    return df.select("*", F.inline(F.array(F.struct(total.alias(name)))))


def total_delay_strict(df: DataFrame, name: str = "total_delay") -> DataFrame:
    """Flights whose five causes all parse, with their sum."""
    return _with_total(df, name, strict_total()).where(F.col(name).isNotNull())


def total_delay_lenient(df: DataFrame, name: str = "total_delay") -> DataFrame:
    """Flights reporting any cause, with the sum of the causes that parse."""
    return filter_delay_reported(df).withColumn(name, lenient_total())


def total_delay_zero_fill(df: DataFrame, name: str = "total_delay") -> DataFrame:
    """Flights with no unparsable cause, blanks counted as zero."""
    return _with_total(df, name, zero_fill_total()).where(F.col(name).isNotNull())


def parse_schedule(df: DataFrame) -> DataFrame:
    """Type the flight date (``date``) and scheduled departure (``dep_time``);
    drop the row if either fails."""
    return (
        df.withColumn("date", valid_flight_date("flight_date"))
        .withColumn("dep_time", whole_number_value("crs_dep_time"))
        .where(F.col("date").isNotNull() & F.col("dep_time").isNotNull())
    )
