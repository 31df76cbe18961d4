"""Positional splitting of delivered text lines.

Delivered on-time and coupon files are comma-separated, but quoted fields may
hold commas (city names such as ``"Town, ST"``).  The jobs address fields by
their position after splitting on *every* comma, quoted or not, and only then
delete the double quotes.  A CSV reader would assign different positions to
such lines, so lines are split here with plain string functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero-based positions of the on-time fields the jobs use, and the minimum
# number of positions a data line must have.
FLIGHT_LAYOUT = {
    "year": 0,
    "flight_date": 5,
    "carrier": 8,
    "origin": 11,
    "dest": 18,
    "crs_dep_time": 25,
    "carrier_delay": 52,
    "weather_delay": 53,
    "nas_delay": 54,
    "security_delay": 55,
    "late_aircraft_delay": 56,
}
FLIGHT_MIN_POSITIONS = 57
FLIGHT_HEADER_MARKER = ("year", "Year")

# Zero-based positions of the coupon fields the jobs use.  A coupon header is
# recognised by either marker.
COUPON_LAYOUT = {"origin": 6, "dest": 14}
COUPON_MIN_POSITIONS = 15
COUPON_HEADER_MARKERS = (("origin", "Origin"), ("dest", "Dest"))


def strip_carriage_return(line: Column | str) -> Column:
    """Remove one trailing carriage return, as left by CR-LF files."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def split_positions(line: Column | str) -> Column:
    """Split a cleaned line on every comma, keeping trailing empty positions."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, ",", -1)


def token(tokens: Column | str, position: int) -> Column:
    """The token at ``position`` with every double quote deleted, or null when the
    line is too short.  No trimming and no case folding."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.translate(F.get(t, position), '"', "")
