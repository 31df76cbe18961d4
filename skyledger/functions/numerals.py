"""Validation rules for numeric, date and time text fields.

All rules are regular expressions plus Spark's ``try_`` casts, so they run in
whole-stage code generation and never raise on dirty input under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal numeral: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Surrounding spaces are trimmed first.  Words
# such as nan or inf and Java suffixes such as 1d are not numerals.
NUMERAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A whole number with an optional sign; surrounding spaces are allowed.
WHOLE_NUMBER_PATTERN = r"^ *[+-]?[0-9]+ *$"

# A flight date: four-digit year, one- or two-digit month and day, hyphens.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeral(text: Column | str) -> Column:
    """True when ``text``, trimmed of spaces, is a decimal numeral."""
    return F.coalesce(F.trim(_col(text)).rlike(NUMERAL_PATTERN), F.lit(False))


def numeral_value(text: Column | str) -> Column:
    """The value of a decimal numeral as a double, or null if it is not one."""
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMERAL_PATTERN), t.try_cast("double"))


def is_whole_number(text: Column | str) -> Column:
    """True when ``text`` is a whole decimal number, sign and spaces allowed."""
    return F.coalesce(_col(text).rlike(WHOLE_NUMBER_PATTERN), F.lit(False))


def whole_number_value(text: Column | str) -> Column:
    """The value of a whole number as a double (exact for any realistic time
    field, and never overflowing), or null if the text is not one."""
    t = _col(text)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), F.trim(t).try_cast("double"))


def valid_flight_date(text: Column | str) -> Column:
    """The flight date as a DATE when ``text`` is a real calendar date written
    ``yyyy-m-d`` (month and day with one or two digits), else null."""
    t = _col(text)
    d = F.try_to_date(t, "yyyy-M-d")
    return F.when(t.rlike(DATE_PATTERN) & (F.year(d) >= 1), d)
