"""Total delay of a flight line under the three delay policies.

The total is the sum of the five delay-cause fields.  Batch rankings, running
rankings and the itinerary search have always treated blank and unparsable
causes differently, so all three policies are kept:

=====================  ==========  ===========================  ==========
five cause fields      strict      lenient                      zero-fill
=====================  ==========  ===========================  ==========
all numerals           sum         sum                          sum
all blank              null        null                         0
some blank, rest ok    null        sum of the numerals          sum
some unparsable        null        sum of the numerals (or 0)   null
=====================  ==========  ===========================  ==========

``0.00`` is a number, not a blank; a blank is the empty string.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.numerals import numeral_value

CAUSE_COLUMNS = (
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)


VALUE_SUFFIX = "_value"


def _sum(cols):
    return reduce(lambda a, b: a + b, cols)


def _value(c: str, parsed: bool) -> Column:
    """The numeric value of cause ``c``: read from ``<c>_value`` when the
    causes were parsed already, else parsed here."""
    return F.col(c + VALUE_SUFFIX) if parsed else numeral_value(c)


def cause_values(causes=CAUSE_COLUMNS) -> list[Column]:
    """``<cause>_value`` columns: each cause parsed once."""
    return [numeral_value(c).alias(c + VALUE_SUFFIX) for c in causes]


def strict_total(causes=CAUSE_COLUMNS, parsed: bool = False) -> Column:
    """Sum of the five causes when all five are numerals, else null."""
    return _sum([_value(c, parsed) for c in causes])


def lenient_total(causes=CAUSE_COLUMNS, parsed: bool = False) -> Column:
    """Null when all causes are blank, else the sum of those that parse."""
    all_blank = reduce(lambda a, b: a & b, [F.col(c) == "" for c in causes])
    total = _sum([F.coalesce(_value(c, parsed), F.lit(0.0)) for c in causes])
    return F.when(~all_blank, total)


def zero_fill_total(causes=CAUSE_COLUMNS, parsed: bool = False) -> Column:
    """Blanks count as zero; any non-blank cause that fails to parse gives null."""
    return _sum([F.when(F.col(c) == "", F.lit(0.0)).otherwise(_value(c, parsed)) for c in causes])
