"""Column expressions shared by batch and streaming jobs."""

from skyledger.functions.lines import (
    FLIGHT_LAYOUT,
    COUPON_LAYOUT,
    strip_carriage_return,
    split_positions,
    token,
)
from skyledger.functions.numerals import (
    is_numeral,
    numeral_value,
    is_whole_number,
    whole_number_value,
    valid_flight_date,
)
from skyledger.functions.delays import (
    CAUSE_COLUMNS,
    strict_total,
    lenient_total,
    zero_fill_total,
)

__all__ = [
    "FLIGHT_LAYOUT",
    "COUPON_LAYOUT",
    "strip_carriage_return",
    "split_positions",
    "token",
    "is_numeral",
    "numeral_value",
    "is_whole_number",
    "whole_number_value",
    "valid_flight_date",
    "CAUSE_COLUMNS",
    "strict_total",
    "lenient_total",
    "zero_fill_total",
]
