"""Column expressions shared by the operators: lenient parsers, rounding and formatting."""

from gaugework.functions.parsing import (
    TIME_PATTERN,
    VALUE_PATTERN,
    INSTANT_PATTERN,
    parse_instant,
    parse_time,
    parse_value,
    strip_space,
)
from gaugework.functions.numeric import exact_mean_parts, is_missing, is_zero, percentage, round2
from gaugework.functions.text import format_day, join_ids, remove_token, time_range_string

__all__ = [
    "TIME_PATTERN",
    "VALUE_PATTERN",
    "INSTANT_PATTERN",
    "exact_mean_parts",
    "format_day",
    "is_missing",
    "is_zero",
    "join_ids",
    "parse_instant",
    "parse_time",
    "parse_value",
    "percentage",
    "remove_token",
    "round2",
    "strip_space",
    "time_range_string",
]
