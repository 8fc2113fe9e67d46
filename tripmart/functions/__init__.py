"""Column expressions: calendar parts, durations, exact money rounding and currency text."""

from tripmart.functions.calendar import (
    calendar_columns, hour_start, part_of_day, seconds_between, timestamp_from_parts,
    truncate_to_second, wall_clock_instant, weekday_name, whole_minutes)
from tripmart.functions.money import cents, currency_text, hundredths_to_decimal, rounded_ratio

__all__ = [
    "calendar_columns", "hour_start", "part_of_day", "seconds_between", "timestamp_from_parts",
    "truncate_to_second", "wall_clock_instant", "weekday_name", "whole_minutes",
    "cents", "currency_text", "hundredths_to_decimal", "rounded_ratio",
]
