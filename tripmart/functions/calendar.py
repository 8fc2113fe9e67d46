"""Calendar and duration expressions over wall-clock (``timestamp_ntz``) times.

Trip times carry no zone, so nothing here converts through a session time zone:
``date_trunc`` would return a zoned timestamp, which is why truncation to the
second rebuilds the time from its calendar parts instead (parts of a
``timestamp_ntz`` never involve a zone, and neither does building one).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def truncate_to_second(ts: Column) -> Column:
    """Drop the sub-second part of a wall-clock timestamp, keeping its type."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                                F.second(ts))


def hour_start(ts: Column) -> Column:
    """The wall-clock hour a timestamp falls in, as a timestamp (minutes and seconds zero)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def part_of_day(hour: Column) -> Column:
    """Morning for hours 5-11, Afternoon 12-17, Evening 18-21, Night otherwise."""
    return (F.when(hour.between(5, 11), "Morning")
            .when(hour.between(12, 17), "Afternoon")
            .when(hour.between(18, 21), "Evening")
            .otherwise("Night"))


def weekday_name(ts: Column) -> Column:
    """Full English weekday name (Monday ... Sunday)."""
    return F.get(F.array(*[F.lit(day) for day in WEEKDAYS]), F.weekday(ts))


def calendar_columns(ts: Column) -> list[Column]:
    """The calendar attributes of the time dimension, computed from one timestamp."""
    hour = F.hour(ts)
    return [
        F.to_date(ts).alias("date"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        weekday_name(ts).alias("day_of_week"),
        hour.alias("hour"),
        F.minute(ts).alias("minute"),
        F.second(ts).alias("second"),
        part_of_day(hour).alias("part_of_day"),
    ]


def timestamp_from_parts(date: Column, hour: Column, minute: Column, second: Column) -> Column:
    """Rebuild the wall-clock second a time-dimension row stands for."""
    return F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date),
                                hour, minute, second)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end (the fraction dropped toward zero); zero or
    negative when end is not later.

    Subtracting wall-clock times gives the wall-clock difference whatever the session
    time zone: ``timestamp_diff`` would move a time inside a daylight-saving gap of the
    session zone by an hour first.
    """
    return (end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast("interval second").cast("long")


def whole_minutes(seconds: Column) -> Column:
    """Seconds divided by 60 with the fraction dropped toward zero (119 -> 1, -90 -> -1).

    Spark's remainder keeps the sign of the dividend, so subtracting it leaves an
    exact multiple of 60 and the division is exact.
    """
    s = seconds.cast("long")
    return ((s - s % 60) / 60).cast("long")


def wall_clock_instant(ts: Column) -> Column:
    """The instant whose UTC wall clock equals ``ts`` (a zoned timestamp).

    Event-time features of Structured Streaming (watermarks, windows) need
    zoned timestamps. Building the instant from the calendar parts with an
    explicit UTC zone keeps the session time zone, and its daylight-saving
    gaps, out of the conversion.
    """
    return F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                            F.extract(F.lit("SECOND"), ts), F.lit("UTC"))
