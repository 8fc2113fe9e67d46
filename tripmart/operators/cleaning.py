"""Row rules of trip and zone cleaning, as composable DataFrame -> DataFrame steps."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.period import Period


def positive(df: DataFrame, column: str) -> Column:
    """``column > 0``, where NaN fails for floating columns (Spark orders NaN above
    every number, so a plain ``> 0`` would keep it). NULL yields NULL, which a
    filter drops; see :func:`passes` where a definite boolean is needed."""
    c = F.col(column)
    cond = c > 0
    if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        cond = cond & ~F.isnan(c)
    return cond


def passes(cond: Column) -> Column:
    """A rule outcome with NULL read as failure (for reporting, not filtering:
    wrapping a filter this way would hide it from Parquet pushdown)."""
    return F.coalesce(cond, F.lit(False))


def filter_positive(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows whose listed columns are all strictly positive (NULL and NaN fail)."""
    for column in columns:
        df = df.where(positive(df, column))
    return df


def within_period(pickup: Column, dropoff: Column, period: Period) -> Column:
    """The asymmetric month window: trips may start on the last day of the
    previous month, must end after the month starts and no later than the first
    instant of the next month. NULL times yield NULL, which a filter drops."""
    lower, upper = ntz_literal(period.lower_bound), ntz_literal(period.upper_bound)
    start = ntz_literal(period.start_instant)
    return (pickup >= lower) & (pickup < upper) & (dropoff > start) & (dropoff <= upper)


def filter_period(df: DataFrame, period: Period, pickup: str = "pickup_datetime",
                  dropoff: str = "dropoff_datetime") -> DataFrame:
    """Keep trips inside the reporting period; the bounds are literals, so the
    predicate reaches the Parquet scan."""
    return df.where(within_period(F.col(pickup), F.col(dropoff), period))


def fill_and_recode(df: DataFrame, fills: dict[str, object],
                    recodes: dict[str, dict[object, object]]) -> DataFrame:
    """Replace NULLs per column, then map sentinel codes to their stand-ins, in one projection."""
    exprs = {}
    for column in set(fills) | set(recodes):
        c = F.col(column)
        if column in fills:
            c = F.coalesce(c, F.lit(fills[column]))
        for old, new in recodes.get(column, {}).items():
            c = F.when(c == F.lit(old), F.lit(new)).otherwise(c)
        exprs[column] = c.cast(df.schema[column].dataType)
    return df.withColumns(exprs)


def null_tokens(df: DataFrame, columns: list[str], tokens: list[str]) -> DataFrame:
    """Turn exact not-available tokens (for example ``N/A``) into NULL."""
    return df.withColumns({c: F.when(~F.col(c).isin(tokens), F.col(c)) for c in columns})


def fill_when_row_matches(df: DataFrame, columns: list[str],
                          rules: list[tuple[str, str]]) -> DataFrame:
    """Fill every NULL among ``columns`` of a row with a value the row itself holds.

    ``rules`` are ``(column, value)`` pairs tried in order: the first whose column
    equals its value (exactly) decides the fill for that row; if none matches,
    NULLs stay.
    """
    fill = None
    for column, value in rules:
        cond = F.col(column) == F.lit(value)
        fill = F.when(cond, F.lit(value)) if fill is None else fill.when(cond, F.lit(value))
    if fill is None:
        return df
    return df.withColumns({c: F.coalesce(F.col(c), fill) for c in columns})


def load_time(zone: str = "America/Sao_Paulo", at: dt.datetime | None = None) -> dt.datetime:
    """The run's load stamp: wall-clock time in ``zone``, to the second, without zone."""
    now = at or dt.datetime.now(ZoneInfo(zone))
    if now.tzinfo is not None:
        now = now.astimezone(ZoneInfo(zone)).replace(tzinfo=None)
    return now.replace(microsecond=0)


def stamp_load_time(df: DataFrame, stamp: dt.datetime | Column,
                    column: str = "load_datetime") -> DataFrame:
    """Add one load timestamp, equal on every row (or a column, such as the
    micro-batch time of a stream)."""
    return df.withColumn(column, stamp if isinstance(stamp, Column) else ntz_literal(stamp))


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock literal. Built from text so that no time zone (of the Python
    process or of the session) shifts it; Catalyst folds it to a constant."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
