"""Detect the reporting month of a raw trip file from its most frequent timestamp."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclasses.dataclass(frozen=True)
class Period:
    """A reporting month and the asymmetric bounds used to keep its trips."""

    start: dt.date

    @property
    def start_instant(self) -> dt.datetime:
        return dt.datetime(self.start.year, self.start.month, 1)

    @property
    def lower_bound(self) -> dt.datetime:
        """Midnight one day before the month starts."""
        return self.start_instant - dt.timedelta(days=1)

    @property
    def upper_bound(self) -> dt.datetime:
        """Midnight on the first day of the next month."""
        y, m = (self.start.year + 1, 1) if self.start.month == 12 else (self.start.year, self.start.month + 1)
        return dt.datetime(y, m, 1)

    @classmethod
    def of(cls, day: dt.date | dt.datetime | str) -> "Period":
        if isinstance(day, str):
            day = dt.date.fromisoformat(day[:10])
        return cls(dt.date(day.year, day.month, 1))


def timestamp_votes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count how often each exact timestamp occurs across ``columns`` (NULLs do not vote).

    The timestamp columns are stacked in one scan and counted with a partial
    (map-side) aggregation, so a heavily repeated value never lands whole in
    one task.
    """
    stacked = df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("ts"))
    return stacked.where(F.col("ts").isNotNull()).groupBy("ts").agg(F.count("*").alias("votes"))


def detect_period_frame(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: the most voted timestamp (earliest on ties), its votes, the month
    it falls in and the month's keep bounds. Empty input gives no row."""
    top = (timestamp_votes(df, columns)
           .orderBy(F.col("votes").desc(), F.col("ts").asc())
           .limit(1))
    period_start = F.trunc(F.to_date("ts"), "MM")
    return top.select(
        F.col("ts").alias("mode_timestamp"),
        F.col("votes").cast("long").alias("votes"),
        period_start.alias("period_start"),
        F.date_sub(period_start, 1).cast("timestamp_ntz").alias("lower_bound"),
        F.add_months(period_start, 1).cast("timestamp_ntz").alias("upper_bound"),
    )


def detect_period(df: DataFrame, columns: list[str]) -> Period | None:
    """The reporting month as a driver-side value (one row is fetched), so that
    the period filter can use literals that Parquet pushdown understands."""
    row = detect_period_frame(df, columns).select("period_start").first()
    return None if row is None else Period.of(row["period_start"])
