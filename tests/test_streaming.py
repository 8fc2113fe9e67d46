"""Streaming jobs over small files landed by the test: drifted layouts are aligned,
each file is ingested once, staging equals batch cleaning, running aggregates are
exact, and restarts add nothing."""

import datetime as dt

import pytest

from tests.helpers import raw_trips, trip
from tripmart.streaming import distinct

FIRST = [
    trip("2024-01-15 08:10:00", "2024-01-15 08:20:00", 10.0),
    trip("2024-01-15 08:40:00", "2024-01-15 08:50:00", 12.5, PULocationID=7),
    trip("2024-01-16 23:59:59", "2024-01-17 00:10:00", 20.0),
    trip("2024-01-20 10:00:00", "2024-01-20 10:05:00", 0.0),
    trip("2024-01-15 08:10:00", "2024-01-15 08:20:00", 10.0),
]
# A later delivery of the same month, written with lower-case names, timestamps
# first and whole-number columns as doubles.
LATE = [
    trip("2024-01-02 06:00:00", "2024-01-02 06:30:00", 30.0, passenger_count=2, RatecodeID=99),
    trip("2024-01-15 08:15:00", "2024-01-15 08:25:00", 5.25),
    trip("2024-02-03 09:00:00", "2024-02-03 09:05:00", 8.0),
]


def _land(spark, rows, path, drifted=False):
    df = raw_trips(spark, rows)
    if drifted:
        df = df.toDF(*[c.lower() for c in df.columns])
        df = df.select("tpep_pickup_datetime", "tpep_dropoff_datetime",
                       *[c for c in df.columns if not c.startswith("tpep")])
        df = df.withColumns({"passenger_count": df["passenger_count"].cast("double"),
                             "ratecodeid": df["ratecodeid"].cast("double")})
    df.coalesce(1).write.parquet(path)


def test_trips_that_arrive_once_are_not_shuffled(spark, tmp_path):
    """Only rows sent twice are grouped as a whole; the others are told apart by their digests."""
    landed = raw_trips(spark, [*FIRST, *LATE])
    landed = landed.toDF(*[c.lower() for c in landed.columns])
    first = distinct.new_trips(landed, spark.createDataFrame([], distinct.STORE_SCHEMA))
    assert first.count() == len(FIRST) + len(LATE) - 1
    once = first._jdf.queryExecution().optimizedPlan().children().head().toString()
    assert "LeftAnti" in once and "Aggregate" not in once
    assert distinct.new_trips(landed, first).count() == 0
