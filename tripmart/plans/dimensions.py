"""The five dimensions of the trip star."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.calendar import calendar_columns, timestamp_from_parts
from tripmart.operators.columns import conform_schema
from tripmart.operators.keys import ids_by_bucket_order
from tripmart.operators.seconds import epoch_second, time_of_epoch_second
from tripmart.schemas import (
    LOCATION_DIM_SCHEMA, PAYMENT_TYPE_DIM_SCHEMA, PAYMENT_TYPE_ROWS, RATE_CODE_DIM_SCHEMA,
    RATE_CODE_ROWS, TIME_DIM_SCHEMA, VENDOR_DIM_SCHEMA, VENDOR_ROWS)


def trip_seconds(staged: DataFrame) -> DataFrame:
    """Distinct wall-clock seconds at which a trip was picked up or dropped off.

    Both time columns are stacked in one scan and truncated to the second (the
    fact is joined by the second, so sub-second values must not split a row).
    ``distinct`` aggregates map-side first, so the shuffle carries at most the
    distinct seconds of each task.
    """
    stacked = staged.select(F.explode(F.array(
        epoch_second(F.col("pickup_datetime")), epoch_second(F.col("dropoff_datetime")))).alias("at"))
    return stacked.where(F.col("at").isNotNull()).distinct().select(time_of_epoch_second(F.col("at")).alias("ts"))


def _hour_bucket(df: DataFrame) -> DataFrame:
    return df.withColumns({"_d": F.to_date("ts"), "_h": F.hour("ts")})


def _with_calendar(df: DataFrame) -> DataFrame:
    return conform_schema(df.select("time_id", *calendar_columns(F.col("ts"))), TIME_DIM_SCHEMA)


def number_seconds(seconds: DataFrame, start: int = 0) -> DataFrame:
    """Time-dimension rows for distinct seconds (ts), with ids from ``start`` in chronological order."""
    # Counted per hour and numbered inside each hour: materialise the distinct
    # seconds once (in the shared checkpoint folder) instead of twice.
    counted = _hour_bucket(seconds).checkpoint()
    return _with_calendar(ids_by_bucket_order(counted, "time_id", ["_d", "_h"], ["ts"], start=start))


def time_dim(staged: DataFrame) -> DataFrame:
    """One row per distinct second of the cleaned trips, with calendar attributes.

    ``time_id`` numbers the seconds 0..n-1 chronologically: counts per clock hour
    give each hour's first id and a row number inside the hour (at most 3,600
    rows) gives the rest, so no step sorts the whole dimension in one task.
    """
    return number_seconds(trip_seconds(staged))


def time_dim_seconds(dim: DataFrame) -> Column:
    """The wall-clock second a time-dimension row stands for."""
    return timestamp_from_parts(F.col("date"), F.col("hour"), F.col("minute"), F.col("second"))


def time_dim_epoch_seconds() -> Column:
    """The same second counted from 1970, without building a time from its parts."""
    return F.unix_date("date").cast("long") * 86_400 + F.col("hour") * 3_600 + F.col("minute") * 60 + F.col("second")


def time_dim_upsert(existing: DataFrame, staged: DataFrame) -> DataFrame:
    """Merge the seconds of newly cleaned trips into an existing time dimension.

    Existing rows keep their ids; seconds not yet present get ids after the
    current maximum, in chronological order. Merging the same trips again adds
    nothing.
    """
    known = existing.select(time_dim_seconds(existing).alias("ts"))
    new = trip_seconds(staged).join(known, "ts", "left_anti")
    start = existing.agg(F.coalesce(F.max("time_id") + 1, F.lit(0)).cast("long")).first()[0]
    return conform_schema(existing, TIME_DIM_SCHEMA).unionByName(number_seconds(new, start))


def location_dim(staged_zones: DataFrame) -> DataFrame:
    """Distinct whole zone rows (NULLs equal), id as int, text unchanged."""
    return conform_schema(staged_zones.distinct(), LOCATION_DIM_SCHEMA)


def vendor_dim(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(VENDOR_ROWS, VENDOR_DIM_SCHEMA)


def rate_code_dim(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(RATE_CODE_ROWS, RATE_CODE_DIM_SCHEMA)


def payment_type_dim(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PAYMENT_TYPE_ROWS, PAYMENT_TYPE_DIM_SCHEMA)
