"""Each pickup zone's typical week over many months, from sums stored per month.

A month's trips are read once, when it is loaded; loading it again replaces its sums and
reads no other month. The week itself adds up the stored sums: at most zones x 168 rows a month.
"""

from __future__ import annotations

import calendar
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.calendar import seconds_between, weekday_name
from tripmart.functions.money import cents, hundredths_to_decimal, rounded_ratio
from tripmart.operators.lookups import known_keys, lookup_key
from tripmart.operators.period import Period
from tripmart.sources.commits import commits, new_folder, newest_by_parent, read_folders, record_commit

SUMS = "pickup_location_id int, day_of_week string, hour int, trips long, revenue long, timed_trips long, seconds long"


def week_sums(trips: DataFrame, location_dim: DataFrame) -> DataFrame:
    """Exact sums of cleaned trips per pickup zone, weekday and hour; unknown zones are one NULL group."""
    zoned = lookup_key(trips, "pu_location_id", known_keys(location_dim, "location_id"), "pickup_location_id")
    pickup, seconds = F.col("pickup_datetime"), seconds_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    return zoned.groupBy(F.col("pickup_location_id").cast("int"), weekday_name(pickup).alias("day_of_week"), F.hour(pickup).alias("hour")).agg(
        F.count("*").alias("trips"), F.sum(cents(F.col("total_amount"))).alias("revenue"),
        F.count(seconds).alias("timed_trips"), F.sum(seconds).alias("seconds"))


def load_month(spark: SparkSession, table: str, period: Period, trips: DataFrame, location_dim: DataFrame) -> None:
    """Store the sums of one month's cleaned trips, in place of those of an earlier load."""
    folder = new_folder(f"{table}/{period.start.isoformat()}")
    week_sums(trips, location_dim).write.parquet(folder)
    record_commit(spark, table, len(commits(spark, table)), folder, read_folders(spark, [folder], SUMS).count())


def typical_week(spark: SparkSession, table: str) -> DataFrame:
    """Trips, revenue and mean duration per pickup zone, weekday and hour over all loaded months.

    ``avg_trips`` is per date: the trips over the number of such weekdays in the months' calendars.
    """
    newest = newest_by_parent(commits(spark, table))
    dates = Counter(calendar.day_name[day.weekday()] for month in newest
                    for day in calendar.Calendar().itermonthdates(*map(int, month.split("-")[:2])) if day.isoformat()[:7] == month[:7])
    summed = read_folders(spark, list(newest.values()), SUMS).groupBy("pickup_location_id", "day_of_week", "hour").agg(
        *[F.sum(c).alias(c) for c in ("trips", "revenue", "timed_trips", "seconds")])
    n_dates = F.coalesce(*[F.when(F.col("day_of_week") == day, n) for day, n in dates.items()], F.lit(None).cast("int"))
    return summed.select(
        "pickup_location_id", "day_of_week", "hour", F.col("trips").alias("total_trips"),
        hundredths_to_decimal(F.col("revenue")).alias("total_revenue"),
        rounded_ratio(F.col("trips") * 100, n_dates).alias("avg_trips"),
        rounded_ratio(F.col("seconds") * 100, F.col("timed_trips")).alias("avg_trip_seconds"),
    ).orderBy("pickup_location_id", "day_of_week", "hour")
