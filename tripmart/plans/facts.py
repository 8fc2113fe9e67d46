"""The trip fact: one row per cleaned trip with surrogate keys into the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.calendar import seconds_between
from tripmart.operators.clustering import with_curve_position
from tripmart.operators.columns import conform_schema
from tripmart.operators.keys import ids_by_file_position
from tripmart.operators.lookups import bounded_broadcast, known_keys, lookup_key
from tripmart.operators.seconds import epoch_second
from tripmart.plans.dimensions import time_dim_epoch_seconds
from tripmart.plans.star import Star
from tripmart.schemas import TRIPS_FACT_SCHEMA
from tripmart.sources.commits import latest_version, write_next_version
from tripmart.sources.tables import write_table

# Trips in a file of the fact ordered by zone and time; a filter skips whole files.
CLUSTERED_FILE_ROWS = 1_000_000


def time_lookup(time_dim: DataFrame) -> DataFrame:
    """(second, time_id) pairs of the time dimension, for joining trips by the second.

    The second is a whole number, the key that a broadcast join finds fastest."""
    return time_dim.select(time_dim_epoch_seconds().alias("_at"), "time_id")


def attach_time_ids(trips: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Add pickup_time_id and dropoff_time_id by matching each trip time to the second.

    A month's time dimension is bounded by the seconds of the period (about
    2.9 million rows), so it is broadcast behind a size check (once, shared by
    both joins) and the trips are never shuffled; above the bound both joins
    fall back to shuffle joins.
    """
    lookup = bounded_broadcast(time_lookup(time_dim))
    pickup, dropoff = lookup.alias("pickup"), lookup.alias("dropoff")
    keyed = trips.withColumns({
        "_pickup_sec": epoch_second(F.col("pickup_datetime")),
        "_dropoff_sec": epoch_second(F.col("dropoff_datetime")),
    })
    joined = (keyed.join(pickup, F.col("_pickup_sec") == F.col("pickup._at"), "left")
              .join(dropoff, F.col("_dropoff_sec") == F.col("dropoff._at"), "left"))
    return joined.select(*[F.col(f"`{c}`") for c in trips.columns],
                         F.col("pickup.time_id").alias("pickup_time_id"),
                         F.col("dropoff.time_id").alias("dropoff_time_id"))


def fact_rows(trips: DataFrame, time_dim: DataFrame, location_dim: DataFrame) -> DataFrame:
    """Fact columns for cleaned trips that already carry ``trip_id``."""
    return fact_columns(attach_time_ids(trips, time_dim), location_dim)


def fact_columns(with_time: DataFrame, location_dim: DataFrame) -> DataFrame:
    """Fact columns for cleaned trips that carry ``trip_id`` and both time ids."""
    zones = known_keys(location_dim, "location_id")
    with_zones = lookup_key(with_time, "pu_location_id", zones, "pickup_location_id")
    with_zones = lookup_key(with_zones, "do_location_id", zones, "dropoff_location_id")
    with_duration = with_zones.withColumn(
        "calc_trip_duration_seconds",
        seconds_between(F.col("pickup_datetime"), F.col("dropoff_datetime")))
    return conform_schema(with_duration, TRIPS_FACT_SCHEMA)


def trips_fact(staged: DataFrame, time_dim: DataFrame, location_dim: DataFrame,
               first_trip_id: int = 0) -> DataFrame:
    """Build the fact from the staged trips table.

    ``staged`` must be a scan of the written staging table: ``trip_id`` is the
    row's position in it (file order, then row order), computed from per-file
    row counts so that no trip is shuffled to number it.
    """
    numbered = ids_by_file_position(staged, "trip_id", start=first_trip_id)
    return fact_rows(numbered, time_dim, location_dim)


def store_by_pickup_date(star: Star, table: str) -> DataFrame:
    """Store the fact at ``table`` split by pickup date and return it read back, with ``pickup_date``.

    A filter on ``pickup_date`` reads only the files of those dates. Rows are dealt out by
    pickup time, so a busy date is written by several tasks and a task holds few dates.
    Storing again adds a new version, which readers see in place of the one before.
    """
    dates = star.lookup("time_dim", F.col("time_id").alias("pickup_time_id"), F.col("date").alias("pickup_date"))
    dated = star.trips_fact.join(dates, "pickup_time_id", "left").select(*star.trips_fact.columns, "pickup_date")
    dealt = dated.repartitionByRange("pickup_date", "pickup_time_id", "trip_id")
    write_next_version(dealt, table, ["pickup_date"])
    return latest_version(star.trips_fact.sparkSession, table, dated.schema)


def store_by_zone_and_time(star: Star, path: str, rows_per_file: int = CLUSTERED_FILE_ROWS) -> DataFrame:
    """Store the fact as a new table at ``path``, ordered by pickup zone and time alike, and return it read back.

    Each file covers a few zones over a part of the time, so a filter on ``pickup_location_id``,
    on ``pickup_time_id`` or on both skips most files by their smallest and largest values.
    """
    fact = star.trips_fact
    placed = with_curve_position(fact, ["pickup_location_id", "pickup_time_id"], "_place")
    files = max(1, -(-fact.count() // rows_per_file))
    dealt = placed.repartitionByRange(files, "_place", "trip_id").sortWithinPartitions("_place", "trip_id")
    return write_table(dealt.drop("_place"), path)
