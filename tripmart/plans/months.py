"""One warehouse over many monthly trip files, extended or corrected a month at a time.

Every load writes a folder of its own with the month's fact, the seconds the time
dimension lacked (as rows and as blocks for looking ids up) and the zone list; its commit
record makes it visible. The newest load
of a month counts, so loading a month again replaces it and touches no other month.
Seconds and ids are never taken back: trips keep their ids, and no second occurs twice.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.money import cents, hundredths_to_decimal, rounded_ratio
from tripmart.operators.keys import ids_by_file_position
from tripmart.operators.seconds import BLOCKS, attach_second_ids, attach_seconds, blocks_of
from tripmart.plans.dimensions import location_dim, number_seconds, time_dim_epoch_seconds, trip_seconds
from tripmart.plans.facts import fact_columns
from tripmart.plans.staging import stage_trips, stage_zones
from tripmart.schemas import LOCATION_DIM_SCHEMA, TIME_DIM_SCHEMA, TRIPS_FACT_SCHEMA
from tripmart.sources.commits import commits, new_folder, newest_by_parent, read_folders, record_commit
from tripmart.sources.tables import write_table

MONTHLY_FACT_SCHEMA = T.StructType([T.StructField("reporting_month", T.DateType()), *TRIPS_FACT_SCHEMA.fields])


@dataclasses.dataclass(frozen=True)
class MonthlyWarehouse:
    months: list[dt.date]
    time_dim: DataFrame
    location_dim: DataFrame
    trips_fact: DataFrame
    time_blocks: DataFrame


def read_months(spark: SparkSession, root: str) -> MonthlyWarehouse:
    """The warehouse under ``root`` as its committed loads leave it."""
    loads = commits(spark, root)
    folders, newest = [c.folder for c in loads], newest_by_parent(loads)
    return MonthlyWarehouse(
        months=sorted(dt.date.fromisoformat(month) for month in newest),
        time_dim=read_folders(spark, [f"{f}/time_dim" for f in folders], TIME_DIM_SCHEMA),
        location_dim=read_folders(spark, [f"{f}/location_dim" for f in folders[-1:]], LOCATION_DIM_SCHEMA),
        trips_fact=read_folders(spark, [f"{f}/trips_fact" for f in newest.values()], MONTHLY_FACT_SCHEMA),
        time_blocks=read_folders(spark, [f"{f}/time_blocks" for f in folders], BLOCKS))


def load_month(spark: SparkSession, root: str, raw_trips: DataFrame, raw_zones: DataFrame,
               stamp: dt.datetime | None = None) -> None:
    """Clean one trip file for its own month and add that month to the warehouse, or replace it.

    ``raw_trips`` must be aligned to the raw trip layout. A file without any timestamp
    has no month and adds nothing. Loads of one warehouse must not overlap in time.
    """
    work = new_folder(f"{root}/staging")
    period, staged = stage_trips(raw_trips, f"{work}/trips", stamp=stamp)
    if period is None:
        return
    loads = commits(spark, root)
    folder = new_folder(f"{root}/{period.start.isoformat()}")
    zones = write_table(location_dim(stage_zones(raw_zones)), f"{folder}/location_dim")
    known = read_months(spark, root).time_blocks
    first_id = known.agg(F.coalesce(F.sum(F.bit_count("bits")), F.lit(0))).first()[0]
    new = attach_second_ids(trip_seconds(staged), known, {"time_id": "ts"}).where("time_id IS NULL").select("ts")
    seconds = write_table(number_seconds(new, first_id), f"{folder}/time_dim")
    blocks = write_table(blocks_of(seconds.select(time_dim_epoch_seconds().alias("at"), "time_id")), f"{folder}/time_blocks")
    numbered = ids_by_file_position(staged, "trip_id", start=sum(c.rows for c in loads))
    timed = attach_second_ids(numbered, known.unionByName(blocks),
                              {"pickup_time_id": "pickup_datetime", "dropoff_time_id": "dropoff_datetime"})
    fact = fact_columns(timed, zones)
    fact = write_table(fact.select(F.lit(period.start).alias("reporting_month"), "*"), f"{folder}/trips_fact")
    record_commit(spark, root, len(loads), folder, fact.count())


def trips_of_all_months(warehouse: MonthlyWarehouse) -> DataFrame:
    """The fact of all months with its time ids resolved to pickup and dropoff times."""
    out = attach_seconds(warehouse.trips_fact, warehouse.time_blocks,
                         {"pickup_datetime": "pickup_time_id", "dropoff_datetime": "dropoff_time_id"})
    return out.select([f.name.replace("_time_id", "_datetime") for f in MONTHLY_FACT_SCHEMA.fields])


def monthly_trend_by_zone(warehouse: MonthlyWarehouse) -> DataFrame:
    """Trips and revenue per pickup zone and loaded month, with the change from the calendar month before.

    A zone has a row for every loaded month, also for those without a trip there.
    """
    counted = warehouse.trips_fact.groupBy("pickup_location_id", "reporting_month").agg(
        F.count("*").alias("trips"), F.sum(cents(F.col("total_amount"))).alias("revenue"))
    every = F.explode(F.lit(warehouse.months).cast("array<date>"))
    nothing = F.lit(0).cast("long")
    empty = counted.select("pickup_location_id").distinct().select(
        "pickup_location_id", every.alias("reporting_month"), nothing.alias("trips"), nothing.alias("revenue"))
    months = counted.unionByName(empty).groupBy("pickup_location_id", "reporting_month").agg(
        F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
    in_order = Window.partitionBy("pickup_location_id").orderBy("reporting_month")
    follows = F.lag("reporting_month").over(in_order) == F.add_months("reporting_month", -1)
    months = months.withColumns({f"{k}_before": F.when(follows, F.lag(k).over(in_order)) for k in ("trips", "revenue")})
    change = {k: F.col(k) - F.col(f"{k}_before") for k in ("trips", "revenue")}
    percent = {k: rounded_ratio(c.cast("decimal(38,0)") * 10_000, F.col(f"{k}_before")) for k, c in change.items()}
    return months.select(
        "pickup_location_id", "reporting_month", F.col("trips").alias("total_trips"),
        hundredths_to_decimal(F.col("revenue")).alias("total_revenue"),
        change["trips"].alias("trips_change"), hundredths_to_decimal(change["revenue"]).alias("revenue_change"),
        percent["trips"].alias("trips_change_pct"), percent["revenue"].alias("revenue_change_pct"),
    ).orderBy("pickup_location_id", "reporting_month")
