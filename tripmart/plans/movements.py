"""Where taxis are over time: flows between zones and taxis under way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.calendar import timestamp_from_parts
from tripmart.functions.money import rounded_ratio
from tripmart.plans.star import Star

DAY_SECONDS = 86_400


def zone_taxi_balance(star: Star) -> DataFrame:
    """Per zone and clock hour: trips leaving, trips arriving, their difference and its running sum.

    Trips with an unknown zone form one group with a NULL ``location_id``. Trips are
    counted per zone and hour first, so the running sum sees one row per hour and zone.
    """
    hours = star.lookup("time_dim", "time_id",
                        timestamp_from_parts(F.col("date"), F.col("hour"), F.lit(0), F.lit(0)).alias("hour_start"))

    def end(zone: str, time: str, departed: int) -> Column:
        return F.struct(F.col(zone).alias("location_id"), F.col(time).alias("time_id"), F.lit(departed).alias("departed"))

    ends = star.trips_fact.select(F.inline(F.array(
        end("pickup_location_id", "pickup_time_id", 1), end("dropoff_location_id", "dropoff_time_id", 0))))
    counted = ends.join(hours, "time_id", "left").groupBy("location_id", "hour_start").agg(
        F.sum("departed").alias("departures"), F.sum(1 - F.col("departed")).alias("arrivals"))
    so_far = Window.partitionBy("location_id").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    flows = counted.withColumn("net_flow", F.col("arrivals") - F.col("departures"))
    return flows.withColumn("running_balance", F.sum("net_flow").over(so_far)).orderBy("location_id", "hour_start")


def _second_of_day(ts: str) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def daily_busy_taxis(staged: DataFrame) -> DataFrame:
    """Per date: the most trips under way at one moment, when that first was, and the mean over the day.

    A trip counts from its pickup up to its dropoff, on every date it touches. Starts and
    ends are summed per second before they are put in order, so a date has at most
    86,401 rows to run through, however many trips it has.
    """
    first, last = F.to_date("pickup_datetime"), F.to_date("dropoff_datetime")
    days = staged.where("dropoff_datetime > pickup_datetime").select(
        "pickup_datetime", "dropoff_datetime", F.explode(F.sequence(first, last)).alias("trip_date"))
    busy = days.select(
        "trip_date",
        F.when(F.col("trip_date") == first, _second_of_day("pickup_datetime")).otherwise(0).alias("start"),
        F.when(F.col("trip_date") == last, _second_of_day("dropoff_datetime")).otherwise(DAY_SECONDS).alias("end"),
    ).where("start < end")
    changes = busy.select("trip_date", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))))
    per_second = changes.groupBy("trip_date", "at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("trip_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    per_day = per_second.withColumn("busy", F.sum("change").over(so_far)).groupBy("trip_date").agg(
        F.min(F.struct((-F.col("busy")).alias("minus"), "at")).alias("peak"),
        F.sum(-F.col("change") * F.col("at")).alias("busy_seconds"))
    at = F.col("peak.at")
    clock = [F.floor(at / 3600).cast("int"), F.floor(at % 3600 / 60).cast("int"), at % 60]
    return per_day.select(
        "trip_date", (-F.col("peak.minus")).alias("peak_busy_taxis"),
        timestamp_from_parts(F.col("trip_date"), *clock).alias("peak_time"),
        rounded_ratio(F.col("busy_seconds") * 100, F.lit(DAY_SECONDS)).alias("avg_busy_taxis")).orderBy("trip_date")
