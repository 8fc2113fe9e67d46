"""Forecast trips per pickup zone and hour for a month's last week from the days before it.

A zone's mean trips per hour is adjusted for the hour of day, then for the hour of the
week, both over all zones, then for the zone's own hours of day. Each adjustment is held
back by a few imagined average trips, so a thin count changes little and a busy zone
gets its own rhythm.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.cleaning import ntz_literal
from tripmart.operators.period import Period

FORECAST_DAYS = 7
# Average trips added to every count and to what was expected of it.
PRIOR_TRIPS = 20


def zone_demand_forecast(staged: DataFrame, zones: DataFrame, period: Period) -> DataFrame:
    """pickup_location_id, hour_start, actual_trips, forecast_trips and zone_mean_trips.

    One row for every id in ``zones`` (column location_id, NULL left out) and every hour of
    the month's last seven days. Trips of those days count in ``actual_trips`` alone.
    ``zone_mean_trips`` is the plain forecast to compare with: the zone's mean so far.
    """
    first = period.upper_bound - dt.timedelta(days=FORECAST_DAYS)
    learning_days = (first - period.start_instant).days
    pickup = F.col("pickup_datetime")
    # Seven days hold every hour of the week once, so an hour's number stands for its like in all weeks.
    slot = F.pmod(F.datediff(F.to_date(pickup), F.lit(first.date())), F.lit(FORECAST_DAYS)) * 24 + F.hour(pickup)
    counted = staged.where(pickup >= ntz_literal(period.start_instant)).groupBy(
        F.col("pu_location_id").alias("pickup_location_id"), slot.alias("slot")).agg(
        F.count_if(pickup < ntz_literal(first)).alias("learned"), F.count_if(pickup >= ntz_literal(first)).alias("actual_trips"))

    every = F.explode(F.sequence(F.lit(0), F.lit(FORECAST_DAYS * 24 - 1))).alias("slot")
    ids = zones.select(F.col("location_id").cast("int").alias("pickup_location_id")).dropna().distinct()
    day = F.floor(F.col("slot") / 24).cast("int")
    hours = ids.select("pickup_location_id", every).join(counted, ["pickup_location_id", "slot"], "left").fillna(
        0, ["learned", "actual_trips"]).withColumns({
            "hour": F.col("slot") % 24, "day": F.date_add(F.lit(first.date()), day),
            "times": F.floor((day + learning_days) / FORECAST_DAYS)})  # how often the hour was seen

    def over(column: str, *keys: str):
        return F.sum(column).over(Window.partitionBy(*keys))

    hours = hours.withColumn("zone_mean_trips", over("learned", "pickup_location_id") / (24 * learning_days))
    hours = hours.withColumn("expected", F.col("zone_mean_trips") * F.col("times"))
    for keys in (["hour"], ["slot"], ["pickup_location_id", "hour"]):
        busier = (over("learned", *keys) + PRIOR_TRIPS) / (over("expected", *keys) + PRIOR_TRIPS)
        hours = hours.withColumn("expected", F.col("expected") * busier)
    start = F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"), F.col("hour"), F.lit(0), F.lit(0))
    return hours.select("pickup_location_id", start.alias("hour_start"), "actual_trips",
                        F.round(F.col("expected") / F.col("times"), 6).alias("forecast_trips"), "zone_mean_trips")


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """One row: the forecast's sum of squared errors beside that of the zone means."""
    squared = lambda guess: F.round(F.sum((F.col(guess) - F.col("actual_trips")) ** 2), 3)
    return forecast.agg(F.count("*").alias("hours"), F.sum("actual_trips").alias("actual_trips"),
                        squared("forecast_trips").alias("forecast_error"), squared("zone_mean_trips").alias("zone_mean_error"))
