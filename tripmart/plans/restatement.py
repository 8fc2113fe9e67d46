"""What a later delivery changes in the published revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.money import cents, hundredths_to_decimal, rounded_ratio
from tripmart.operators.columns import align_to_layout
from tripmart.operators.duplicates import rows_found_in
from tripmart.operators.period import Period
from tripmart.plans.staging import stage_trips
from tripmart.schemas import RAW_TRIP_SCHEMA


def added_trips(delivered: DataFrame, later: DataFrame, period: Period | None) -> DataFrame:
    """The rows of ``later`` that repeat no row of ``delivered``, cleaned for the same month."""
    layout = lambda raw: align_to_layout(raw, RAW_TRIP_SCHEMA, lower_names=False)
    return stage_trips(rows_found_in(layout(later), layout(delivered), negate=True), period=period)[1]


def restated_daily_revenue(published: DataFrame, delivered: DataFrame, later: DataFrame, period: Period | None) -> DataFrame:
    """Per pickup date: trips and revenue as published, what the later file adds, and both together.

    ``published`` are the cleaned trips of the raw file ``delivered``. Rows of ``later``
    that repeat a delivered row are ignored; the others are cleaned for the same month.
    """
    added = added_trips(delivered, later, period)
    sides = [trips.select(F.to_date("pickup_datetime").alias("trip_date"), F.lit(late).alias("late"),
                          cents(F.col("total_amount")).alias("amount"))
             for trips, late in ((published, False), (added, True))]
    late, amount = F.col("late"), F.col("amount")
    none = F.lit(0).cast("long")
    days = sides[0].unionByName(sides[1]).groupBy("trip_date").agg(
        F.count_if(~late).alias("published_trips"), F.coalesce(F.sum(F.when(~late, amount)), none).alias("published"),
        F.count_if(late).alias("late_trips"), F.coalesce(F.sum(F.when(late, amount)), none).alias("added"))
    before, more = F.col("published").cast("decimal(38,0)"), F.col("added").cast("decimal(38,0)")
    sign = F.when(before < 0, -1).otherwise(1)
    return days.select(
        "trip_date", "published_trips", hundredths_to_decimal(before).alias("published_revenue"),
        "late_trips", hundredths_to_decimal(more).alias("late_revenue"),
        (F.col("published_trips") + F.col("late_trips")).alias("restated_trips"),
        hundredths_to_decimal(F.col("published") + F.col("added")).alias("restated_revenue"),
        rounded_ratio(more * 10_000 * sign, F.abs(before)).alias("revenue_change_pct")).orderBy("trip_date")
