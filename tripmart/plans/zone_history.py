"""Zone lists that change over time: every version with its validity, and trips under the version of their month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.money import cents, hundredths_to_decimal
from tripmart.schemas import LOCATION_DIM_SCHEMA
from tripmart.sources.commits import commits, new_folder, newest_by_parent, read_folders, record_commit

TEXTS = ["borough", "zone", "service_zone"]


def load_zone_list(spark: SparkSession, table: str, month: dt.date, zones: DataFrame) -> None:
    """Keep ``zones`` (the columns of the location dimension) as the list of ``month``.

    Of several rows with one id, the first by their texts counts (NULL last); rows without
    an id are left out. A month loaded again gets the new list. An unchanged list adds nothing.
    """
    first = Window.partitionBy("location_id").orderBy(*[F.col(c).asc_nulls_last() for c in TEXTS])
    listed = (zones.where("location_id IS NOT NULL").withColumn("_place", F.row_number().over(first))
              .where("_place = 1").select([f.name for f in LOCATION_DIM_SCHEMA.fields]))
    folder = new_folder(f"{table}/{month.isoformat()}")
    listed.write.parquet(folder)
    loads = commits(spark, table)
    new, known = (read_folders(spark, [f] if f else [], LOCATION_DIM_SCHEMA)
                  for f in (folder, newest_by_parent(loads).get(month.isoformat())))
    if not loads or new.exceptAll(known).count() + known.exceptAll(new).count():
        record_commit(spark, table, len(loads), folder, new.count())


def zones_by_month(spark: SparkSession, table: str) -> DataFrame:
    """Every zone of every month's list, with the period its texts stay the same.

    A list holds until the next loaded month; the newest has no end.
    """
    lists = newest_by_parent(commits(spark, table))
    months = sorted(lists)
    rows = spark.createDataFrame([], "month date, month_no int, next_month date").join(
        read_folders(spark, [], LOCATION_DIM_SCHEMA), F.lit(True))
    for k, month in enumerate(months):
        following = F.lit(months[k + 1] if k + 1 < len(months) else None).cast("date")
        rows = rows.unionByName(read_folders(spark, [lists[month]], LOCATION_DIM_SCHEMA).select(
            F.lit(month).cast("date").alias("month"), F.lit(k).alias("month_no"), following.alias("next_month"), "*"))
    by_month = Window.partitionBy("location_id").orderBy("month_no")
    same = F.lag("month_no").over(by_month) == F.col("month_no") - 1
    for c in TEXTS:
        same = same & F.lag(c).over(by_month).eqNullSafe(F.col(c))
    runs = rows.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(by_month))
    run = Window.partitionBy("location_id", "_run")
    return runs.withColumns({"valid_from": F.min("month").over(run),
                             "valid_to": F.max(F.struct("month_no", "next_month")).over(run)["next_month"]}).drop("_new", "_run", "next_month", "month_no")


def zone_trips(fact: DataFrame) -> DataFrame:
    """Trips and cents per pickup zone and month of a fact over many months."""
    return fact.groupBy(F.col("pickup_location_id").alias("location_id"), F.col("reporting_month").alias("month")).agg(
        F.count("*").alias("trips"), F.sum(cents(F.col("total_amount"))).alias("revenue"))


def zone_history(spark: SparkSession, table: str, fact: DataFrame) -> DataFrame:
    """One row per version of a zone, with the trips picked up there while it was valid."""
    joined = zones_by_month(spark, table).join(zone_trips(fact), ["location_id", "month"], "left")
    return joined.groupBy("location_id", "valid_from", "valid_to", *TEXTS).agg(
        F.coalesce(F.sum("trips"), F.lit(0)).alias("total_trips"),
        hundredths_to_decimal(F.coalesce(F.sum("revenue"), F.lit(0))).alias("total_revenue")).orderBy("location_id", "valid_from")


def trips_without_zone(spark: SparkSession, table: str, fact: DataFrame) -> DataFrame:
    """Trips per zone id and month that the month's list lacks, those without an id included."""
    return (zone_trips(fact).join(zones_by_month(spark, table), ["location_id", "month"], "left_anti")
            .withColumn("revenue", hundredths_to_decimal(F.col("revenue"))).orderBy("month", "location_id"))
