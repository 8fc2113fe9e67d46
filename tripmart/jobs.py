"""Ready-made jobs over a folder of source tables.

Each function takes a session and a folder holding ``trip_records.parquet``,
``zone_lookup.parquet`` and (for the incremental jobs) ``late_trip_records.parquet``,
and returns the job's result as a DataFrame. Working tables go to a fresh folder
below ``spark.checkpoint.dir``. Within one application the star built from a
folder is reused, so running several questions over one month builds it once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.calendar import calendar_columns, seconds_between, whole_minutes
from tripmart.operators import cleaning
from tripmart.operators.keys import ids_by_file_position
from tripmart.operators.lookups import known_keys, lookup_key
from tripmart.plans import analytics, checks, demand_forecast, dimensions, months, movements, quality, typical_week
from tripmart.plans import staging as stg
from tripmart.plans.dimensions import trip_seconds
from tripmart.plans.facts import attach_time_ids, store_by_pickup_date, store_by_zone_and_time
from tripmart.plans.fare_model import save_fare_model, score_trips, train_fare_model
from tripmart.plans.incremental import append_trip_file
from tripmart.plans.restatement import added_trips
from tripmart.plans.restatement import restated_daily_revenue as restated_revenue
from tripmart.plans.warehouse import (
    WarehouseBuild, build_star, publish_to_catalog, warehouse_build, warehouse_sql)
from tripmart.session import new_run_dir
from tripmart.sources.jdbc import PROBE_QUERY, export_star
from tripmart.sources.raw import read_trip_file, read_zone_file
from tripmart.sources.tables import read_table, write_table

TRIPS, LATE_TRIPS, ZONES = "trip_records.parquet", "late_trip_records.parquet", "zone_lookup.parquet"
MONTH_FILES = [TRIPS, "april_trip_records.parquet", "may_trip_records.parquet"]

_builds: dict[tuple, WarehouseBuild] = {}


def trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_trip_file(spark, f"{source_dir}/{TRIPS}", align=True)


def late_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_trip_file(spark, f"{source_dir}/{LATE_TRIPS}", align=True)


def zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_zone_file(spark, f"{source_dir}/{ZONES}")


def _files(table: DataFrame) -> list[tuple]:
    """Name, size and time of each file of a table, from the folder listing."""
    listed = table.sparkSession.read.format("binaryFile").load(table.inputFiles())
    return sorted(tuple(r) for r in listed.select("path", "length", "modificationTime").collect())


def warehouse(spark: SparkSession, source_dir: str) -> WarehouseBuild:
    """The star built from ``source_dir``, built once per application and state of its files."""
    key = (spark.sparkContext.applicationId, *_files(trips(spark, source_dir)), *_files(zones(spark, source_dir)))
    if key not in _builds:
        _builds[key] = build_star(spark, trips(spark, source_dir), zones(spark, source_dir),
                                  new_run_dir(spark, "warehouse"))
    return _builds[key]


# Staging and the star tables.

def stage_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).staged_trips


def stage_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).staged_zones


def detect_reporting_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg.reporting_period_frame(trips(spark, source_dir))


def time_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).star.time_dim


def location_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).star.location_dim


def vendor_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).star.vendor_dim


def rate_code_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).star.rate_code_dim


def payment_type_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).star.payment_type_dim


def trips_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).star.trips_fact


def trip_cleaning_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected raw trips, written to a quarantine table beside the staging tables."""
    build = warehouse(spark, source_dir)
    rejects = stg.trip_rejects(trips(spark, source_dir), build.period)
    return write_table(rejects, f"{build.root}/staging/trip_rejects-{uuid.uuid4().hex[:8]}")


def cleaning_rule_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg.cleaning_rule_counts(trips(spark, source_dir))


def warehouse_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "build")
    return warehouse_build(spark, trips(spark, source_dir), zones(spark, source_dir), root,
                           database="tripmart_warehouse", catalog_location=f"{root}/catalog")


def catalog_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    build = warehouse(spark, source_dir)
    return publish_to_catalog(build.star, "tripmart_published", f"{build.root}/catalog")


# Questions over the star.

def _star(spark: SparkSession, source_dir: str):
    return warehouse(spark, source_dir).star


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.daily_revenue(_star(spark, source_dir))


def avg_trip_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.avg_trip_distance(_star(spark, source_dir))


def avg_passenger_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.avg_passenger_count(_star(spark, source_dir))


def daily_trip_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.daily_trip_duration(_star(spark, source_dir))


def payment_type_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.payment_type_share(_star(spark, source_dir))


def hourly_demand_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.hourly_demand_rank(_star(spark, source_dir))


def top_borough_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_borough_routes(_star(spark, source_dir))


def weekday_part_of_day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.weekday_part_of_day_revenue(_star(spark, source_dir))


def rate_code_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.rate_code_revenue(_star(spark, source_dir))


def monthly_kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_kpi_summary(_star(spark, source_dir))


def top_zone_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_zone_routes(_star(spark, source_dir))


def pickup_zone_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.pickup_zone_demand(_star(spark, source_dir))


def daily_hourly_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.daily_hourly_demand(_star(spark, source_dir))


def daily_payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.daily_payment_mix(_star(spark, source_dir))


def vendor_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.vendor_daily_revenue(_star(spark, source_dir))


def fact_anomaly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.fact_anomaly_report(_star(spark, source_dir))


def approx_daily_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_daily_amount_quantiles(_star(spark, source_dir))


def approx_daily_distinct_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_daily_distinct_routes(_star(spark, source_dir))


# Integrity checks.

def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_primary_keys(_star(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_foreign_keys(_star(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_not_null(_star(spark, source_dir))


def check_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_domains(_star(spark, source_dir))


def orphan_code_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.orphan_code_values(_star(spark, source_dir))


def location_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.location_key_conflicts(_star(spark, source_dir))


# Raw-delivery quality.

def duplicate_trip_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_trip_groups(trips(spark, source_dir))


def resent_trip_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.resent_trip_overlap(trips(spark, source_dir),
                                       read_trip_file(spark, f"{source_dir}/{LATE_TRIPS}"))


def raw_trip_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.raw_trip_schema_check(spark, {
        "trip_records": read_trip_file(spark, f"{source_dir}/{TRIPS}"),
        "late_trip_records": read_trip_file(spark, f"{source_dir}/{LATE_TRIPS}"),
    })


# Incremental loads of a later delivery.

_appends: dict[tuple[str, str], tuple[str, object]] = {}


def _appended(spark: SparkSession, source_dir: str):
    """A fresh warehouse built from the month's file, with the later file applied twice
    (the second application is a no-op)."""
    key = (spark.sparkContext.applicationId, source_dir)
    if key not in _appends:
        root = new_run_dir(spark, "incremental")
        build = build_star(spark, trips(spark, source_dir), zones(spark, source_dir), root)
        warehouse_dir = f"{root}/warehouse"
        result = None
        for _ in range(2):
            result = append_trip_file(spark, warehouse_dir, late_trips(spark, source_dir), LATE_TRIPS,
                                      build.period, f"{root}/staging/appends/late_trip_records")
        _appends[key] = (warehouse_dir, result)
    return _appends[key]


def incremental_fact_append(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, f"{_appended(spark, source_dir)[0]}/trips_fact")


def time_dim_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, f"{_appended(spark, source_dir)[0]}/time_dim")


# Publication to an external relational database.

def jdbc_star_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star into an in-process Derby database (no server is started) and
    report the rows each table received; point
    :func:`tripmart.sources.jdbc.export_star` at any JDBC URL instead.

    The in-process database lives in this JVM's memory, so it is dropped once
    the row counts are taken (they are held by the returned DataFrame).
    """
    database = f"jdbc:derby:memory:tripmart_{uuid.uuid4().hex[:8]}"
    try:
        report = export_star(_star(spark, source_dir), f"{database};create=true")
        return spark.createDataFrame(report.collect(), report.schema)
    finally:
        _drop_in_process_database(spark, database)


def _drop_in_process_database(spark: SparkSession, database: str) -> None:
    """Release an in-memory Derby database; Derby reports a successful drop as an error."""
    try:
        spark.read.format("jdbc").option("url", f"{database};drop=true").option("query", PROBE_QUERY).load()
    except Exception:
        pass


def zone_taxi_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return movements.zone_taxi_balance(_star(spark, source_dir))


def daily_busy_taxis(spark: SparkSession, source_dir: str) -> DataFrame:
    return movements.daily_busy_taxis(stage_trips(spark, source_dir))


def _forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    build = warehouse(spark, source_dir)
    if build.period is None:
        raise ValueError(f"{source_dir} holds no trip, so there is no month to forecast")
    return demand_forecast.zone_demand_forecast(build.staged_trips, build.staged_zones, build.period)


def zone_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per zone and hour of the month's last week, as they were and as the days before foretold."""
    return _forecast(spark, source_dir).drop("zone_mean_trips")


def zone_demand_forecast_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand_forecast.forecast_errors(_forecast(spark, source_dir))


def trips_fact_by_pickup_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact stored in one folder per pickup date, read back."""
    build = warehouse(spark, source_dir)
    return store_by_pickup_date(build.star, f"{build.root}/trips_by_pickup_date")


def trips_fact_by_zone_and_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact ordered by pickup zone and time alike, read back."""
    build = warehouse(spark, source_dir)
    return store_by_zone_and_time(build.star, new_run_dir(spark, "trips-by-zone-and-time"))


def restated_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the later delivery changes each day's published trips and revenue."""
    build = warehouse(spark, source_dir)
    return restated_revenue(build.staged_trips, trips(spark, source_dir), late_trips(spark, source_dir), build.period)


# Several months in one warehouse.

def loaded_months(spark: SparkSession, source_dir: str) -> months.MonthlyWarehouse:
    """The monthly trip files, each loaded into one new warehouse."""
    root = new_run_dir(spark, "months")
    for name in MONTH_FILES:
        raw = read_trip_file(spark, f"{source_dir}/{name}", align=True)
        months.load_month(spark, root, raw, zones(spark, source_dir))
    return months.read_months(spark, root)


def multi_month_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned trip of the three monthly files, from one warehouse."""
    return months.trips_of_all_months(loaded_months(spark, source_dir))


def monthly_trend_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    return months.monthly_trend_by_zone(loaded_months(spark, source_dir))


def typical_week_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each zone's typical week over three months, the first of them loaded again with its later delivery."""
    root = new_run_dir(spark, "typical-week")
    known = write_table(dimensions.location_dim(stg.stage_zones(zones(spark, source_dir))), f"{root}/location_dim")
    first = None
    for name in MONTH_FILES:
        raw = read_trip_file(spark, f"{source_dir}/{name}", align=True)
        period, staged = stg.stage_trips(raw, f"{root}/staging/{name}")
        if period is not None:
            typical_week.load_month(spark, f"{root}/sums", period, staged, known)
            first = first or (period, staged, raw)
    if first:
        period, staged, raw = first
        corrected = staged.unionByName(added_trips(raw, late_trips(spark, source_dir), period))
        typical_week.load_month(spark, f"{root}/sums", period, corrected, known)
    return typical_week.typical_week(spark, f"{root}/sums")


# SQL over the published star.

# A question asked in SQL text with chained common table expressions: revenue
# per weekday, and each weekday's share of the month.
EXAMPLE_WAREHOUSE_SQL = """
WITH daily AS (
    SELECT td.date AS trip_date, td.day_of_week, COUNT(tf.trip_id) AS trips,
           SUM(tf.total_amount) AS revenue
    FROM trips_fact tf
    LEFT JOIN time_dim td ON tf.pickup_time_id = td.time_id
    GROUP BY td.date, td.day_of_week
),
weekday AS (
    SELECT day_of_week, SUM(trips) AS trips, CAST(SUM(revenue) AS DECIMAL(18, 2)) AS revenue
    FROM daily
    GROUP BY day_of_week
)
SELECT day_of_week, trips, revenue,
       CAST(ROUND(100.0 * trips / SUM(trips) OVER (), 2) AS DECIMAL(18, 2)) AS share_of_trips
FROM weekday
ORDER BY revenue DESC
"""


def warehouse_sql_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_sql(_star(spark, source_dir), EXAMPLE_WAREHOUSE_SQL)


def fare_estimate_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the fare model on the month's trips, keep it beside the build and score every trip."""
    build = warehouse(spark, source_dir)
    fitted = train_fare_model(build.star)
    save_fare_model(fitted, f"{build.root}/models/fare-{uuid.uuid4().hex[:8]}")
    return score_trips(build.star, fitted)


# Building blocks, each run over the month's raw or staged trips, for inspection.

def scan_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw trip file as scanned."""
    return trips(spark, source_dir)


def normalize_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips with lower-cased, renamed columns."""
    return stg.normalize_trips(trips(spark, source_dir))


def coerce_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The later delivery aligned to the raw layout: names matched ignoring case, types cast."""
    return late_trips(spark, source_dir)


def filter_positive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips with a positive fare and passenger count (NULL and NaN fail)."""
    return cleaning.filter_positive(stg.normalize_trips(trips(spark, source_dir)), "fare_amount", "passenger_count")


def filter_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips inside the detected month's asymmetric window."""
    normalized = stg.normalize_trips(trips(spark, source_dir))
    return cleaning.filter_period(normalized, stg.reporting_period(normalized))


def fill_and_recode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips with NULL codes filled and sentinel codes recoded (no rows dropped)."""
    return cleaning.fill_and_recode(stg.normalize_trips(trips(spark, source_dir)),
                                    stg.TRIP_FILLS, stg.TRIP_RECODES)


def stack_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pickup and dropoff time of the raw file as one column, with its role."""
    raw = stg.normalize_trips(trips(spark, source_dir))
    return raw.select(F.posexplode(F.array("pickup_datetime", "dropoff_datetime")).alias("role", "ts"))


def distinct_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct seconds of the cleaned trips' pickups and dropoffs."""
    return trip_seconds(stage_trips(spark, source_dir))


def calendar_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar parts of every cleaned trip's pickup time."""
    staged = stage_trips(spark, source_dir)
    return staged.select("pickup_datetime", *calendar_columns(F.col("pickup_datetime")))


def trip_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned trip's duration in seconds and in whole minutes (toward zero)."""
    staged = stage_trips(spark, source_dir)
    secs = seconds_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    return staged.select("pickup_datetime", "dropoff_datetime", secs.alias("duration_seconds"),
                         whole_minutes(secs).alias("duration_minutes"))


def dense_row_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged trips numbered 0..n-1 in file and row order."""
    return ids_by_file_position(stage_trips(spark, source_dir), "trip_id")


def lookup_time_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged trips with the time ids of their pickup and dropoff seconds."""
    build = warehouse(spark, source_dir)
    return attach_time_ids(build.staged_trips, build.star.time_dim)


def lookup_location_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged trips with their zone ids where the location dimension lists them, else NULL."""
    build = warehouse(spark, source_dir)
    zones = known_keys(build.star.location_dim, "location_id")
    out = lookup_key(build.staged_trips, "pu_location_id", zones, "pickup_location_id")
    return lookup_key(out, "do_location_id", zones, "dropoff_location_id")


def sink_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows written per star table by the build."""
    build = warehouse(spark, source_dir)
    rows = [(name, build.star.row_counts[name]) for name in build.star.tables()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
