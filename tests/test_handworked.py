"""Twelve hand-worked trips whose every outcome was derived on paper.

The rows probe each cleaning rule at its boundary (trips ending exactly at the
month start or one second after the next month starts, a zero fare that still
votes for the month, NULL and zero passengers), the recodes, a negative
duration and distance, unknown zones and a repeated trip.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.helpers import HAND_ZONES, raw_trips, raw_zones, trip
from tripmart.plans import analytics, quality, staging
from tripmart.plans.warehouse import build_star

STAMP = dt.datetime(2024, 2, 3, 9, 0, 0)

ROWS = [
    trip("2024-01-15 08:00:00", "2024-01-15 08:10:00", 10.0),
    trip("2024-01-15 08:00:00", "2024-01-15 08:01:59", 10.0, VendorID=6, RatecodeID=99, payment_type=0),
    trip("2023-12-31 23:50:00", "2024-01-01 00:05:00", 9.0, RatecodeID=None, store_and_fwd_flag=None),
    trip("2023-12-31 23:40:00", "2024-01-01 00:00:00", 10.0),
    trip("2024-01-31 23:45:00", "2024-02-01 00:00:00", 100.0, passenger_count=3),
    trip("2024-01-31 23:55:00", "2024-02-01 00:00:01", 10.0),
    trip("2023-12-30 23:59:59", "2024-01-01 00:10:00", 10.0),
    trip("2024-01-15 08:00:00", "2024-01-15 08:20:00", 0.0),
    trip("2024-01-16 12:00:00", "2024-01-16 12:05:00", 10.0, passenger_count=None),
    trip("2024-01-16 13:00:00", "2024-01-16 13:05:00", 10.0, passenger_count=0),
    trip("2024-01-16 18:00:00", "2024-01-16 17:58:30", 8.0, trip_distance=-1.0,
         PULocationID=264, DOLocationID=265),
    trip("2024-01-15 08:00:00", "2024-01-15 08:10:00", 10.0),
]


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("handworked"))
    return build_star(spark, raw_trips(spark, ROWS).coalesce(1), raw_zones(spark, HAND_ZONES),
                      root, stamp=STAMP)


def d(text):
    return dt.date.fromisoformat(text)


def test_period_and_staging(build):
    assert build.period.start == dt.date(2024, 1, 1)
    staged = {(r.pickup_datetime, r.dropoff_datetime): r for r in build.staged_trips.collect()}
    assert build.staged_trips.count() == 6 and len(staged) == 5
    recoded = staged[(dt.datetime(2024, 1, 15, 8, 0), dt.datetime(2024, 1, 15, 8, 1, 59))]
    assert (recoded.vendor_id, recoded.rate_code_id, recoded.payment_type_id) == (2, 1, 5)
    filled = staged[(dt.datetime(2023, 12, 31, 23, 50), dt.datetime(2024, 1, 1, 0, 5))]
    assert (filled.rate_code_id, filled.store_and_fwd_flag) == (1, "N")
    assert {r.load_datetime for r in staged.values()} == {STAMP}


def test_time_dim_and_fact_keys(build):
    star = build.star
    assert star.time_dim.count() == 9
    fact = sorted(star.trips_fact.collect(), key=lambda r: r.trip_id)
    assert [r.trip_id for r in fact] == [0, 1, 2, 3, 4, 5]
    assert [r.calc_trip_duration_seconds for r in fact] == [600, 119, 900, 900, -90, 600]
    times = {r.time_id: r for r in star.time_dim.collect()}
    first = fact[0]
    assert (times[first.pickup_time_id].hour, times[first.pickup_time_id].minute) == (8, 0)
    assert first.pickup_time_id == fact[1].pickup_time_id == fact[5].pickup_time_id
    assert (fact[4].pickup_location_id, fact[4].dropoff_location_id) == (264, 265)


def test_daily_revenue(build):
    rows = [tuple(r) for r in analytics.daily_revenue(build.star).collect()]
    assert rows == [
        (d("2023-12-31"), D("9.00"), 1, D("9.00"), D("9.00"), 3, 4),
        (d("2024-01-15"), D("30.00"), 3, D("10.00"), D("19.50"), 2, 2),
        (d("2024-01-16"), D("8.00"), 1, D("8.00"), D("15.67"), 4, 3),
        (d("2024-01-31"), D("100.00"), 1, D("100.00"), D("36.75"), 1, 1),
    ]


def test_global_averages(build):
    assert analytics.avg_trip_distance(build.star).first()[0] == D("1.50")
    assert analytics.avg_passenger_count(build.star).first()[0] == D("1.33")


def test_daily_trip_duration_longest_first(build):
    rows = [tuple(r) for r in analytics.daily_trip_duration(build.star).collect()]
    assert sorted(rows[:2]) == [(d("2023-12-31"), D("15.00")), (d("2024-01-31"), D("15.00"))]
    assert rows[2:] == [(d("2024-01-15"), D("7.00")), (d("2024-01-16"), D("-1.00"))]


def test_payment_share(build):
    rows = [tuple(r) for r in analytics.payment_type_share(build.star).collect()]
    assert rows == [("Credit Card", 5, D("83.33")), ("Unknown", 1, D("16.67"))]


def test_hourly_demand(build):
    rows = [tuple(r) for r in analytics.hourly_demand_rank(build.star).collect()]
    assert rows == [(8, 3, 1), (23, 2, 2), (18, 1, 3)]


def test_borough_routes(build):
    rows = [tuple(r) for r in analytics.top_borough_routes(build.star).collect()]
    assert rows == [("EWR", "Queens", 5), ("Unknown", "Outside of NYC", 1)]


def test_weekday_revenue_sorted_by_amount(build):
    rows = [tuple(r) for r in analytics.weekday_part_of_day_revenue(build.star).collect()]
    assert rows == [("Wednesday", "Night", "$100.00"), ("Monday", "Morning", "$30.00"),
                    ("Sunday", "Night", "$9.00"), ("Tuesday", "Evening", "$8.00")]


def test_rate_code_revenue(build):
    rows = [tuple(r) for r in analytics.rate_code_revenue(build.star).collect()]
    assert rows == [("Standard rate", 6, D("24.50"))]


def test_further_questions(build):
    rows = lambda question: [tuple(r) for r in question(build.star).collect()]
    new_year, monday, tuesday, last = d("2023-12-31"), d("2024-01-15"), d("2024-01-16"), d("2024-01-31")
    # 10, 1, 15, 15, -1 and 10 whole minutes; the negative trip also takes a mile off the distance.
    assert rows(analytics.monthly_kpi_summary) == [(6, D("147.00"), D("24.50"), D("1.50"), D("1.33"), D("8.33"))]
    assert rows(analytics.top_zone_routes) == [(1, 2, 5, D("139.00")), (264, 265, 1, D("8.00"))]
    assert rows(analytics.pickup_zone_demand) == [(1, 5, D("139.00"), D("83.33"), 1), (264, 1, D("8.00"), D("16.67"), 2)]
    assert rows(analytics.daily_hourly_demand) == [
        (new_year, 23, 1, D("9.00")), (monday, 8, 3, D("30.00")), (tuesday, 18, 1, D("8.00")), (last, 23, 1, D("100.00"))]
    assert rows(analytics.daily_payment_mix) == [
        (new_year, "Credit Card", 1, D("100.00")), (monday, "Credit Card", 2, D("66.67")),
        (monday, "Unknown", 1, D("33.33")), (tuesday, "Credit Card", 1, D("100.00")), (last, "Credit Card", 1, D("100.00"))]
    by_vendor = [(r[0], r[1], *r[3:]) for r in rows(analytics.vendor_daily_revenue)]
    assert by_vendor == [
        (new_year, 1, 1, D("9.00"), D("9.00")), (monday, 1, 2, D("20.00"), D("10.00")), (monday, 2, 1, D("10.00"), D("10.00")),
        (tuesday, 1, 1, D("8.00"), D("8.00")), (last, 1, 1, D("100.00"), D("100.00"))]


def test_anomalies(build):
    found = {r.rule: (r.trips, r.share) for r in analytics.fact_anomaly_report(build.star).collect()}
    assert {k: v for k, v in found.items() if v[0]} == {
        "all_trips": (6, D("100.00")), "negative_duration": (1, D("16.67")), "negative_distance": (1, D("16.67"))}
    assert len(found) == 7


def test_dropped_trips_and_rule_counts(spark, build):
    raw = raw_trips(spark, ROWS)
    dropped = sorted((r.reject_reason, str(r.tpep_dropoff_datetime if "tpep_dropoff_datetime" in r else r.dropoff_datetime))
                     for r in staging.trip_rejects(raw, build.period).collect())
    assert dropped == [
        ("fare", "2024-01-15 08:20:00"), ("passengers", "2024-01-16 12:05:00"), ("passengers", "2024-01-16 13:05:00"),
        ("period", "2024-01-01 00:00:00"), ("period", "2024-01-01 00:10:00"), ("period", "2024-02-01 00:00:01")]
    assert {r.rule: r.rows for r in staging.cleaning_rule_counts(raw).collect()} == {
        "input_rows": 12, "fare_not_positive": 1, "passengers_not_positive": 2, "outside_period": 3, "kept_rows": 6,
        "rate_code_null_filled": 1, "rate_code_99_recoded": 1, "flag_null_filled": 1, "vendor_6_recoded": 1, "payment_0_recoded": 1}


def test_later_delivery_against_the_first(spark):
    delivered = raw_trips(spark, ROWS)
    later = raw_trips(spark, [ROWS[0], ROWS[0], ROWS[8], dict(ROWS[2], RatecodeID=1)])
    later = later.toDF(*[c.lower() for c in later.columns]).withColumn("passenger_count", F.col("passenger_count").cast("double"))
    assert tuple(quality.resent_trip_overlap(delivered, later).first()) == (4, 3, 1)
    drift = {r.column_name: tuple(r)[2:] for r in quality.raw_trip_schema_check(
        spark, {"later": later.drop("mta_tax").withColumn("note", F.lit("x"))}).collect()}
    assert len(drift) == 20
    assert drift["VendorID"] == ("int", "int", True, False, True)
    assert drift["passenger_count"] == ("bigint", "double", True, True, False)
    assert drift["mta_tax"] == ("double", None, False, False, False)
    assert drift["note"][:3] == (None, "string", True)


def test_counts_agree_across_queries(build):
    star = build.star
    n = star.trips_fact.count()
    assert sum(r.total_trips for r in analytics.daily_revenue(star).collect()) == n
    assert sum(r.total_trips for r in analytics.hourly_demand_rank(star).collect()) == n
    assert sum(r.total_trips for r in analytics.rate_code_revenue(star).collect()) == n
    assert sum(r.total_trips for r in analytics.payment_type_share(star).collect()) == n
