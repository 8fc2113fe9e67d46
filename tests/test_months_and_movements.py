"""Several months in one warehouse, restated revenue and taxi movements, worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.helpers import HAND_ZONES, raw_trips, raw_zones, trip, ts
from tripmart.plans import analytics, months, movements
from tripmart.plans.facts import store_by_pickup_date
from tripmart.plans.restatement import restated_daily_revenue
from tripmart.plans.warehouse import build_star

JANUARY = [
    trip("2024-01-15 08:00:00", "2024-01-15 09:00:00", 10.0),
    trip("2024-01-15 08:30:00", "2024-01-15 09:10:00", 20.0),
    trip("2024-01-15 09:00:00", "2024-01-15 09:05:00", 5.0, PULocationID=2, DOLocationID=1),
    trip("2024-01-15 23:00:00", "2024-01-16 01:00:00", 8.0, PULocationID=77, DOLocationID=2),
    trip("2024-01-17 12:00:00", "2024-01-17 11:00:00", 4.0),
    trip("2024-01-17 12:00:00", "2024-01-17 12:00:00", 4.0),
]
FEBRUARY = [
    trip("2024-02-03 08:00:00", "2024-02-03 09:00:00", 45.5),
    trip("2024-02-03 08:00:00", "2024-02-03 09:00:00", 45.5),
    trip("2024-01-31 23:55:00", "2024-02-01 00:10:00", 7.0, PULocationID=265),
]


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("movements"))
    return build_star(spark, raw_trips(spark, JANUARY), raw_zones(spark, HAND_ZONES), root, stamp=dt.datetime(2024, 2, 1))


def test_zone_balance(build):
    rows = {(r.location_id, r.hour_start): tuple(r)[2:] for r in movements.zone_taxi_balance(build.star).collect()}
    assert rows == {
        (None, ts("2024-01-15 23:00:00")): (1, 0, -1, -1),
        (1, ts("2024-01-15 08:00:00")): (2, 0, -2, -2),
        (1, ts("2024-01-15 09:00:00")): (0, 1, 1, -1),
        (1, ts("2024-01-17 12:00:00")): (2, 0, -2, -3),
        (2, ts("2024-01-15 09:00:00")): (1, 2, 1, 1),
        (2, ts("2024-01-16 01:00:00")): (0, 1, 1, 2),
        (2, ts("2024-01-17 11:00:00")): (0, 1, 1, 3),
        (2, ts("2024-01-17 12:00:00")): (0, 1, 1, 4),
    }


def test_busy_taxis(build):
    # 60 + 40 + 5 + 60 minutes on the first day; the trip past midnight carries over.
    assert [tuple(r) for r in movements.daily_busy_taxis(build.staged_trips).collect()] == [
        (dt.date(2024, 1, 15), 2, ts("2024-01-15 08:30:00"), D("0.11")),
        (dt.date(2024, 1, 16), 1, ts("2024-01-16 00:00:00"), D("0.04"))]


def test_fact_by_date_reads_one_date_and_replaces(build, tmp_path):
    store_by_pickup_date(build.star, str(tmp_path / "fact"))
    stored = store_by_pickup_date(build.star, str(tmp_path / "fact"))
    assert sorted(map(tuple, stored.drop("pickup_date").collect())) == sorted(map(tuple, build.star.trips_fact.collect()))
    day = stored.where("pickup_date = date'2024-01-17'")
    assert day.count() == 2
    assert "PartitionFilters: [isnotnull(pickup_date" in day._jdf.queryExecution().toString()
    assert all(f.count("pickup_date=") == 1 for f in stored.inputFiles())


def test_restated_revenue_ignores_resent_rows(spark, build):
    later = [JANUARY[0], JANUARY[0], trip("2024-01-15 10:00:00", "2024-01-15 10:10:00", 4.3),
             trip("2024-01-20 10:00:00", "2024-01-20 10:10:00", 6.0), trip("2024-01-20 10:00:00", "2024-01-20 10:10:00", -6.0)]
    raw = raw_trips(spark, JANUARY)
    restated = lambda rows: [tuple(r) for r in restated_daily_revenue(
        build.staged_trips, raw, raw_trips(spark, rows), build.period).collect()]
    assert restated(later) == [
        (dt.date(2024, 1, 15), 4, D("43.00"), 1, D("4.30"), 5, D("47.30"), D("10.00")),
        (dt.date(2024, 1, 17), 2, D("8.00"), 0, D("0.00"), 2, D("8.00"), D("0.00")),
        (dt.date(2024, 1, 20), 0, D("0.00"), 1, D("6.00"), 1, D("6.00"), None)]
    assert all(r[3] == 0 for r in restated(JANUARY))


def test_months_extend_and_replace(spark, tmp_path):
    root, zones = str(tmp_path / "months"), raw_zones(spark, HAND_ZONES)
    load = lambda rows: months.load_month(spark, root, raw_trips(spark, rows), zones)
    load(JANUARY)
    january = sorted(map(tuple, months.read_months(spark, root).trips_fact.collect()), key=lambda r: r[1])
    load(FEBRUARY)
    load(FEBRUARY[:2])
    load(FEBRUARY)
    loaded = months.read_months(spark, root)
    assert loaded.months == [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    rows = months.trips_of_all_months(loaded).collect()
    assert len(rows) == 9 == len({r.trip_id for r in rows})
    assert sorted((r.pickup_datetime, r.dropoff_datetime) for r in rows) == sorted(
        (t["tpep_pickup_datetime"], t["tpep_dropoff_datetime"]) for t in JANUARY + FEBRUARY)
    kept = loaded.trips_fact.where("reporting_month = date'2024-01-01'").collect()
    assert sorted(map(tuple, kept), key=lambda r: r[1]) == january
    assert loaded.time_dim.count() == loaded.time_dim.select("time_id").distinct().count() == loaded.time_dim.drop("time_id").distinct().count()

    trend = {(r.pickup_location_id, r.reporting_month.month): tuple(r)[2:] for r in months.monthly_trend_by_zone(loaded).collect()}
    assert trend == {
        (None, 1): (1, D("8.00"), None, None, None, None), (None, 2): (0, D("0.00"), -1, D("-8.00"), D("-100.00"), D("-100.00")),
        (1, 1): (4, D("38.00"), None, None, None, None), (1, 2): (2, D("91.00"), -2, D("53.00"), D("-50.00"), D("139.47")),
        (2, 1): (1, D("5.00"), None, None, None, None), (2, 2): (0, D("0.00"), -1, D("-5.00"), D("-100.00"), D("-100.00")),
        (265, 1): (0, D("0.00"), None, None, None, None), (265, 2): (1, D("7.00"), 1, D("7.00"), None, None)}


def test_questions_on_some_dates_read_only_their_files(build, tmp_path):
    by_date, day = store_by_pickup_date(build.star, str(tmp_path / "fact")), dt.date(2024, 1, 15)
    one_day = build.star.on_dates(by_date, day, day)
    plan = one_day.trips_fact._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    whole = [r for r in analytics.daily_revenue(build.star).collect() if r.trip_date == day]
    part = analytics.daily_revenue(one_day).collect()
    assert [tuple(r)[:4] for r in part] == [tuple(r)[:4] for r in whole]
