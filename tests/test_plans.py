"""Physical plans: no Python in the hot path, trips never funnelled through one task,
filters pushed into the scan, the time dimension broadcast rather than shuffled."""

import contextlib
import io

import pytest

from tests.helpers import HAND_ZONES, raw_trips, raw_zones, trip
from tripmart import jobs
from tripmart.operators.period import Period
from tripmart.plans import analytics
from tripmart.plans.staging import clean_trips, normalize_trips
from tripmart.sources.raw import read_trip_file


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def build(spark, data_dir):
    return jobs.warehouse(spark, f"{data_dir}/sf0.001")


def test_period_filter_reaches_parquet_scan(spark, data_dir):
    raw = read_trip_file(spark, f"{data_dir}/sf0.001/trip_records.parquet")
    import datetime as dt
    cleaned = clean_trips(normalize_trips(raw), Period.of("2025-03-01"), dt.datetime(2025, 4, 2))
    text = plan_text(cleaned)
    assert "PushedFilters" in text and "tpep_pickup_datetime" in text.split("PushedFilters")[1]
    assert "Exchange" not in text


def test_fact_build_broadcasts_dimensions(build):
    star = build.star
    from tripmart.plans.facts import trips_fact
    text = plan_text(trips_fact(build.staged_trips, star.time_dim, star.location_dim))
    assert text.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("query", [
    "daily_revenue", "daily_trip_duration", "payment_type_share", "hourly_demand_rank",
    "top_borough_routes", "weekday_part_of_day_revenue", "rate_code_revenue", "pickup_zone_demand",
    "daily_hourly_demand", "vendor_daily_revenue", "monthly_kpi_summary"])
def test_questions_stay_in_the_jvm(build, query):
    text = plan_text(getattr(analytics, query)(build.star))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "SortMergeJoin" not in text


def test_time_attributes_joined_by_broadcast(build):
    text = plan_text(analytics.daily_revenue(build.star))
    assert "BroadcastHashJoin" in text


def test_trips_find_their_time_ids_by_whole_numbers(build):
    """Seconds are compared as numbers; no time is put together from calendar parts for each trip."""
    from tripmart.plans.facts import trips_fact
    assert "make_timestamp" not in plan_text(trips_fact(build.staged_trips, build.star.time_dim, build.star.location_dim))


def test_typical_week_builds_no_star(spark, tmp_path, monkeypatch):
    """The zone list is all it needs beside the trip files."""
    for name, month in zip([*jobs.MONTH_FILES, jobs.LATE_TRIPS], ("03", "04", "05", "03")):
        day = "04" if name == jobs.LATE_TRIPS else "03"
        raw_trips(spark, [trip(f"2025-{month}-{day} 08:00:00", f"2025-{month}-{day} 08:10:00", 10.0)]).write.parquet(f"{tmp_path}/{name}")
    raw_zones(spark, HAND_ZONES).write.parquet(f"{tmp_path}/{jobs.ZONES}")
    monkeypatch.delattr(jobs, "build_star")
    week = jobs.typical_week_by_zone(spark, str(tmp_path)).collect()
    assert sum(r.total_trips for r in week) == 4 and {r.pickup_location_id for r in week} == {1}
