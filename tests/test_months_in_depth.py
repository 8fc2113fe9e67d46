"""Time ids from blocks, the typical week and the zone history, worked out by hand or recounted."""

import datetime as dt
from decimal import Decimal as D

from tests.helpers import HAND_ZONES, raw_trips, raw_zones, trip
from tripmart.operators.seconds import attach_second_ids, attach_seconds, second_blocks
from tripmart.plans import months, typical_week, zone_history
from tripmart.plans.staging import stage_trips

ZONES = "location_id int, borough string, zone string, service_zone string"


def test_ids_from_blocks_and_back(spark):
    """Two loads number seconds of the same minutes; gaps, block edges and NULLs included."""
    start = dt.datetime(2024, 3, 10, 1, 59, 0)
    first = [(start + dt.timedelta(seconds=s), k) for k, s in enumerate([0, 1, 3, 62, 63, 64, 65, *range(127, 300), 4000])]
    second = [(start + dt.timedelta(seconds=s), len(first) + k) for k, s in enumerate([2, 61, 66, 5000])]
    loads = [spark.createDataFrame(rows, "ts timestamp_ntz, time_id long") for rows in (first, second)]
    blocks = second_blocks(loads[0]).unionByName(second_blocks(loads[1]))
    asked = spark.createDataFrame([(t, None) for t, _ in first + second] + [(None, None), (start + dt.timedelta(seconds=5), None)],
                                  "ts timestamp_ntz, note string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # that night, its clocks went forward
    found = attach_second_ids(asked, blocks, {"time_id": "ts"})
    back = attach_seconds(found, blocks, {"again": "time_id"}).collect()
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert {r.ts: r.time_id for r in back if r.time_id is not None} == dict(first + second)
    assert all(r.again == (r.ts if r.time_id is not None else None) for r in back) and len(back) == len(first) + 6


def test_months_are_read_back_without_shuffling_trips(spark, tmp_path):
    rows = {1: [trip(f"2024-01-15 08:00:{s:02}", "2024-01-15 09:00:00", 10.0) for s in range(20)],
            2: [trip(f"2024-02-03 08:00:{s:02}", "2024-02-03 09:00:00", 45.5) for s in range(20)]}
    for month in (1, 2, 1):
        months.load_month(spark, str(tmp_path), raw_trips(spark, rows[month]), raw_zones(spark, HAND_ZONES))
    loaded = months.read_months(spark, str(tmp_path))
    assert loaded.time_dim.count() == loaded.time_dim.select("time_id").distinct().count() == 42
    read = months.trips_of_all_months(loaded)
    assert sorted(r.pickup_datetime for r in read.collect()) == sorted(
        dt.datetime(2024, m, d, 8, 0, s) for m, d in ((1, 15), (2, 3)) for s in range(20))
    plan = read._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == 2


def test_typical_week_replaces_a_month(spark, tmp_path):
    zones = spark.createDataFrame([(1, "b", "z", "s")], ZONES)
    january = [trip("2024-01-15 08:00:00", "2024-01-15 08:10:00", 10.0), trip("2024-01-22 08:30:00", "2024-01-22 08:40:01", 5.5)]
    february = [trip("2024-02-05 08:00:00", "2024-02-05 08:10:00", 1.0), trip("2024-02-05 09:00:00", "2024-02-05 09:10:00", 2.0, PULocationID=9)]
    corrected = [*january, trip("2024-01-29 08:59:59", "2024-01-29 09:00:00", 4.0)]
    for rows in (february, january, corrected, corrected):
        period, staged = stage_trips(raw_trips(spark, rows))
        typical_week.load_month(spark, str(tmp_path), period, staged, zones)
    # January 2024 has five Mondays, February four.
    assert [tuple(r) for r in typical_week.typical_week(spark, str(tmp_path)).collect()] == [
        (None, "Monday", 9, 1, D("2.00"), D("0.11"), D("600.00")),
        (1, "Monday", 8, 4, D("20.50"), D("0.44"), D("450.50"))]


def test_zone_versions_and_their_trips(spark, tmp_path):
    table, list_of = str(tmp_path), lambda *rows: spark.createDataFrame(rows, ZONES)
    january = list_of((1, "A", "x", None), (2, "B", "y", "s"), (2, "B", None, "s"), (3, "C", "z", "s"), (None, "D", "w", "s"))
    february = list_of((1, "A", "x", None), (2, "New", "y", "s"))
    for month, zones in ((1, january), (2, february), (3, january), (3, january)):
        zone_history.load_zone_list(spark, table, dt.date(2024, month, 1), zones)
    fact = spark.createDataFrame([(i, dt.date(2024, m, 1), 1.25) for i, m in ((1, 1), (1, 3), (2, 2), (2, 2), (3, 2), (None, 1))],
                                 "pickup_location_id int, reporting_month date, total_amount double")
    day = lambda month: dt.date(2024, month, 1)
    assert [tuple(r) for r in zone_history.zone_history(spark, table, fact).collect()] == [
        (1, day(1), None, "A", "x", None, 2, D("2.50")),
        (2, day(1), day(2), "B", "y", "s", 0, D("0.00")), (2, day(2), day(3), "New", "y", "s", 2, D("2.50")),
        (2, day(3), None, "B", "y", "s", 0, D("0.00")),
        (3, day(1), day(2), "C", "z", "s", 0, D("0.00")), (3, day(3), None, "C", "z", "s", 0, D("0.00"))]
    assert [tuple(r)[:3] for r in zone_history.trips_without_zone(spark, table, fact).collect()] == [(None, day(1), 1), (3, day(2), 1)]
    assert len(zone_history.commits(spark, table)) == 3
