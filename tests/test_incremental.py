"""Appending a later file keeps every existing id and applies the file once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import HAND_ZONES, raw_trips, raw_zones, trip
from tripmart.plans import incremental
from tripmart.plans.incremental import append_trip_file
from tripmart.plans.warehouse import build_star
from tripmart.sources.tables import read_table

FIRST = [trip("2024-01-15 08:00:00", "2024-01-15 08:10:00", 10.0),
         trip("2024-01-16 09:00:00", "2024-01-16 09:20:00", 21.5)]
LATER = [trip("2024-01-15 08:00:00", "2024-01-15 08:30:00", 12.0),
         trip("2024-01-02 07:00:00", "2024-01-02 07:05:00", 7.0),
         trip("2024-01-15 08:00:00", "2024-01-15 08:10:00", 10.0),
         trip("2024-03-02 07:00:00", "2024-03-02 07:05:00", 7.0)]


def test_append_keeps_ids_and_is_idempotent(spark, tmp_path):
    root = str(tmp_path)
    build = build_star(spark, raw_trips(spark, FIRST), raw_zones(spark, HAND_ZONES), root,
                       stamp=dt.datetime(2024, 2, 1))
    before_time = {tuple(r) for r in build.star.time_dim.collect()}
    before_fact = {tuple(r) for r in build.star.trips_fact.collect()}
    for attempt in range(2):
        result = append_trip_file(spark, f"{root}/warehouse", raw_trips(spark, LATER), "later.parquet",
                                  build.period, f"{root}/staging/later", stamp=dt.datetime(2024, 2, 2))
        assert result.applied == (attempt == 0)
    time_dim = read_table(spark, f"{root}/warehouse/time_dim")
    fact = read_table(spark, f"{root}/warehouse/trips_fact")
    assert before_time <= {tuple(r) for r in time_dim.collect()}
    assert before_fact <= {tuple(r) for r in fact.collect()}
    # Three later rows fall in the month; 08:30 and the two 2 January seconds are new.
    assert fact.count() == 5 and time_dim.count() == 4 + 3
    assert sorted(r.trip_id for r in fact.collect()) == list(range(5))
    assert sorted(r.time_id for r in time_dim.collect()) == list(range(7))
    new_times = time_dim.where(F.col("time_id") >= 4).orderBy("time_id").collect()
    assert [(r.day, r.hour, r.minute) for r in new_times] == [(2, 7, 0), (2, 7, 5), (15, 8, 30)]
    assert fact.where(F.col("pickup_time_id").isNull() | F.col("dropoff_time_id").isNull()).count() == 0


def test_append_resumes_after_a_half_written_append(spark, tmp_path, monkeypatch):
    """Stopped with some rows of either table written, the rerun adds the others with their own ids."""
    root = str(tmp_path)
    build = build_star(spark, raw_trips(spark, FIRST), raw_zones(spark, HAND_ZONES), root, stamp=dt.datetime(2024, 2, 1))
    args = (spark, build.star.root, raw_trips(spark, LATER), "later.parquet", build.period, f"{root}/later")
    whole = incremental._append_missing

    def half(rows, path, key):
        whole(rows.where(F.col(key) % 2 == 1), path, key)
        if key == stop_at:
            raise RuntimeError("stopped")
        whole(rows, path, key)

    for stop_at in ("time_id", "trip_id"):
        with monkeypatch.context() as m:
            m.setattr(incremental, "_append_missing", half)
            with pytest.raises(RuntimeError):
                append_trip_file(*args)
    assert append_trip_file(*args).applied and not append_trip_file(*args).applied
    fact, times = (read_table(spark, f"{build.star.root}/{t}") for t in ("trips_fact", "time_dim"))
    assert sorted(r.trip_id for r in fact.collect()) == list(range(5))
    assert sorted(r.time_id for r in times.collect()) == list(range(7))
