"""The last week's forecast keeps its own days out of what it learns from."""

import datetime as dt

from tripmart import jobs
from tripmart.operators.period import Period
from tripmart.plans.demand_forecast import forecast_errors, zone_demand_forecast

PERIOD = Period.of("2024-03-01")


def _forecast(spark, last_week):
    # Zone 1 is busy at eight each morning; zone 2 had one trip, the evening before the month.
    pickups = [(dt.datetime(2024, 3, day, 8, k), 1) for day in range(1, 25) for k in range(60)]
    pickups += [(dt.datetime(2024, 2, 29, 23), 2), *last_week]
    staged = spark.createDataFrame(pickups, "pickup_datetime timestamp_ntz, pu_location_id int")
    zones = spark.createDataFrame([(1,), (2,), (2,), (None,)], "location_id long")
    return zone_demand_forecast(staged, zones, PERIOD)


def test_every_zone_and_hour_has_a_forecast(spark):
    rows = {(r.pickup_location_id, r.hour_start): r for r in _forecast(spark, [(dt.datetime(2024, 3, 31, 8), 1)]).collect()}
    assert len(rows) == 2 * 168
    assert min(rows)[1] == dt.datetime(2024, 3, 25) and max(rows)[1] == dt.datetime(2024, 3, 31, 23)
    busy, quiet = (rows[1, dt.datetime(2024, 3, 31, h)] for h in (8, 9))
    assert (busy.actual_trips, quiet.actual_trips, busy.zone_mean_trips) == (1, 0, 2.5)
    assert busy.forecast_trips > 20 and quiet.forecast_trips < 1
    assert {r.forecast_trips for (zone, _), r in rows.items() if zone == 2} == {0.0}


def test_trips_of_the_forecast_days_change_no_forecast(spark):
    before, after = (_forecast(spark, [(dt.datetime(2024, 3, 28, 9), zone)] * 500).drop("actual_trips").collect() for zone in (1, 2))
    assert sorted(before) == sorted(after)


def test_better_than_the_zone_means(spark, data_dir):
    for size in ("sf0.001", "sf0.01"):
        errors = jobs.zone_demand_forecast_errors(spark, f"{data_dir}/{size}").first()
        assert errors.forecast_error <= errors.zone_mean_error


def test_the_session_time_zone_changes_nothing(spark):
    zone, rows = spark.conf.get("spark.sql.session.timeZone"), []
    for name in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", name)
        rows.append(sorted(_forecast(spark, [(dt.datetime(2024, 3, 24, 23), 1), (dt.datetime(2024, 3, 25, 0), 1)]).collect()))
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert rows[0] == rows[1]
