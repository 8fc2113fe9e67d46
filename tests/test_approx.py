"""Sketch-based questions stay within their stated error of brute-force answers."""

from collections import defaultdict

from tripmart import jobs
from tripmart.plans import analytics


def test_quantiles_within_rank_tolerance(spark, data_dir):
    star = jobs.warehouse(spark, f"{data_dir}/sf0.01").star
    got = {r.trip_date: r for r in analytics.approx_daily_amount_quantiles(star).collect()}
    values = defaultdict(lambda: ([], []))
    for r in analytics.with_pickup_calendar(star, "date").select(
            "date", "total_amount", "calc_trip_duration_seconds").collect():
        values[r.date][0].append(r.total_amount)
        values[r.date][1].append(r.calc_trip_duration_seconds)
    assert set(got) == set(values)
    for day, (amounts, durations) in values.items():
        row = got[day]
        assert row.total_trips == len(amounts)
        for sample, estimates in ((sorted(amounts), (row.p50_total_amount, row.p90_total_amount)),
                                  (sorted(durations), (row.p50_duration_seconds, row.p90_duration_seconds))):
            n = len(sample)
            for q, est in zip((0.5, 0.9), estimates):
                assert est in sample
                lo = sample.index(est) + 1
                hi = n - sample[::-1].index(est)
                assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_distinct_routes_within_five_percent(spark, data_dir):
    star = jobs.warehouse(spark, f"{data_dir}/sf0.01").star
    got = {r.trip_date: r.distinct_routes for r in analytics.approx_daily_distinct_routes(star).collect()}
    exact = defaultdict(set)
    for r in analytics.with_pickup_calendar(star, "date").select(
            "date", "pickup_location_id", "dropoff_location_id").collect():
        exact[r.date]
        if r.pickup_location_id is not None and r.dropoff_location_id is not None:
            exact[r.date].add((r.pickup_location_id, r.dropoff_location_id))
    assert set(got) == set(exact)
    for day, pairs in exact.items():
        assert abs(got[day] - len(pairs)) <= 0.05 * len(pairs)
