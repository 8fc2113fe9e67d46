"""Dense surrogate keys: every value 0..n-1 exactly once, however the input is split."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripmart.operators.keys import ids_by_bucket_order, ids_by_file_position
from tripmart.plans.dimensions import time_dim


def test_file_position_ids_dense_and_in_file_order(spark, scratch):
    spark.range(0, 1000, 1, 7).withColumn("v", F.col("id") * 3).write.parquet(f"{scratch}/t")
    numbered = ids_by_file_position(spark.read.parquet(f"{scratch}/t"), "rid", start=10)
    rows = numbered.collect()
    assert sorted(r.rid for r in rows) == list(range(10, 1010))
    # Within the written table the id order follows the original order.
    assert [r.id for r in sorted(rows, key=lambda r: r.rid)] == list(range(1000))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(0, 5000), min_size=1, max_size=300, unique=True),
       st.integers(1, 9))
def test_bucket_order_ids_dense_and_ordered(spark, values, parts):
    df = spark.createDataFrame([(v // 100, v) for v in values], "b int, v int").repartition(parts)
    rows = ids_by_bucket_order(df, "rid", ["b"], ["v"], start=0).collect()
    by_id = sorted(rows, key=lambda r: r.rid)
    assert [r.rid for r in by_id] == list(range(len(values)))
    assert [r.v for r in by_id] == sorted(values)


def test_time_dim_truncates_and_numbers_chronologically(spark):
    base = dt.datetime(2024, 1, 15, 8, 0, 0)
    rows = [(base + dt.timedelta(microseconds=250000), base + dt.timedelta(seconds=30)),
            (base + dt.timedelta(microseconds=750000), base + dt.timedelta(hours=3)),
            (base - dt.timedelta(days=1), base)]
    staged = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    dim = sorted(time_dim(staged.repartition(3)).collect(), key=lambda r: r.time_id)
    assert [r.time_id for r in dim] == [0, 1, 2, 3]
    assert [(r.date, r.hour, r.minute, r.second) for r in dim] == [
        (dt.date(2024, 1, 14), 8, 0, 0), (dt.date(2024, 1, 15), 8, 0, 0),
        (dt.date(2024, 1, 15), 8, 0, 30), (dt.date(2024, 1, 15), 11, 0, 0)]
    assert dim[0].day_of_week == "Sunday" and dim[0].part_of_day == "Morning"
