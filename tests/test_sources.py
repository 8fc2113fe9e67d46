"""Source readers: the zone list as CSV text and drifted trip layouts."""

import datetime as dt

from pyspark.sql import functions as F

from tripmart.operators.columns import align_to_layout
from tripmart.plans.staging import stage_zones
from tripmart.schemas import CANONICAL_TRIP_SCHEMA
from tripmart.sources.raw import read_zone_csv

CSV = (
    '"LocationID","Borough","Zone","service_zone"\r\n'
    '1,"EWR","Newark Airport","EWR"\r\n'
    '90,"Westmere","Willow Flats",""\r\n'
    '264,"Unknown","N/A","N/A"\r\n'
    '265,"N/A","Outside of NYC","N/A"\r\n'
)


def test_zone_csv_tokens_and_fills(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_bytes(CSV.encode())
    rows = {r.location_id: r for r in stage_zones(read_zone_csv(spark, str(path))).collect()}
    assert (rows[264].borough, rows[264].zone, rows[264].service_zone) == ("Unknown",) * 3
    assert (rows[265].borough, rows[265].zone, rows[265].service_zone) == ("Outside of NYC",) * 3
    assert rows[90].service_zone is None
    assert rows[1].zone == "Newark Airport"


def test_align_drifted_layout(spark):
    late = spark.createDataFrame(
        [(dt.datetime(2025, 3, 2, 8, 0), 2, 1.0, 99.0, "Y"), (dt.datetime(2025, 3, 2, 9, 0), 1, None, 2.5, None)],
        "tpep_pickup_datetime timestamp_ntz, VENDORID int, passenger_count double, ratecodeid double, "
        "store_and_fwd_flag string")
    aligned = align_to_layout(late, CANONICAL_TRIP_SCHEMA, extra=[F.lit("late").alias("source_file")])
    assert aligned.columns == [f.name for f in CANONICAL_TRIP_SCHEMA.fields] + ["source_file"]
    assert dict(aligned.dtypes)["passenger_count"] == "bigint"
    rows = aligned.collect()
    assert (rows[0].vendorid, rows[0].passenger_count, rows[0].ratecodeid) == (2, 1, 99)
    assert rows[1].passenger_count is None and rows[1].tolls_amount is None


def test_duplicate_groups_compare_doubles_by_value(spark):
    from tripmart.operators.duplicates import duplicate_groups
    rows = [(1, 0.0, None), (1, -0.0, None), (2, float("nan"), "a"), (2, float("nan"), "a"),
            (3, 1.5, "b"), (3, 1.5, "c"), (4, 2.0, "d")]
    df = spark.createDataFrame(rows, "k int, x double, s string").repartition(3)
    assert sorted((r.k, r.copies) for r in duplicate_groups(df).collect()) == [(1, 2), (2, 2)]
