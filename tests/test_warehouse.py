"""Building the same month twice gives the same tables, keys included."""

import datetime as dt

from tripmart.plans import warehouse
from tripmart.schemas import WAREHOUSE_SCHEMAS
from tripmart.plans.warehouse import build_star
from tripmart.sources.raw import read_trip_file, read_zone_file


def test_rebuild_is_identical_apart_from_load_time(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    trips = read_trip_file(spark, f"{src}/trip_records.parquet")
    zones = read_zone_file(spark, f"{src}/zone_lookup.parquet")
    first = build_star(spark, trips, zones, str(tmp_path / "a"), stamp=dt.datetime(2025, 4, 2, 1, 0, 0)).star
    second = build_star(spark, trips, zones, str(tmp_path / "b"), stamp=dt.datetime(2025, 4, 3, 1, 0, 0)).star
    for name, table in first.tables().items():
        other = second.tables()[name]
        if "load_datetime" in table.columns:
            table, other = table.drop("load_datetime"), other.drop("load_datetime")
        assert table.exceptAll(other).count() == 0, name
        assert other.exceptAll(table).count() == 0, name
    # The month arrives as one row group, so the build spread it over several
    # ordered files: the comparison covers ids assigned across files.
    assert len(first.trips_fact.inputFiles()) > 1


def test_builds_with_one_root_are_equal(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    trips, zones = read_trip_file(spark, f"{source}/trip_records.parquet"), read_zone_file(spark, f"{source}/zone_lookup.parquet")
    first, second = (warehouse.warehouse_build(spark, trips, zones, str(tmp_path / "root")).collect() for _ in range(2))
    assert first == second


def test_publication_replaces_an_older_layout(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    spark.sql(f"CREATE DATABASE republished LOCATION '{tmp_path}/catalog'")
    spark.range(3).selectExpr("id AS old_code").write.parquet(f"{tmp_path}/older")
    spark.sql(f"CREATE TABLE republished.vendor_dim USING parquet LOCATION '{tmp_path}/older'")
    build = build_star(spark, read_trip_file(spark, f"{source}/trip_records.parquet"),
                       read_zone_file(spark, f"{source}/zone_lookup.parquet"), str(tmp_path / "build"))
    for _ in range(2):
        warehouse.publish_to_catalog(build.star, "republished").collect()
        published = spark.table("republished.vendor_dim")
        assert published.columns == [f.name for f in WAREHOUSE_SCHEMAS["vendor_dim"].fields] and published.count() > 0
    spark.sql("DROP DATABASE republished CASCADE")
