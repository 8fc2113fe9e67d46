"""Publication: catalog refresh and relational export with constraints."""

import datetime as dt
import uuid

import pytest

from tests.helpers import HAND_ZONES, raw_trips, raw_zones, trip
from tripmart.plans.warehouse import build_star, publish_to_catalog, warehouse_sql

ROWS = [trip("2024-01-15 08:00:00", "2024-01-15 08:10:00", 10.0),
        trip("2024-01-16 09:00:00", "2024-01-16 09:20:00", 21.5, PULocationID=2, DOLocationID=264)]


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("publish"))
    return build_star(spark, raw_trips(spark, ROWS), raw_zones(spark, HAND_ZONES), root,
                      stamp=dt.datetime(2024, 2, 1)).star


def test_catalog_refresh_leaves_other_tables(spark, star, tmp_path):
    db = "tripmart_publish_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tmp_path}/db'")
    spark.createDataFrame([(1,)], "x int").write.saveAsTable(f"{db}.unrelated")
    first = {r.table_name: r.row_count for r in publish_to_catalog(star, db).collect()}
    second = {r.table_name: r.row_count for r in publish_to_catalog(star, db).collect()}
    assert first == second == {"vendor_dim": 2, "time_dim": 4, "location_dim": 4, "rate_code_dim": 6,
                               "payment_type_dim": 6, "trips_fact": 2}
    assert spark.table(f"{db}.unrelated").count() == 1
    assert sorted(t.name for t in spark.catalog.listTables(db)) == sorted(
        ["unrelated", "vendor_dim", "time_dim", "location_dim", "rate_code_dim", "payment_type_dim",
         "trips_fact"])
    assert dict(spark.table(f"{db}.trips_fact").dtypes)["load_datetime"] == "timestamp_ntz"


def test_sql_with_common_table_expressions(star):
    out = warehouse_sql(star, """
        WITH t AS (SELECT pickup_time_id, total_amount FROM trips_fact),
             d AS (SELECT td.day_of_week, t.total_amount FROM t JOIN time_dim td ON t.pickup_time_id = td.time_id)
        SELECT day_of_week, SUM(total_amount) AS revenue FROM d GROUP BY day_of_week ORDER BY revenue DESC""")
    assert [tuple(r) for r in out.collect()] == [("Tuesday", 21.5), ("Monday", 10.0)]
