"""Integrity checks count injected faults exactly and report nothing on clean tables."""

import datetime as dt

import pytest

from tests.helpers import HAND_ZONES, raw_trips, raw_zones, trip
from tripmart.plans.warehouse import build_star, warehouse_build

# Made-up zone list entries: a zone id listed twice with two spellings and a name
# longer than the warehouse limit.
FAULTY_ZONES = HAND_ZONES + [(2, "Queens", "JAMAICA BAY ", "Boro Zone"),
                             (7, "Queens", "x" * 300, "Boro Zone")]

ROWS = [
    trip("2024-01-15 08:00:00", "2024-01-15 08:10:00", 10.0),
    trip("2024-01-15 09:00:00", "2024-01-15 09:10:00", 12.0, VendorID=7),
    trip("2024-01-16 09:00:00", "2024-01-16 09:10:00", 12.0, PULocationID=999, RatecodeID=8),
    trip("2024-01-17 09:00:00", "2024-01-17 09:10:00", 12.0, payment_type=9, DOLocationID=2),
]


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("faults"))
    return build_star(spark, raw_trips(spark, ROWS), raw_zones(spark, FAULTY_ZONES), root,
                      stamp=dt.datetime(2024, 2, 1)).star


def as_dict(df, key, value="violations"):
    return {r[key]: r[value] for r in df.collect()}


def test_build_publishes_only_when_clean(spark, tmp_path):
    db = "tripmart_checks_test"
    out = warehouse_build(spark, raw_trips(spark, ROWS), raw_zones(spark, FAULTY_ZONES), str(tmp_path / "w"),
                          database=db, catalog_location=str(tmp_path / "catalog"),
                          stamp=dt.datetime(2024, 2, 1))
    got = {r.table_name: (r.row_count, r.violations) for r in out.collect()}
    assert got["trips_fact"] == (4, 3 + 1)
    assert got["location_dim"][1] == 2 + 1
    assert not spark.catalog.databaseExists(db) or not spark.catalog.tableExists("trips_fact", db)

    clean = warehouse_build(spark, raw_trips(spark, ROWS[:1]), raw_zones(spark, HAND_ZONES), str(tmp_path / "c"),
                            database=db, catalog_location=str(tmp_path / "catalog"),
                            stamp=dt.datetime(2024, 2, 1))
    assert {r.violations for r in clean.collect()} == {0}
    assert spark.table(f"{db}.trips_fact").count() == 1
    assert spark.sql(f"SELECT count(*) FROM {db}.time_dim").first()[0] == 2
