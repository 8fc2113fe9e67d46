"""Every question with reference SQL returns exactly what DuckDB returns over the raw tables."""

import duckdb
import pytest

from tripmart import jobs
from tripmart.plans.reference_sql import reference_sql, reference_sql_names


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _norm(row):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


# The smallest sample, and a copy of the tables with NULLs, repeated rows and repeated keys.
TABLE_SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for table_set in TABLE_SETS:
        con = duckdb.connect()
        for t in ["trip_records", "late_trip_records", "zone_lookup"]:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{table_set}/{t}.parquet')")
        cons[table_set] = con
    return cons


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, data_dir, duck, name, table_set):
    result = getattr(jobs, name)(spark, f"{data_dir}/{table_set}")
    got = sorted((_norm(r) for r in result.collect()), key=_key)
    expected = sorted((_norm(r) for r in duck[table_set].execute(reference_sql(name)).fetchall()), key=_key)
    assert got == expected
    assert result.columns == [d[0] for d in duck[table_set].execute(reference_sql(name)).description]


def test_durations_do_not_depend_on_session_time_zone(spark, data_dir, tmp_path):
    """sf0.01 has trips inside New York's spring-forward gap (2025-03-09 02:00-03:00)."""
    import datetime as dt

    from tripmart.plans import analytics
    from tripmart.plans.warehouse import build_star
    from tripmart.sources.raw import read_trip_file, read_zone_file

    src = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for t in ["trip_records", "late_trip_records", "zone_lookup"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{src}/{t}.parquet')")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        build = build_star(spark, read_trip_file(spark, f"{src}/trip_records.parquet"),
                           read_zone_file(spark, f"{src}/zone_lookup.parquet"), str(tmp_path),
                           stamp=dt.datetime(2025, 4, 2))
        got = sorted(tuple(r) for r in analytics.daily_trip_duration(build.star).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = sorted(tuple(r) for r in con.execute(reference_sql("daily_trip_duration")).fetchall())
    assert got == expected
