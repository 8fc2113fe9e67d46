"""Build, check and publish the monthly star."""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.period import Period
from tripmart.plans import dimensions as dims
from tripmart.plans.checks import violations_per_table
from tripmart.plans.facts import trips_fact
from tripmart.plans.staging import stage_trips, stage_zones
from tripmart.plans.star import Star
from tripmart.schemas import LOAD_ORDER, WAREHOUSE_SCHEMAS
from tripmart.sources.tables import write_table


@dataclasses.dataclass(frozen=True)
class WarehouseBuild:
    """Where a build wrote its tables, the month it covers and the tables read back."""

    root: str
    period: Period | None
    staged_trips: DataFrame
    staged_zones: DataFrame
    star: Star


def staging_paths(root: str) -> tuple[str, str]:
    return f"{root}/staging/trips", f"{root}/staging/zones"


def new_build(root: str) -> str:
    """A folder of its own for one build under ``root``: a rerun, after a stop as well,
    leaves earlier builds and the tables published from them as they are."""
    return f"{root}/build-{uuid.uuid4().hex[:12]}"


def warehouse_path(root: str) -> str:
    return f"{root}/warehouse"


def build_star(spark: SparkSession, raw_trips: DataFrame, raw_zones: DataFrame, root: str,
               period: Period | None = None, stamp: dt.datetime | None = None) -> WarehouseBuild:
    """Stage trips and zones and write the six star tables under ``root``.

    Each table is written and read back before the next one uses it, so the
    fact's keys come from stable, written dimensions and a lost executor only
    re-reads Parquet.
    """
    trips_path, zones_path = staging_paths(root)
    period, staged = stage_trips(raw_trips, trips_path, period, stamp)
    zones = stage_zones(raw_zones, zones_path)
    out = warehouse_path(root)
    time_dim = write_table(dims.time_dim(staged), f"{out}/time_dim")
    location_dim = write_table(dims.location_dim(zones), f"{out}/location_dim")
    star = Star(
        time_dim=time_dim,
        vendor_dim=write_table(dims.vendor_dim(spark), f"{out}/vendor_dim"),
        location_dim=location_dim,
        rate_code_dim=write_table(dims.rate_code_dim(spark), f"{out}/rate_code_dim"),
        payment_type_dim=write_table(dims.payment_type_dim(spark), f"{out}/payment_type_dim"),
        trips_fact=write_table(trips_fact(staged, time_dim, location_dim), f"{out}/trips_fact"),
        root=out,
    ).counted()
    return WarehouseBuild(root, period, staged, zones, star)


def same_layout(spark: SparkSession, database: str, name: str) -> bool:
    """Whether the published table ``name`` is an external Parquet table with today's columns."""
    if not spark.catalog.tableExists(f"{database}.{name}"):
        return False
    about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{name}`").collect()}
    columns = [(f.name, f.dataType) for f in spark.table(f"`{database}`.`{name}`").schema.fields]
    return (about.get("Type") == "EXTERNAL" and about.get("Provider", "").lower() == "parquet"
            and columns == [(f.name, f.dataType) for f in WAREHOUSE_SCHEMAS[name].fields])


def publish_to_catalog(star: Star, database: str, location: str | None = None) -> DataFrame:
    """Point the six star tables of ``database`` (created if absent, at
    ``location`` when given) at this build's files; every other table there is
    left untouched. Returns (table_name, row_count) read back through the catalog.

    The tables are external: publishing registers the written, checked files
    (``CREATE TABLE ... LOCATION``, or ``ALTER TABLE ... SET LOCATION`` for a table
    already published), so it copies no data, takes a moment per table and never
    deletes the files of an earlier build. A published table with other columns or
    another format is dropped from the catalog and registered anew.
    """
    if star.root is None:
        raise ValueError("write the star (Star.write or build_star) before publishing it")
    spark = star.trips_fact.sparkSession
    create = f"CREATE DATABASE IF NOT EXISTS `{database}`"
    if location:
        create += f" LOCATION '{location}'"
    spark.sql(create)
    for name in LOAD_ORDER:
        qualified, path = f"`{database}`.`{name}`", f"{star.root}/{name}"
        if same_layout(spark, database, name):
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            spark.sql(f"REFRESH TABLE {qualified}")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
    frames = [spark.table(f"`{database}`.`{name}`").agg(F.count("*").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in LOAD_ORDER]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def warehouse_build(spark: SparkSession, raw_trips: DataFrame, raw_zones: DataFrame, root: str,
                    database: str | None = None, catalog_location: str | None = None,
                    period: Period | None = None, stamp: dt.datetime | None = None) -> DataFrame:
    """The whole monthly load: stage, build the six tables, run the four
    integrity checks and publish to ``database`` only when nothing is violated.

    Returns (table_name, row_count, violations) for the six tables. A rerun
    rebuilds the same tables (apart from the load stamp); a failed check leaves
    whatever was published before untouched.
    """
    build = build_star(spark, raw_trips, raw_zones, new_build(root), period, stamp)
    counts = build.star.row_counts
    violations = {r["table_name"]: r["violations"] for r in violations_per_table(build.star).collect()}
    rows = [(name, counts[name], int(violations.get(name, 0) or 0)) for name in WAREHOUSE_SCHEMAS]
    if database and all(v == 0 for _, _, v in rows):
        publish_to_catalog(build.star, database, catalog_location).collect()
    return spark.createDataFrame(rows, "table_name string, row_count bigint, violations bigint")


def warehouse_sql(star: Star, sql_text: str) -> DataFrame:
    """Answer SQL text (common table expressions included) over the six tables,
    exposed as temporary views under their own names."""
    star.register_views()
    return star.trips_fact.sparkSession.sql(sql_text)
