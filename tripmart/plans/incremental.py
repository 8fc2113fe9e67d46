"""Append a later trip file to a built warehouse without renumbering it.

The later file is cleaned for the warehouse's existing month, its new seconds
are merged into ``time_dim`` (existing ids kept, new ids after the maximum),
and its trips are appended to ``trips_fact`` with ids after the current
maximum. Both tables grow in place by appended files; nothing is rewritten.

A small log beside the warehouse records each applied file. Before either table is
touched, the file's cleaned trips and its new seconds are written aside with their
ids fixed, and a *pending* entry names them; a *done* entry follows the appends. A rerun
after a stop takes up the pending entry and appends only the ids that are still
missing, so every row arrives once and ids stay dense.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.cleaning import load_time
from tripmart.operators.keys import ids_by_file_position
from tripmart.operators.period import Period
from tripmart.plans.dimensions import time_dim_upsert
from tripmart.plans.facts import fact_rows
from tripmart.plans.staging import stage_trips
from tripmart.schemas import TIME_DIM_SCHEMA, TRIPS_FACT_SCHEMA
from tripmart.sources.tables import read_table, write_table

LOG = "_applied_files"


@dataclasses.dataclass(frozen=True)
class AppendResult:
    applied: bool
    time_dim: DataFrame
    trips_fact: DataFrame


def _log(spark: SparkSession, warehouse: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{warehouse}/{LOG}")
    except AnalysisException:
        return None


def _entries(spark: SparkSession, warehouse: str, file_key: str) -> dict[str, Row]:
    """The file's log entries by status; the first pending one counts."""
    log = _log(spark, warehouse)
    rows = [] if log is None else log.where(F.col("file_key") == file_key).orderBy(F.col("at").desc()).collect()
    return {r.status: r for r in rows}


def _record(spark: SparkSession, warehouse: str, file_key: str, status: str, first_trip_id: int, attempt: str) -> None:
    row = [(file_key, status, first_trip_id, attempt, dt.datetime.now())]
    (spark.createDataFrame(row, "file_key string, status string, first_trip_id long, attempt string, at timestamp")
     .write.mode("append").parquet(f"{warehouse}/{LOG}"))


def _append_missing(rows: DataFrame, path: str, key: str) -> None:
    """Append the rows whose key the table at ``path`` lacks."""
    first = rows.agg(F.min(key)).first()[0]
    if first is not None:
        there = read_table(rows.sparkSession, path).where(F.col(key) >= first).select(key)
        rows.join(there, key, "left_anti").select(*rows.columns).write.mode("append").parquet(path)


def append_trip_file(spark: SparkSession, warehouse: str, later_raw: DataFrame, file_key: str,
                     period: Period, staging_path: str, stamp: dt.datetime | None = None) -> AppendResult:
    """Apply one later trip file to the warehouse under ``warehouse`` (tables
    ``time_dim``, ``location_dim`` and ``trips_fact``).

    ``later_raw`` must already be aligned to the raw trip layout; ``file_key``
    identifies the file in the applied-files log; each attempt writes the
    file's cleaned rows to a new folder below ``staging_path`` (their positions
    there number the new trips).
    """
    time_path, fact_path = f"{warehouse}/time_dim", f"{warehouse}/trips_fact"
    entries = _entries(spark, warehouse, file_key)
    if "done" in entries:
        return AppendResult(False, read_table(spark, time_path), read_table(spark, fact_path))

    if "pending" in entries:
        attempt, first_id = entries["pending"].attempt, entries["pending"].first_trip_id
    else:
        attempt = f"{staging_path}/attempt-{uuid.uuid4().hex[:12]}"
        _, staged = stage_trips(later_raw, f"{attempt}/trips", period, stamp or load_time())
        existing = read_table(spark, time_path)
        new_seconds = time_dim_upsert(existing, staged).join(existing.select("time_id"), "time_id", "left_anti")
        write_table(new_seconds.select([F.col(f.name) for f in TIME_DIM_SCHEMA.fields]), f"{attempt}/seconds")
        first_id = read_table(spark, fact_path).agg(F.coalesce(F.max("trip_id") + 1, F.lit(0))).first()[0]
        _record(spark, warehouse, file_key, "pending", first_id, attempt)

    _append_missing(read_table(spark, f"{attempt}/seconds"), time_path, "time_id")
    time_dim = read_table(spark, time_path)
    numbered = ids_by_file_position(read_table(spark, f"{attempt}/trips"), "trip_id", start=first_id)
    new_rows = fact_rows(numbered, time_dim, read_table(spark, f"{warehouse}/location_dim"))
    _append_missing(new_rows.select([F.col(f.name) for f in TRIPS_FACT_SCHEMA.fields]), fact_path, "trip_id")
    _record(spark, warehouse, file_key, "done", first_id, attempt)
    return AppendResult(True, time_dim, read_table(spark, fact_path))
