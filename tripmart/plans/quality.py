"""Data-quality reports over raw deliveries: repeated rows, resent rows and layout drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.columns import align_to_layout
from tripmart.operators.duplicates import duplicate_groups, rows_found_in
from tripmart.schemas import RAW_TRIP_SCHEMA


def duplicate_trip_groups(raw: DataFrame) -> DataFrame:
    """Raw trip rows that occur more than once, with ``copies``."""
    return duplicate_groups(raw, "copies").withColumn("copies", F.col("copies").cast("long"))


def resent_trip_overlap(delivered: DataFrame, later: DataFrame) -> DataFrame:
    """One row: rows of the later file, how many repeat a delivered row, how many are new."""
    reference = align_to_layout(delivered, RAW_TRIP_SCHEMA, lower_names=False)
    probe = align_to_layout(later, RAW_TRIP_SCHEMA, lower_names=False)
    late_rows = probe.agg(F.count("*").alias("late_rows"))
    resent = rows_found_in(probe, reference).agg(F.count("*").alias("resent_rows"))
    return late_rows.crossJoin(resent).select(
        F.col("late_rows").cast("long"), F.col("resent_rows").cast("long"),
        (F.col("late_rows") - F.col("resent_rows")).cast("long").alias("new_rows"))


SCHEMA_CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("expected_type", T.StringType()),
    T.StructField("found_type", T.StringType()),
    T.StructField("present", T.BooleanType()),
    T.StructField("same_case", T.BooleanType()),
    T.StructField("type_matches", T.BooleanType()),
])


def layout_drift(table_name: str, found: T.StructType,
                 expected: T.StructType = RAW_TRIP_SCHEMA) -> list[tuple]:
    """Compare a file's layout with the expected one (names matched ignoring case)."""
    by_lower = {f.name.lower(): f for f in found.fields}
    rows = []
    for f in expected.fields:
        hit = by_lower.get(f.name.lower())
        found_type = hit.dataType.simpleString() if hit else None
        rows.append((table_name, f.name, f.dataType.simpleString(), found_type, hit is not None,
                     bool(hit and hit.name == f.name), found_type == f.dataType.simpleString()))
    known = {f.name.lower() for f in expected.fields}
    for f in found.fields:
        if f.name.lower() not in known:
            rows.append((table_name, f.name, None, f.dataType.simpleString(), True, False, False))
    return rows


def raw_trip_schema_check(spark: SparkSession, files: dict[str, DataFrame]) -> DataFrame:
    """Layout drift of each landed trip file; only file footers (schemas) are read."""
    rows = [r for name, df in files.items() for r in layout_drift(name, df.schema)]
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)
