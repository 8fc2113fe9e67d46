"""Raw trip and zone readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.columns import align_to_layout
from tripmart.schemas import RAW_TRIP_SCHEMA, RAW_ZONE_SCHEMA


def read_trip_file(spark: SparkSession, path: str, align: bool = False) -> DataFrame:
    """Scan a raw trip Parquet file or folder.

    With ``align`` the file's columns are matched to the raw layout ignoring
    case and cast to its types, which absorbs later deliveries whose names were
    lower-cased or whose whole-number columns were written as doubles.
    """
    df = spark.read.parquet(path)
    return align_to_layout(df, RAW_TRIP_SCHEMA, lower_names=False) if align else df


def read_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """Scan the zone reference list stored as Parquet."""
    return spark.read.parquet(path)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone reference list from CSV with a header and an explicit schema.

    Values are read as text as they are; the cleaning step decides which tokens
    mean "missing", so a quoted empty string and ``N/A`` are not confused here.
    """
    return spark.read.schema(RAW_ZONE_SCHEMA).option("header", True).csv(path)
