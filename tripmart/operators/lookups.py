"""Joins against dimension-sized tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A time dimension of one month has at most 33 days x 86,400 seconds of rows;
# the zone and code lists have a few hundred. Both fit a broadcast comfortably.
MAX_BROADCAST_ROWS = 4_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Counting is an action over the (small, usually written) table; above the
    bound the DataFrame is returned unchanged and the optimizer plans a shuffle
    join instead, which adaptive execution may still turn into a broadcast.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df


def known_keys(dim: DataFrame, key: str) -> DataFrame:
    """The distinct non-NULL keys of a dimension as ``_key``, broadcast behind a size
    check: computed once, it can serve several lookups of the same dimension."""
    keys = dim.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    return bounded_broadcast(keys)


def lookup_key(df: DataFrame, column: str, keys: DataFrame, out: str) -> DataFrame:
    """Add ``out``: ``df[column]`` when ``keys`` (from :func:`known_keys`) lists it, else NULL.

    Keys are distinct, so a key listed twice in the dimension does not duplicate rows.
    """
    known = keys.select(F.col("_key").alias(out))
    return df.join(known, df[column] == known[out], "left")
