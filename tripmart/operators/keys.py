"""Dense surrogate keys (0 .. n-1) without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition, and ``monotonically_increasing_id`` leaves gaps. Both key builders
here count rows per *bucket*, turn the small count table into running offsets
and add a position inside the bucket:

* ``ids_by_file_position``: the bucket is a file of a written table and the
  position is the row's index inside that file, so no row is shuffled at all.
* ``ids_by_bucket_order``: the bucket is a caller-chosen coarse key whose groups
  are bounded (for example the clock hour of a distinct second: at most 3,600
  rows), and the position is a ``row_number()`` inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.lookups import bounded_broadcast

# The per-bucket offset table is broadcast when it has at most this many rows.
MAX_BROADCAST_BUCKETS = 200_000


def _offsets(counts: DataFrame, order: list[str], start: Column) -> DataFrame:
    """Turn per-bucket counts into the id of each bucket's first row.

    The window has no partition key, but it runs over the count table, which
    has one row per bucket (files or hours), never one row per record.
    """
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("_offset", start + F.sum("_n").over(w) - F.col("_n")).drop("_n")


def ids_by_file_position(df: DataFrame, id_col: str, start: int | Column = 0) -> DataFrame:
    """Number the rows of a Parquet-backed DataFrame densely in file order.

    ``df`` must scan written Parquet files directly (no shuffle in between), so
    that ``_metadata.file_path`` and ``_metadata.row_index`` are stable under
    task retries. Ids follow (file path, row index) and start at ``start``.
    """
    start_col = start if isinstance(start, Column) else F.lit(start).cast("long")
    located = df.select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.row_index").alias("_row"))
    counts = located.groupBy("_file").agg(F.count("*").alias("_n"))
    offsets = _offsets(counts, ["_file"], start_col)
    offsets = bounded_broadcast(offsets, MAX_BROADCAST_BUCKETS)
    return (located.join(offsets, "_file", "inner")
            .withColumn(id_col, (F.col("_offset") + F.col("_row")).cast("long"))
            .drop("_file", "_row", "_offset"))


def ids_by_bucket_order(df: DataFrame, id_col: str, bucket_cols: list[str],
                        order_cols: list[str], start: int | Column = 0) -> DataFrame:
    """Number rows densely in (bucket, order) order.

    Each bucket must hold a bounded number of rows: the row number inside it is
    computed in one task. Rows must be unique on ``bucket_cols + order_cols``
    for the numbering to be deterministic.
    """
    start_col = start if isinstance(start, Column) else F.lit(start).cast("long")
    counts = df.groupBy(*bucket_cols).agg(F.count("*").alias("_n"))
    offsets = bounded_broadcast(_offsets(counts, bucket_cols, start_col), MAX_BROADCAST_BUCKETS)
    within = Window.partitionBy(*bucket_cols).orderBy(*order_cols)
    return (df.withColumn("_pos", F.row_number().over(within))
            .join(offsets, bucket_cols, "inner")
            .withColumn(id_col, (F.col("_offset") + F.col("_pos") - 1).cast("long"))
            .drop("_pos", "_offset"))
