"""Helpers shared by the corpus operators: reading, cutting lineage, checked broadcasts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.session import new_run_dir
from tripmart.sources.tables import write_table

# A side of a join is broadcast only when its measured size is below this bound.
MAX_BROADCAST_BYTES = 48 << 20
# What a Python worker is handed at once; it holds several copies of that.
BATCH_BYTES = 8 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Turns A-Z to a-z and every other ASCII character but digits and a-z to a space. The bytes
# of other characters stay, so this works on UTF-8.
PLAIN = bytes(c + 32 if chr(c) in string.ascii_uppercase else c if c >= 128 or chr(c) in string.ascii_lowercase + string.digits
              else 32 for c in range(256))


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    Later steps re-read files that every executor reaches, so a lost executor
    costs no recomputation and an action can be repeated without running the plan again.
    """
    return write_table(df, new_run_dir(df.sparkSession, purpose))


def bound_batches(spark: SparkSession) -> None:
    """From now on, hand the session's Python workers at most BATCH_BYTES of rows at once.

    Batches are otherwise cut by rows, and texts can be long. Results do not depend on it.
    """
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def broadcast_within(df: DataFrame, row_bytes: int | Column,
                     limit: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark a stored ``df`` for broadcast when its rows add up to at most ``limit`` bytes.

    Above the limit it is returned unchanged and the join shuffles instead; the
    result is the same either way.
    """
    size = row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes)
    total = df.agg(F.sum(size.cast("long"))).first()[0] or 0
    return F.broadcast(df) if total <= limit else df


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not use in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def plain_words(text: str) -> list[bytes]:
    """The words of ``text`` in UTF-8, A-Z lower-cased, parted by ASCII characters that are neither letters nor digits."""
    return text.encode().translate(PLAIN).split()
