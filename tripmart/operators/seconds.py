"""Time ids of many months from a small table, so that trips are never shuffled to get them.

The seconds of a time dimension that one load numbered in order are kept as blocks of 64: the
first id in the block and one bit for each second that has a row. A second's id is the
first id plus the number of bits before its own, and the way back counts bits likewise. A
year needs half a million blocks where the dimension has up to 32 million rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.calendar import seconds_between
from tripmart.operators.lookups import bounded_broadcast

BLOCKS = "block long, first_id long, bits long"
EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
# From 1900, before any trip: after it, dropping a fraction always rounds down. Spark subtracts
# times more than 292 years apart many times slower.
SECONDS_TO_1970 = 2_208_988_800


def epoch_second(ts: Column) -> Column:
    """The second a wall-clock time falls in, counted from 1970 and negative before."""
    return seconds_between(F.expr("timestamp_ntz'1900-01-01 00:00:00'"), ts) - SECONDS_TO_1970


def time_of_epoch_second(at: Column) -> Column:
    """The wall-clock time of a second counted from 1970."""
    return F.expr(EPOCH) + F.expr("interval '1' second") * at


def second_blocks(seconds: DataFrame) -> DataFrame:
    """The blocks of ``seconds`` (ts, time_id), whose ids must be dense and chronological."""
    return blocks_of(seconds.select("time_id", epoch_second(F.col("ts")).alias("at")))


def blocks_of(at: DataFrame) -> DataFrame:
    """Like :func:`second_blocks`, for seconds counted from 1970 (at, time_id)."""
    return (at.selectExpr("time_id", "at div 64 AS block", "shiftleft(1L, cast(at % 64 AS int)) AS bit")
            .groupBy("block").agg(F.min("time_id").alias("first_id"), F.bit_or("bit").alias("bits")))


def attach_second_ids(df: DataFrame, blocks: DataFrame, ids: dict[str, str]) -> DataFrame:
    """Add the id of each time column: ``ids`` maps new columns to time columns.

    ``blocks`` may come from several loads, each with seconds that no other has, so a time
    meets one block at most. A time that is NULL or has no row in any of them gets NULL.
    """
    lookup = bounded_broadcast(blocks.selectExpr("block AS _block", "first_id AS _first", "bits AS _bits"))
    for out, time in ids.items():
        timed = df.withColumn("_at", epoch_second(F.col(time))).selectExpr("*", "cast(_at % 64 AS int) AS _place")
        joined = timed.join(lookup, F.expr("_at div 64 = _block AND (shiftright(_bits, _place) & 1L) = 1L"), "left")
        df = joined.withColumn(out, F.expr("_first + bit_count(_bits & ~shiftleft(-1L, _place))")).select(*df.columns, out)
    return df


def attach_seconds(df: DataFrame, blocks: DataFrame, times: dict[str, str]) -> DataFrame:
    """Add the second of each id column: ``times`` maps new columns to id columns."""
    # The places of a block's seconds are listed once per block, so a trip only picks one by its id.
    places = "transform(filter(sequence(0, 63), p -> (shiftright(bits, p) & 1L) = 1L), p -> cast(p AS tinyint)) AS _places"
    start = f"{EPOCH} + make_dt_interval(0, 0, 0, block * 64) AS _start"
    spread = blocks.selectExpr("first_id AS _first", "first_id + bit_count(bits) - 1 AS _last", start, places)
    lookup = bounded_broadcast(spread.selectExpr("*", "explode(sequence(_first div 64, _last div 64)) AS _ids"))
    for out, time_id in times.items():
        joined = df.join(lookup, F.expr(f"`{time_id}` div 64 = _ids AND `{time_id}` BETWEEN _first AND _last"), "left")
        second = F.expr(f"_start + interval '1' second * get(_places, cast(`{time_id}` - _first AS int))")
        df = joined.withColumn(out, second).select(*df.columns, out)
    return df
