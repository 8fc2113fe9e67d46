"""Whole-row duplicates within a table and repeats across deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.lookups import bounded_broadcast

# Distinct row hashes of the smaller side are broadcast up to this many.
MAX_BROADCAST_HASHES = 20_000_000
# The columns of a row's digest.
DIGEST = ["digest_high", "digest_low"]


def duplicate_groups(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """One row per distinct whole row occurring at least twice, with its count.

    Equality treats NULLs as equal and compares doubles by value. Most rows are
    unique, so grouping whole rows would shuffle the entire table. Instead a
    64-bit hash of each row is counted first (a shuffle of 16 bytes a row, with
    map-side combining, so one row repeated across a third of the table costs
    one record per task); only rows whose hash occurs more than once are then
    grouped exactly on all columns. Equal rows always share a hash, so nothing
    is missed; hash collisions are removed by the exact grouping.
    """
    cols = df.columns
    hashed = df.withColumn("_h", _row_hash(df))
    repeated = (hashed.groupBy("_h").agg(F.count("*").alias("_n"))
                .where(F.col("_n") > 1).select("_h").checkpoint())
    candidates = hashed.join(bounded_broadcast(repeated, MAX_BROADCAST_HASHES), "_h", "left_semi")
    return (candidates.groupBy(*[F.col(f"`{c}`") for c in cols])
            .agg(F.count("*").alias(count_col))
            .where(F.col(count_col) > 1))


def _hashable(df: DataFrame, name: str) -> F.Column:
    """A column normalised so that values equal by value hash equally
    (-0.0 and 0.0, and every NaN, are one value each for doubles)."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
    return c


def _row_hash(df: DataFrame) -> F.Column:
    return F.xxhash64(*[_hashable(df, c) for c in df.columns if c != "_h"])


def row_digest(df: DataFrame) -> dict[str, F.Column]:
    """A 128-bit digest of a whole row as two whole numbers, to recognise it later without its columns.

    Rows equal by value, NULLs included, have equal digests. Spark's hash passes over NULLs,
    so which columns are NULL is hashed as well.
    """
    values = [_hashable(df, c) for c in df.columns] + [F.col(f"`{c}`").isNull() for c in df.columns]
    return {name: F.xxhash64(F.lit(name), *values) for name in DIGEST}


def rows_found_in(probe: DataFrame, reference: DataFrame, negate: bool = False) -> DataFrame:
    """Rows of ``probe`` equal (NULL-safe, all columns) to some row of ``reference``,
    or with ``negate`` the rows equal to none.

    Both sides must have the same column names and types. The reference side,
    usually much larger, is first narrowed to rows whose 64-bit hash occurs
    among the probe's row hashes (a broadcast semi-join when the probe's hash
    set is small enough), so only candidates take part in the exact,
    column-by-column comparison.
    """
    cols = probe.columns
    probe_hashes = probe.select(_row_hash(probe).alias("_h")).distinct().checkpoint()
    candidates = (reference.withColumn("_h", _row_hash(reference))
                  .join(bounded_broadcast(probe_hashes, MAX_BROADCAST_HASHES), "_h", "left_semi"))
    keyed_probe = probe.withColumn("_h", _row_hash(probe))
    cond = reduce(lambda a, b: a & b,
                  [keyed_probe[f"`{c}`"].eqNullSafe(candidates[f"`{c}`"]) for c in cols],
                  keyed_probe["_h"] == candidates["_h"])
    return keyed_probe.join(candidates, cond, "left_anti" if negate else "left_semi").drop("_h")
