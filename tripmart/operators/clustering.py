"""Order rows along a space-filling curve, so that a filter on any of several columns skips files."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUANTILE_ERROR = 0.001


def interleaved(ranks: list[Column], bits: int) -> Column:
    """One number that takes a bit of each rank in turn, the highest bits first."""
    places = [F.shiftleft(F.shiftright(rank, bit).bitwiseAND(1).cast("long"), bit * len(ranks) + len(ranks) - 1 - k)
              for bit in range(bits) for k, rank in enumerate(ranks)]
    return reduce(add, places)


def with_curve_position(df: DataFrame, columns: list[str], name: str, bits: int = 8) -> DataFrame:
    """Add column ``name``: the row's place on a Z-order curve over the numeric ``columns``.

    A value counts by its rank among ``2 ** bits`` quantiles, so frequent values take as
    much of the curve as they have rows. NULL ranks lowest. Only the quantiles reach the driver.
    """
    steps = 1 << bits
    quantiles = df.approxQuantile(columns, [k / steps for k in range(1, steps)], QUANTILE_ERROR)
    ranks, added = [], []
    for k, (column, cuts) in enumerate(zip(columns, quantiles)):
        distinct = sorted(set(cuts))
        if not distinct:  # no row, or NULL in all of them
            ranks.append(F.lit(0))
            continue
        value, bucket = f"{name}_value_{k}", f"{name}_bucket_{k}"
        split = Bucketizer(splits=[-float("inf"), *distinct, float("inf")], inputCol=value, outputCol=bucket, handleInvalid="keep")
        df = split.transform(df.withColumn(value, F.coalesce(F.col(column).cast("double"), F.lit(-float("inf")))))
        first_rank = F.array(F.lit(0), *(F.lit(cuts.index(cut) + 1) for cut in distinct), F.lit(steps - 1))
        ranks.append(F.get(first_rank, F.col(bucket).cast("int")))
        added += [value, bucket]
    return df.withColumn(name, interleaved(ranks, bits)).drop(*added)
