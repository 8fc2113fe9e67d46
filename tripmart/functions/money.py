"""Exact money arithmetic.

Amounts arrive as doubles holding at most two decimals. Summing doubles gives
results that depend on partition order, so every money aggregate here sums whole
cents as integers and rounds ratios with integer arithmetic, halves away from
zero. The same formulas give identical results in any SQL engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def cents(amount: Column) -> Column:
    """A two-decimal amount as whole hundredths (long); NULL for NaN."""
    return F.round(F.nanvl(amount, F.lit(None).cast("double")) * 100).cast("long")


def hundredths_to_decimal(hundredths: Column) -> Column:
    """Whole hundredths as a two-place decimal."""
    return (hundredths.cast("decimal(38,0)") / 100).cast(MONEY)


def rounded_ratio(numerator_hundredths: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded to two places, halves away from zero.

    The numerator is in hundredths, so the result in hundredths is
    ``sign(n) * ((2|n| + d) div 2d)``. Computed on decimal(38,0) so that
    large sums cannot overflow; NULL when the denominator is 0 or NULL.
    """
    n = numerator_hundredths.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    magnitude = _floor_div(F.abs(n) * 2 + d, d * 2)
    hundredths = F.when(d > 0, F.when(n < 0, -magnitude).otherwise(magnitude))
    return hundredths_to_decimal(hundredths)


def currency_text(amount: Column) -> Column:
    """Two-place amount as text: ``$1,234.50``, ``$.50``, ``$-5.00``.

    A dollar sign, a minus sign when negative, the whole part grouped by
    thousands with no leading zero, a point and two decimals.
    """
    value = amount.cast(MONEY)
    hundredths = F.abs(value * 100).cast("decimal(38,0)")
    whole = _floor_div(hundredths, F.lit(100))
    frac = (hundredths % 100).cast("int")
    whole_text = F.when(whole == 0, F.lit("")).otherwise(F.call_function("format_number", whole, F.lit("#,###")))
    return F.concat(
        F.lit("$"),
        F.when(value < 0, F.lit("-")).otherwise(F.lit("")),
        whole_text,
        F.lit("."),
        F.lpad(frac.cast("string"), 2, "0"),
    )


def _floor_div(a: Column, b: Column) -> Column:
    """Exact integer division of a non-negative decimal by a positive one.

    Decimal ``/`` keeps only six fractional digits, so its floor can be off by
    one for large divisors; subtracting the remainder first makes it exact.
    """
    return ((a - a % b) / b).cast("decimal(38,0)")
