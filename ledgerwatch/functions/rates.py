"""Percentages and ratios for the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_share(numerator: str | Column, denominator: str | Column, scale: int = 2) -> Column:
    """numerator / denominator of whole numbers, rounded half away from zero to ``scale`` places.

    The quotient is never rounded twice: whole-number division gives the last place. A
    zero or null denominator gives null. The denominator must not be negative.
    """
    whole = lambda c: _col(c).cast("decimal(38,0)")
    num, den = whole(numerator), F.nullif(whole(denominator), F.lit(0).cast("decimal(38,0)"))
    units = F.floor(F.try_divide(F.abs(num) * F.lit(2 * 10**scale) + den, den * 2))
    # The decimal quotient itself may be rounded up to a whole number; then it is one too many.
    units = units - F.when(units * den * 2 > F.abs(num) * F.lit(2 * 10**scale) + den, 1).otherwise(0)
    return F.signum(num).cast("decimal(1,0)") * units / F.lit(10**scale)


def pct(numerator: str | Column, denominator: str | Column, scale: int = 2) -> Column:
    """numerator / denominator * 100, rounded half-up, as decimal(7,2).

    Both are whole numbers; a zero or null denominator gives null.
    """
    return rounded_share(_col(numerator) * 100, denominator, scale).cast("decimal(7,2)")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; null when the denominator is zero."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
