"""Exact integer arithmetic on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div_nonneg(a: Column, b: Column) -> Column:
    """Integral quotient of non-negative ``a`` by positive ``b``, exact on decimals."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def round_div(n: Column, d: Column) -> Column:
    """``n / d`` rounded to a whole number, halves away from zero, computed exactly.

    Works on ``decimal(38,0)`` so products of large sums cannot overflow; null when ``d`` is
    0 or either side is null. The result is ``decimal(38,0)``.
    """
    n = n.cast("decimal(38,0)")
    d = d.cast("decimal(38,0)")
    sign = (F.signum(n) * F.signum(d)).cast("decimal(38,0)")
    num = (F.abs(n) * 2 + F.abs(d)).cast("decimal(38,0)")
    den = (F.abs(d) * 2).cast("decimal(38,0)")
    return F.when(d == 0, F.lit(None)).otherwise((sign * floor_div_nonneg(num, den)).cast("decimal(38,0)"))
