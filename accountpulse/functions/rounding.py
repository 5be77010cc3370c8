"""Exact half-up rounding of ratios.

Published means are exact ratios rounded half up (``0.15 -> 0.2``). Rounding a
double cannot promise that, so these helpers keep the numerator and denominator
as exact integers (wide decimals) and round with integer floor division. The
only floating-point step is the final division by a power of ten, which yields
the double nearest to the rounded decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WIDE = T.DecimalType(38, 0)


def floor_div(num: Column, den: Column) -> Column:
    """Integer floor of ``num / den`` for integral ``num`` and ``den > 0``, exactly."""
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    # n - pmod(n, d) is a multiple of d, so the decimal quotient is an exact integer.
    return ((n - F.pmod(n, d)) / d).cast(T.LongType())


def round_half_up_ratio(num: Column, den: Column, digits: int, scale: int = 0) -> Column:
    """``num / den`` rounded half up to ``digits`` decimals, as a double; null unless ``den > 0``.

    ``num`` is exact with at most ``scale`` decimals (an integer by default) and
    ``den`` is a positive integer count.
    """
    factor = 10**scale
    n = (num.cast(T.DecimalType(38, scale)) * F.lit(factor)).cast(_WIDE)
    d = den.cast(_WIDE) * F.lit(factor)
    q = floor_div(n * F.lit(2 * 10**digits) + d, d * F.lit(2))
    return F.when(den > 0, q.cast(T.DoubleType()) / F.lit(float(10**digits)))


def scaled_int(value: Column, digits: int) -> Column:
    """A double that holds a ``digits``-decimal value, as the exact integer ``value * 10**digits``."""
    return F.round(value * F.lit(float(10**digits))).cast(T.LongType())
