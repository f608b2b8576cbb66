"""Exact rounding of ratios and means.

Percentages and means of the indicators are rounded half away from zero, as a
SQL ``round`` on a numeric does.  Rounding a double would turn an exact tie such
as 12.25 into 12.2 or 12.3 depending on its binary form, so these helpers stay in
integer arithmetic: for ``n >= 0`` and ``d > 0``

    round_half_up(n / d, k) = (2 * 10^k * n + d) div (2 * d) / 10^k

which is exact for every pair of integers that fits in 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncated toward zero (SQL ``div``); null when ``b`` is 0."""
    return F.when(b != 0, F.call_function("div", a, b))


def ratio(n: Column, d: Column) -> Column:
    """``n / d`` as a double, null when ``d`` is 0 or null."""
    return F.try_divide(n.cast("double"), d.cast("double"))


def half_up_share(n: Column, d: Column, digits: int, scale: int = 100) -> Column:
    """``n / d * scale`` rounded half up at ``digits`` decimals, for counts ``n >= 0``, ``d > 0``."""
    factor = 10 ** digits
    num = F.lit(2 * factor * scale) * n.cast("long") + d.cast("long")
    return (int_div(num, F.lit(2) * d.cast("long")).cast("double") / F.lit(float(factor)))


def half_up_mean(total: Column, count: Column, digits: int) -> Column:
    """``total / count`` rounded half away from zero at ``digits`` decimals.

    ``total`` is an integer sum (it may be negative), ``count`` a positive count;
    the result is null when ``count`` is 0 or null.
    """
    factor = 10 ** digits
    total = total.cast("long")
    count = count.cast("long")
    magnitude = int_div(F.lit(2 * factor) * F.abs(total) + count, F.lit(2) * count)
    return (F.signum(total) * magnitude.cast("double") / F.lit(float(factor)))
