"""Rates, percentages and exact rounding.

Report percentages round half away from zero.  Doing that on doubles is
unreliable (0.285 is stored below itself), so rounded percentages are computed
from the integer counts: ``round(scale * num / den, d)`` becomes an exact
integer division of 64-bit numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str) -> Column:
    """Unrounded ``num / den`` as a double; null when ``den`` is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def integral_div(a: Column, b: Column) -> Column:
    """``a div b`` for a non-negative long ``a`` and positive long ``b``."""
    return F.try_divide(a - F.pmod(a, b), b).cast("long")


def rounded_ratio(num: Column | str, den: Column | str, scale: int = 100, decimals: int = 1) -> Column:
    """``scale * num / den`` rounded half away from zero to ``decimals`` places.

    ``num`` and ``den`` are non-negative counts; the result is null when
    ``den`` is 0.  With ``m = scale * 10**decimals`` the rounded value is
    ``(2*m*num + den) div (2*den) / 10**decimals``.
    """
    n, d = _col(num).cast("long"), _col(den).cast("long")
    m = scale * 10**decimals
    units = integral_div(F.lit(2 * m) * n + d, F.lit(2) * d)
    return F.when(d > 0, units / F.lit(float(10**decimals)))


def rounded_mean(total: Column | str, count: Column | str) -> Column:
    """``total / count`` rounded half away from zero to a whole number, as a double.

    ``total`` may be negative; the result is null when ``count`` is 0.
    """
    s, c = _col(total).cast("long"), _col(count).cast("long")
    magnitude = integral_div(F.lit(2) * F.abs(s) + c, F.lit(2) * c)
    return F.when(c > 0, (F.signum(s) * magnitude).cast("double"))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true; null and false do not count."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def flag(cond: Column) -> Column:
    """0/1 integer indicator; a null condition gives 0."""
    return F.when(cond, 1).otherwise(0)
