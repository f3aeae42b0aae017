"""Exact rounding helpers for report ratios.

SQL reports round exact decimals half up; dashboard tables round doubles half to
even. Ratios of counts are rounded half up with integer arithmetic, which is
exact for any table size, rather than through a double or a scale-6 decimal
quotient that can round twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up(numerator, denominator, places: int = 2, factor: int = 100) -> Column:
    """``round(factor * numerator / denominator, places)`` half up, for non-negative inputs.

    Computed as ``floor((2 * factor * 10^places * num + den) / (2 * den)) / 10^places``
    with 64-bit integers (ANSI mode raises rather than wraps on overflow).
    NULL when the denominator is 0 or NULL.
    """
    scale = 10**places
    num = _col(numerator).cast("long")
    den = _col(denominator).cast("long")
    a = num * F.lit(2 * factor * scale) + den
    b = den * F.lit(2)
    q = (a - a % b) / b  # exact: a - a % b is a multiple of b below 2^53
    return F.when(den > 0, q / F.lit(float(scale)))


def mean_half_up(total, count, places: int) -> Column:
    """Mean ``total / count`` rounded half up; NULL over no rows."""
    return ratio_half_up(total, count, places=places, factor=1)


def round_half_even(c, places: int) -> Column:
    """Round a double the way pandas does: ``rint(x * 10^p) / 10^p``."""
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def pct(numerator, denominator) -> Column:
    """Unrounded percentage as a double; NULL when the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double") * F.lit(100.0), _col(denominator).cast("double"))


def whole_number(name: str) -> Column:
    """A whole number, exact over the whole bigint range; text such as '3.0' is read through a double."""
    return F.coalesce(F.col(name).try_cast("long"), F.col(name).try_cast("double").try_cast("long"))
