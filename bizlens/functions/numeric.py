"""Exact ratios, percents and rounding.

Spark's ``/`` already returns a fractional result, so nothing is truncated by
accident; the helpers add the null-on-zero-denominator rule and a rounding
that is exact for integer inputs (half away from zero on the true quotient,
not on its nearest double).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """``num / den`` as double; null when ``den`` is 0 or null."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(d != 0, n / d)


def pct(num, den) -> Column:
    """``100 * num / den`` as double; null when ``den`` is 0 or null."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(d != 0, n * 100.0 / d)


def round_ratio_half_up(num, den, scale: int = 0) -> Column:
    """Integer ``num / den`` rounded half away from zero to ``scale`` places.

    Computed in integer arithmetic, ``(2 * |n| * 10^s + |d|) div (2 * |d|)``,
    so ties are decided on the exact quotient. The result is a decimal with
    ``scale`` places (a bigint when ``scale`` is 0); null when ``den`` is 0.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    factor = F.lit(10 ** scale).cast("decimal(38,0)")
    magnitude = F.call_function("div", F.abs(n) * 2 * factor + F.abs(d), F.nullif(F.abs(d) * 2, F.lit(0)))
    signed = F.when(F.signum(n) * F.signum(d) < 0, -magnitude).otherwise(magnitude)
    if scale == 0:
        value = signed.cast(T.LongType())
    else:
        value = (signed.cast(T.DecimalType(38, 0)) / factor).cast(T.DecimalType(18, scale))
    return F.when(d != 0, value)


def points(amount, rate, rules: Sequence[tuple[Column, int]] = ()) -> Column:
    """``amount * rate``, times the multiplier of the first of ``rules`` whose condition holds; they don't stack."""
    multiplier = F.lit(1)
    for condition, times in reversed(rules):
        multiplier = F.when(condition, F.lit(times)).otherwise(multiplier)
    return _col(amount) * F.lit(rate) * multiplier


def money(c, scale: int = 2, precision: int = 18) -> Column:
    """Cast to an exact decimal money type (default ``decimal(18,2)``)."""
    return _col(c).cast(T.DecimalType(precision, scale))
