"""Exact money arithmetic.

Money is decimal(12,2), line amounts decimal(14,2) and sums decimal(38,2).
Averages round once, half away from zero, using integer arithmetic on cents so
that no intermediate decimal rounding can shift the last cent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_product(quantity: Column | str, price: Column | str) -> Column:
    """quantity × price with each NULL counted as 0, at full precision."""
    q = F.coalesce(_col(quantity), F.lit(0))
    p = F.coalesce(_col(price), F.lit(0).cast("decimal(12,2)"))
    return q * p


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """quantity × price with each NULL counted as 0, as decimal(14,2)."""
    return exact_product(quantity, price).cast("decimal(14,2)")


def sum_money(c: Column | str) -> Column:
    """Exact sum widened to decimal(38,2)."""
    return F.sum(_col(c)).cast("decimal(38,2)")


def ratio_to_cents(total: Column | str, n: Column | str, precision: int = 14) -> Column:
    """total / n rounded to cents, half away from zero; NULL when n is 0.

    With T = |total| and the count n, the rounded value is
    floor((2T + n/100) / (2n/100)) cents.  The floor is taken exactly as
    (x - x mod y) with x = 2T + n/100 and y = 2n/100, which is a whole
    multiple of y, so dividing it by 2n is exact: no intermediate decimal
    rounding can move the last cent.  Exact for |total| below 10^31.
    """
    t = _col(total)
    cnt = _col(n).cast("decimal(20,0)")
    x = (F.abs(t).cast("decimal(38,2)") * 2 + cnt * F.lit(0.01).cast("decimal(3,2)"))
    y = cnt * F.lit(0.02).cast("decimal(3,2)")
    r = (x - F.pmod(x, y)) / (cnt * 2)
    signed = F.when(t < 0, -r).otherwise(r)
    return F.when(cnt != 0, signed.cast(f"decimal({precision},2)"))
