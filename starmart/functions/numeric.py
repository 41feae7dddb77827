"""Ratios and range checks that stay exact under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHORT_MIN, SHORT_MAX = -32768, 32767
BYTE_MAX = 127


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_half_up(num: str | Column, den: str | Column, precision: int = 6) -> Column:
    """100 * num / den rounded half away from zero to 2 decimals, as a decimal.

    Integer arithmetic gives the exact rational result, so no binary float or
    intermediate decimal rounding can move a tie (1 of 32 gives 3.13).  A zero
    or NULL denominator gives NULL.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    a = F.abs(n * F.lit(10000))
    b = F.abs(d)
    q = F.call_function("div", a, b)
    r = a % b
    cents = (q + F.when(F.lit(2) * r >= b, 1).otherwise(0)) * (F.signum(n) * F.signum(d)).cast("long")
    value = cents.cast("decimal(38,0)") / F.lit(100)
    return F.when(b == 0, F.lit(None)).otherwise(value).cast(f"decimal({precision},2)")


def fits_short(c: str | Column) -> Column:
    """True when the value fits a SMALLINT column; NULL fits."""
    v = _col(c)
    return v.isNull() | v.between(SHORT_MIN, SHORT_MAX)

