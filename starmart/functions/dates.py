"""Calendar expressions: yyyyMMdd keys, date parts and English names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: str | Column) -> Column:
    """The date as a yyyyMMdd integer (2025-01-01 -> 20250101)."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday_mon0(c: str | Column) -> Column:
    """Day of the week with Monday 0 and Sunday 6."""
    return F.weekday(_col(c))


def month_name(c: str | Column) -> Column:
    """Full English month name ('January')."""
    return F.date_format(_col(c), "MMMM")


def weekday_name(c: str | Column) -> Column:
    """Full English weekday name ('Wednesday')."""
    return F.date_format(_col(c), "EEEE")
