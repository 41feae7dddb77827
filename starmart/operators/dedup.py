"""First and last row per key under an explicit order.

Spark rows have no arrival order, so "first" and "last" always take order
columns; remaining ties break on the other columns.  The reduction is an
aggregate (``min``/``max`` of a struct), which Spark combines map-side before
the shuffle: a key holding a third of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    # Struct comparison is field by field with NULL lowest: order columns first,
    # then the remaining columns in table order as tie breakers.
    packed = F.struct(*[F.col(c) for c in [*order, *rest]]).alias("_row")
    reduced = df.groupBy(*keys).agg(agg(packed).alias("_row"))
    return reduced.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in [*order, *rest]]) \
        .select(*df.columns)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order``, then by the other columns in
    table order, NULL lowest."""
    return _pick(df, keys, order, F.max)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by ``order``, then by the other columns in
    table order, NULL lowest."""
    return _pick(df, keys, order, F.min)
