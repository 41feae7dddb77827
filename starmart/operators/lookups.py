"""Dimension lookups that never multiply fact rows.

A dimension side is reduced to one row per lookup key first.  It is broadcast
only if the plan proves it small; otherwise the join stays a shuffle join, which
AQE turns into a broadcast once the real size is known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTE_LIMIT = 16 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (an upper bound for scans, filters
    and aggregates of files; very large when unknown)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def sized_broadcast(dim: DataFrame, byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``F.broadcast(dim)`` when its size estimate is within the limit, else ``dim``."""
    return F.broadcast(dim) if estimated_bytes(dim) <= byte_limit else dim


def normalized_dimension(dim: DataFrame, label: str, key: str, norm) -> DataFrame:
    """One row per normal form of ``label``: the greatest key wins."""
    return dim.where(F.col(label).isNotNull()) \
        .groupBy(norm(F.col(label)).alias("_norm")).agg(F.max(key).alias(key))


def frequent_keys(rows: DataFrame, key: str, share: float) -> DataFrame:
    """The values of ``key`` that over ``share`` of the rows have.

    Rows are first counted by a hash of their key, so that a bounded number of counts
    passes the shuffle; keys are counted only where a hash has rows enough.
    """
    enough = F.col("_n") > share * rows.agg(F.count("*")).scalar()
    hashed = rows.where(F.col(key).isNotNull()).select(key, F.pmod(F.hash(key), F.lit(int(16 / share))).alias("_hash"))
    crowded = hashed.groupBy("_hash").agg(F.count("*").alias("_n")).where(enough).select("_hash")
    return hashed.join(F.broadcast(crowded), "_hash", "left_semi").groupBy(key).agg(F.count("*").alias("_n")).where(enough).select(key)


def lookup_skewed(rows: DataFrame, dim: DataFrame, key: str, values: Sequence[str], row_id: str, hot_share: float = 0.001,
                  counted: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``values`` of the member of equal ``key``, NULL without one.

    For dimensions too large to broadcast.  Keys with over ``hot_share`` of the rows
    number 1 / hot_share at most, so their members are broadcast.  Their rows, and
    those without a key, then pass the shuffle under keys of their own, spread by
    ``row_id``.  ``dim`` holds each key once; ``row_id`` is a column of ``rows``.
    Frequent keys are counted in ``counted``: give the table that ``rows`` come from
    if they are the result of joins, which would run again for the counts.
    """
    hot = frequent_keys(rows if counted is None else counted, key, hot_share)
    members = dim.join(F.broadcast(hot), key, "left_semi").select(key, F.struct(*values).alias("_hot"))
    marked = rows.join(F.broadcast(members), key, "left")
    settled = F.col("_hot").isNotNull() | F.col(key).isNull()
    marked = marked.withColumn("_key", F.when(settled, F.concat(F.lit("\u0000"), F.coalesce(row_id, F.lit("")))).otherwise(F.col(key)))
    found = marked.join(dim.select(F.col(key).alias("_key"), F.struct(*values).alias("_cold")), "_key", "left")
    return found.select(*rows.columns, *(F.coalesce(f"_hot.{v}", f"_cold.{v}").alias(v) for v in values))
