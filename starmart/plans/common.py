"""Shared predicates and helpers of the airline jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import label_norm
from starmart.session import scratch_path
from starmart.sources.warehouse import Warehouse

CALENDAR_START = "2025-01-01"
CALENDAR_END = "2026-12-31"


def is_cancelled(status: str | Column = "status") -> Column:
    """Status whose normal form is CANCELADO; NULL is not cancelled."""
    return F.coalesce(label_norm(status) == F.lit("CANCELADO"), F.lit(False))


def has_status(status: str | Column, value: str) -> Column:
    return F.coalesce(label_norm(status) == F.lit(value), F.lit(False))


def non_null(df: DataFrame, *cols: str) -> DataFrame:
    for c in cols:
        df = df.where(F.col(c).isNotNull())
    return df


def route_label(origin: str | Column = "origin", destination: str | Column = "destination") -> Column:
    """'origin-destination'; NULL when either part is NULL."""
    o = F.col(origin) if isinstance(origin, str) else origin
    d = F.col(destination) if isinstance(destination, str) else destination
    return F.concat(o, F.lit("-"), d)


def fresh_warehouse(spark: SparkSession, name: str) -> Warehouse:
    """An empty warehouse in a new folder under the shared checkpoint folder."""
    return Warehouse(spark, scratch_path(spark, name))


def total_rows(df: DataFrame) -> Column:
    """Row count of ``df`` as a scalar subquery, evaluated once per query."""
    return df.agg(F.count(F.lit(1))).scalar()
