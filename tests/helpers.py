"""Comparison helpers: Spark results against reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

SOURCE_TABLES = ("flights", "flight_updates", "customers", "bookings", "delays", "crew",
                 "customer_activity")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.quantize(Decimal("0.01"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise_rows(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(sql: str, source_dir: str, tables=SOURCE_TABLES):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, sql: str, source_dir: str):
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, source_dir)
    assert s_cols == list(d_cols), (s_cols, d_cols)
    a, b = normalise_rows(s_rows), normalise_rows(d_rows)
    if a != b:
        only_s = list((a - b).items())[:5]
        only_d = list((b - a).items())[:5]
        raise AssertionError(f"{sum(a.values())} vs {sum(b.values())} rows; "
                             f"only in Spark: {only_s}; only in DuckDB: {only_d}")
