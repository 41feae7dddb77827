"""Queries whose results are estimates or samples, checked against exact
answers computed in DuckDB, plus the duplicate-customer grouping."""

import math

import duckdb

from starmart.plans import bookings as bk
from starmart.plans import delays as dl
from tests.helpers import duckdb_rows


def test_distinct_customers_within_error(spark, sf_dir):
    _, exact = duckdb_rows(bk.EXACT_DISTINCT_CUSTOMERS_SQL, sf_dir)
    exact = {(o, d): n for o, d, n in exact}
    got = {(r.origin, r.destination): r.distinct_customers
           for r in bk.approx_distinct_customers_per_route(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(2, 0.05 * n), (key, got[key], n)


def test_quantiles_within_rank_error(spark, sf_dir):
    got = {r.reason: r for r in dl.delay_minutes_quantiles_by_reason(spark, sf_dir).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW delays AS SELECT * FROM '{sf_dir}/delays.parquet'")
    from starmart.plans.sql import norm
    values = {}
    for reason, m in con.sql(f"SELECT {norm('reason')}, delay_minutes FROM delays "
                             "WHERE delay_minutes IS NOT NULL").fetchall():
        values.setdefault(reason, []).append(m)
    assert set(got) == set(values)
    for reason, vs in values.items():
        r = got[reason]
        n = len(vs)
        assert r.n == n
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert x in vs
            below = sum(v < x for v in vs)
            at_most = sum(v <= x for v in vs)
            assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n, (reason, q, x)


def test_sample_is_reproducible_and_stratified(spark, sf_dir):
    a = bk.booking_sample_by_route(spark, sf_dir)
    b = bk.booking_sample_by_route(spark, sf_dir)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    ids = [r[0] for r in rows_a]
    assert len(ids) == len(set(ids))
    con = duckdb.connect()
    per_route = dict(((o, d), n) for o, d, n in con.sql(
        f"SELECT f.origin, f.destination, count(*) FROM '{sf_dir}/bookings.parquet' b "
        f"JOIN '{sf_dir}/flights.parquet' f ON b.flight_id = f.flight_id "
        "WHERE f.origin IS NOT NULL AND f.destination IS NOT NULL GROUP BY 1, 2").fetchall())
    sampled = {}
    for r in rows_a:
        sampled[(r[6], r[7])] = sampled.get((r[6], r[7]), 0) + 1
    total = sum(per_route.values())
    assert abs(len(ids) - 0.01 * total) <= 4 * math.sqrt(0.01 * total)
    # Independent draws leave a few of the many routes outside this range by chance.
    outside = [key for key, n in per_route.items()
               if abs(sampled.get(key, 0) - 0.01 * n) > 4 * math.sqrt(0.01 * n) + 1]
    assert len(outside) <= 0.003 * len(per_route), outside
    other = bk.stratified_sample(*(spark.read.parquet(f"{sf_dir}/{t}.parquet")
                                   for t in ("flights", "bookings")), 0.01, 7)
    assert sorted(tuple(r) for r in other.collect()) != rows_a
