"""Route-network queries against plain-Python brute force on the same edges."""

from collections import defaultdict, deque

import duckdb
import pytest

from starmart.plans import network as nw


@pytest.fixture(scope="module")
def edges(data_root):
    path = f"{data_root}/sf0.001/flights.parquet"
    return duckdb.sql(f"SELECT origin, destination, count(*) FROM '{path}' "
                      "WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY 1, 2").fetchall()


def test_connected_groups(spark, small_dir, edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    expected = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    got = {r.airport: (r.group_id, r.group_size) for r in nw.airport_connected_groups(spark, small_dir).collect()}
    assert got == expected


def test_min_hops(spark, small_dir, edges):
    adj = defaultdict(set)
    nodes = set()
    for a, b, _ in edges:
        adj[a].add(b)
        nodes |= {a, b}
    expected = {}
    for s in nodes:
        dist = {s: 0}
        q = deque([s])
        while q:
            u = q.popleft()
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        for t, d in dist.items():
            if t != s:
                expected[(s, t)] = d
    got = {(r.from_airport, r.to_airport): r.hops for r in nw.airport_min_hops(spark, small_dir).collect()}
    assert got == expected


def test_airport_rank(spark, small_dir, edges):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    n = len(nodes)
    out = defaultdict(float)
    for a, _, w in edges:
        out[a] += w
    r = {v: 1.0 / n for v in nodes}
    for _ in range(2000):
        dangling = sum(r[v] for v in nodes if out[v] == 0)
        nxt = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for a, b, w in edges:
            nxt[b] += 0.85 * r[a] * w / out[a]
        r = nxt
    got = {row.airport: row.rank for row in nw.airport_rank(spark, small_dir).collect()}
    assert set(got) == set(r)
    for v in nodes:
        assert abs(got[v] - r[v]) <= 1e-6 * r[v]
    assert abs(sum(got.values()) - 1.0) < 1e-9
