"""Merged versions against the pure keyed loads, on rows made up for the test."""

import random
from starmart.plans.common import fresh_warehouse
from starmart.specs import L, S, TableSpec, _schema

ITEMS = TableSpec("items", _schema(("a", L), ("b", S), ("value", L), ("note", S)), ("a", "b"))


def _rows(rng, n):
    keys = rng.sample([(a, b) for a in range(30) for b in "xy"], n)
    return [(a, b, rng.choice([None, 1, 2]), rng.choice([None, "n"])) for a, b in keys]


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_merge_writes_and_lists_only_what_it_changes(spark):
    wh = fresh_warehouse(spark, "small-merge")
    wh.write(ITEMS, spark.createDataFrame([(i, "x", i, None) for i in range(1000)], ITEMS.schema))
    before = wh.version("items")
    batch = spark.createDataFrame([(1, "x", 1, None), (2, "x", 7, None), (3, "x", None, None), (2000, "x", 0, "new")], ITEMS.schema)
    gone = spark.createDataFrame([(5, "x"), (6, "y")], "a bigint, b string")
    assert wh.merge(ITEMS, batch, gone).count() == 4
    expected = {(2, "changed"), (3, "changed"), (2000, "added"), (5, "removed")}
    assert {(r.a, r.change) for r in wh.changes(ITEMS, before).collect()} == expected
    assert wh.merge(ITEMS, batch, gone).count() == 0
    assert {(r.a, r.change) for r in wh.changes(ITEMS, before).collect()} == expected
    assert wh.changes(ITEMS, wh.version("items")).count() == 0
    # A removed key may come back by an append.
    wh.append(ITEMS, spark.createDataFrame([(5, "x", 50, None)], ITEMS.schema))
    assert wh.read(ITEMS).where("a = 5").first().value == 50
    assert wh.read(ITEMS).count() == 1001
