"""Joins of rows that grow out of small files: the size of the files must not make
Spark send them whole through its driver."""

import datetime as dt
from contextlib import contextmanager

from starmart.plans.common import fresh_warehouse
from starmart.plans.matching import load_customer_master, match_groups

NAMES = [f"{i:03}" * 12 for i in range(300)]


@contextmanager
def _no_large_broadcast(spark, most="33m"):
    """Joins that the plan broadcasts by an estimate fail once the table is over ``most``; the smallest takes 32 MB."""
    held = {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.maxBroadcastTableSize": most}
    for key, value in held.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in held:
            spark.conf.unset(key)


def test_name_forms_are_not_broadcast(spark, tmp_path):
    # Made-up customers with long names; each has one misspelt copy.
    rows = [(f"{c}{i}", name + c, "Norland", 30) for i, name in enumerate(NAMES) for c in "ab"]
    spark.createDataFrame(rows, "customer_id string, name string, country string, age int").write.parquet(f"{tmp_path}/c")
    with _no_large_broadcast(spark):
        groups = {r.customer_id: r.match_group for r in match_groups(spark.read.parquet(f"{tmp_path}/c")).collect()}
    assert len(groups) == 600 and all(groups[f"a{i}"] == groups[f"b{i}"] for i in range(300))


def test_customer_master_is_not_broadcast(spark, tmp_path):
    # Made-up customers with long names, each registered by phone once more with a letter too many.
    columns = "name string, country string, age int"
    spark.createDataFrame([(f"C{i}", name, "Norland", 30) for i, name in enumerate(NAMES)], f"customer_id string, {columns}").write.parquet(f"{tmp_path}/c")
    spark.createDataFrame([(i, name + "x", "Norland", 30) for i, name in enumerate(NAMES)], f"registration_id long, {columns}").write.parquet(f"{tmp_path}/r")
    spark.createDataFrame([(f"C{i % 300}",) for i in range(600)], "customer_id string").write.parquet(f"{tmp_path}/b")
    with _no_large_broadcast(spark):
        tables = [spark.read.parquet(f"{tmp_path}/{t}") for t in "crb"]
        got = load_customer_master(fresh_warehouse(spark, "master"), *tables).collect()
    assert len(got) == 300 and {(r.records, r.bookings) for r in got} == {(2, 2)}
