"""Hand-built edge cases for the warehouse rules.  All rows are made up for
the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart import specs
from starmart.operators.keys import assign_dense_keys
from starmart.plans import dimensions as dm
from starmart.plans.common import fresh_warehouse
from starmart.operators.quality import check_foreign_key

D = dt.date


def flights(spark, rows):
    """rows: (flight_id, origin, destination, date, status, capacity, cabin, occupied)."""
    full = [(f, o, d, day, "10:00", 90, s, c, cab, occ) for f, o, d, day, s, c, cab, occ in rows]
    return spark.createDataFrame(full, specs.FLIGHTS.schema)


def delays(spark, rows):
    """rows: (delay_id, flight_id, minutes)."""
    full = [(i, f, "Clima", m, D(2025, 6, 1), dt.datetime(2025, 6, 1, 10)) for i, f, m in rows]
    return spark.createDataFrame(full, specs.DELAYS.schema)


def test_routes_compare_exactly_and_keys_follow_first_flight(spark):
    f = flights(spark, [("AV2", "lax", "JFK", D(2025, 6, 1), "Programado", 1, "Turista", 1),
                        ("AV3", "LAX", "JFK", D(2025, 6, 1), "Programado", 1, "Turista", 1),
                        ("AV1", "B", "A", D(2025, 6, 1), "Programado", 1, "Turista", 1),
                        ("AV4", "A", "B", D(2025, 6, 1), "Programado", 1, "Turista", 1),
                        ("AV5", None, "B", D(2025, 6, 1), "Programado", 1, "Turista", 1),
                        ("AV6", "LONGER", "B", D(2025, 6, 1), "Programado", 1, "Turista", 1)])
    rows, rejected = dm.new_routes(spark.createDataFrame([], specs.DIM_ROUTE.schema), f)
    got = sorted((r.route_key, r.origin, r.destination) for r in rows.collect())
    assert got == [(1, "B", "A"), (2, "lax", "JFK"), (3, "LAX", "JFK"), (4, "A", "B")]
    assert [r.flight_id for r in rejected.collect()] == ["AV6"]


def test_calendar_row(spark):
    cal = {r.date_key: r for r in dm.calendar(spark).collect()}
    r = cal[20250101]
    assert (r.calendar_date, r.month_name, r.weekday_name, r.weekday, r.is_weekend) == \
        (D(2025, 1, 1), "January", "Wednesday", 2, 0)
    assert len(cal) == 730 and sum(x.is_weekend for x in cal.values()) == 208


def test_label_sorting_first_gets_next_key(spark):
    stored = spark.createDataFrame([(1, "Negocios"), (2, "Turista")], specs.DIM_CABIN.schema)
    values = spark.createDataFrame([("Ahorro",), ("Turista",)], "cabin string")
    got = [(r.cabin_key, r.cabin) for r in dm.new_labels(stored, values, "cabin", "cabin_key").collect()]
    assert got == [(3, "Ahorro")]


def test_label_limit_fails_without_writing(spark):
    values = spark.createDataFrame([(f"L{i:03d}",) for i in range(128)], "cabin string")
    with pytest.raises(dm.DimensionLimitError):
        dm.new_labels(spark.createDataFrame([], specs.DIM_CABIN.schema), values, "cabin", "cabin_key")


def test_foreign_key_null_passes(spark):
    b = spark.createDataFrame([("R1", "C9", "AV1", None, None, None), ("R2", None, "AV1", None, None, None)],
                              specs.BOOKINGS.schema)
    c = spark.createDataFrame([("C1", None, None, None, None, None)], specs.CUSTOMERS.schema)
    assert [r.booking_id for r in check_foreign_key(b, c, "customer_id").collect()] == ["R1"]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_dense_keys_do_not_depend_on_partitioning(spark, parts):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).cast("string").alias("k")) \
        .repartition(parts)
    keyed = assign_dense_keys(df, ["k"], "key", start=10, num_partitions=parts)
    got = sorted((r.k, r.key) for r in keyed.collect())
    expected = sorted(zip(sorted(str(i) for i in range(5000)), range(11, 5011)))
    assert got == expected


def test_dense_keys_small_and_distributed_paths_agree(spark, monkeypatch):
    from starmart.operators import keys as k
    df = spark.range(0, 3000).select((F.col("id") * 7919 % 3000).cast("string").alias("k"))
    small = sorted(tuple(r) for r in k.assign_dense_keys(df, ["k"], "key", start=5).collect())
    monkeypatch.setattr(k, "SMALL_INPUT_BYTES", -1)
    big = sorted(tuple(r) for r in k.assign_dense_keys(df, ["k"], "key", start=5).collect())
    assert small == big


def test_repeated_ids_are_one_member_on_both_paths(spark, monkeypatch):
    from starmart.operators import keys as k
    rows = spark.createDataFrame([(f"C{i % 50:02d}", f"name {i}", None, "Oro") for i in range(200)],
                                 "customer_id string, name string, country string, tier string").repartition(5)
    stored = spark.createDataFrame([(7, "C03", "kept", None, None)], specs.DIM_CUSTOMER.schema)
    expected = {(8 + n, f"C{i:02d}", min(f"name {j}" for j in range(i, 200, 50)), None, "Oro")
                for n, i in enumerate(i for i in range(50) if i != 3)}
    for limit in (k.SMALL_INPUT_BYTES, -1):
        monkeypatch.setattr(k, "SMALL_INPUT_BYTES", limit)
        assert {tuple(r) for r in dm.new_customers(stored, rows)[0].collect()} == expected


def test_appends_stack_and_compact(spark, monkeypatch):
    from starmart.sources import warehouse as w
    monkeypatch.setattr(w, "MAX_DELTAS", 2)
    wh = fresh_warehouse(spark, "edge-appends")
    wh.ensure(specs.DIM_CABIN)
    for i in range(1, 6):
        wh.append(specs.DIM_CABIN, spark.createDataFrame([(i, f"L{i}")], specs.DIM_CABIN.schema))
        assert len(wh.current_paths("dim_cabin")) <= 3
    assert sorted(r.cabin_key for r in wh.read(specs.DIM_CABIN).collect()) == [1, 2, 3, 4, 5]
