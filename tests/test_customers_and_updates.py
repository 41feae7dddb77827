"""Master records, booking facts, cohorts and warehouse updates against plain loops over the odd rows."""

from collections import Counter, defaultdict

import pytest

from starmart import specs
from starmart.operators.lookups import lookup_skewed
from starmart.operators.quality import check_foreign_key
from starmart.plans import booking_facts as bf
from starmart.plans import matching as mt
from starmart.plans.common import fresh_warehouse
from starmart.plans.dimensions import load_dimensions
from starmart.functions.text import UNICODE_WHITESPACE
from starmart.sources.tables import Sources


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_master_records_add_up(spark, odd):
    s, wh = Sources(spark, odd), fresh_warehouse(spark, "master")
    rows = mt.load_customer_master(wh, s.customers, s.customer_registrations, s.bookings).collect()
    records = {r[0]: tuple(r)[1:] for r in mt.customer_records(s.customers, s.customer_registrations).collect()}
    person = {r.record_id: r.person_id for r in wh.read(mt.RECORD_PERSON).collect()}
    assert set(person) == set(records) and len(records) == s.customers.count() + s.customer_registrations.count()
    members = defaultdict(list)
    for record in sorted(records):
        members[person[record]].append(record)
    customers = {r.customer_id for r in s.customers.collect()}
    booked = Counter(b.customer_id for b in s.bookings.collect() if b.customer_id in customers)
    expected = set()
    for name, own in members.items():
        assert name == own[0]
        values = [next((records[r][i] for r in own if records[r][i] is not None), None) for i in range(3)]
        expected.add((name, len(own), *values, sum(booked[r] for r in own)))
    assert {tuple(r) for r in rows} == expected
    assert any(len(own) > 1 for own in members.values())


def test_booking_fact_and_its_rejects(spark, odd):
    s, wh = Sources(spark, odd), fresh_warehouse(spark, "booking-fact")
    load_dimensions(wh, s.flights, s.customers, tables=("dim_customer", "dim_flight", "dim_cabin"))
    counts = bf.load_booking_fact(wh, s.bookings)
    assert counts["bookings_read"] == s.bookings.count() == counts["bookings_loaded"] + counts["bookings_rejected"]

    def form(label):
        return label.strip(UNICODE_WHITESPACE).upper() if label is not None else None

    customers = {r.customer_id: r.customer_key for r in wh.read(specs.DIM_CUSTOMER).collect()}
    flights = {r.flight_id: r.flight_key for r in wh.read(specs.DIM_FLIGHT).collect()}
    cabins = {}
    for r in sorted(wh.read(specs.DIM_CABIN).collect()):
        cabins[form(r.cabin)] = r.cabin_key
    loaded, rejected = set(), set()
    for b in s.bookings.collect():
        keys = customers.get(b.customer_id), flights.get(b.flight_id), cabins.get(form(b.cabin))
        if None in keys:
            rejected.add((b.booking_id, *(k is None for k in keys)))
        else:
            loaded.add((b.booking_id, *keys, b.booked_on, int(form(b.status) == "EMITIDA"), int(form(b.status) == "ANULADA")))
    assert {tuple(r) for r in wh.read(bf.FACT_BOOKING).collect()} == loaded
    assert {tuple(r) for r in wh.read("fact_booking_rejects").collect()} == rejected
    before = wh.version("fact_booking")
    bf.load_booking_fact(wh, s.bookings.where("booking_id < 'R000000100'"))
    assert wh.changes(bf.FACT_BOOKING, before).count() == 0
    assert bf.load_booking_fact(wh, s.bookings.limit(0))["bookings_loaded"] == 0


def test_counting_frequent_keys_repeats_no_lookup(spark, odd):
    s, wh = Sources(spark, odd), fresh_warehouse(spark, "booking-plan")
    load_dimensions(wh, s.flights, s.customers, tables=("dim_customer", "dim_flight", "dim_cabin"))
    resolved = bf.resolve_bookings(s.bookings, wh.read(specs.DIM_CUSTOMER), wh.read(specs.DIM_FLIGHT), wh.read(specs.DIM_CABIN))
    # Cabins, and for customers and flights each the frequent members and the others.
    assert resolved._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 5


def test_lookup_and_reference_check_with_hot_and_missing_keys(spark):
    keys = ["hot"] * 500 + [None] * 200 + [f"k{i % 40}" for i in range(300)] + ["missing"] * 100
    rows = spark.createDataFrame([(f"r{i}", k, i) for i, k in enumerate(keys)], "id string, k string, v int")
    dim = spark.createDataFrame([("hot", 1, "h"), *((f"k{i}", i + 2, None) for i in range(60))], "k string, member int, note string")
    got = {r.id: (r.k, r.member, r.note) for r in lookup_skewed(rows, dim, "k", ["member", "note"], "id", hot_share=0.2).collect()}
    members = {r.k: (r.member, r.note) for r in dim.collect()}
    assert got == {f"r{i}": (k, *members.get(k, (None, None))) for i, k in enumerate(keys)}
    assert {r.k for r in check_foreign_key(rows, dim, "k").collect()} == {"missing"}
    assert check_foreign_key(rows, dim, "k").count() == 100
