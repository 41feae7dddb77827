"""Connections, rebooking and flight versions against plain loops over the odd rows."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from starmart.functions.text import UNICODE_WHITESPACE
from starmart.plans.common import fresh_warehouse
from starmart.plans.history import load_history
from starmart.plans.rebooking import cancelled_passenger_rebooking, rebook
from starmart.sources.tables import Sources
from starmart.specs import DELAYS, FLIGHTS


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def _form(status):
    return status.strip(UNICODE_WHITESPACE).upper() if status is not None else None


def _departs(flight):
    if flight.departure_date is None or not re.fullmatch(r"\d\d?:\d\d?", flight.departure_time or "", re.ASCII):
        return None
    hour, minute = map(int, flight.departure_time.split(":"))
    return flight.departure_date.toordinal() * 1440 + hour * 60 + minute if hour < 24 and minute < 60 else None


def _expected_connections(flights, delays):
    last = {}
    for d in delays:
        if d.flight_id is not None and d.delay_id >= last.get(d.flight_id, ("",))[0]:
            last[d.flight_id] = (d.delay_id, d.delay_minutes or 0)
    legs = [(f, _departs(f)) for f in flights if _form(f.status) != "CANCELADO" and f.origin and f.destination and f.origin != f.destination
            and (f.duration_min if f.duration_min is not None else -1) >= 0 and _departs(f) is not None]
    leaving, count, broken = defaultdict(list), Counter(), Counter()
    for f, departs in legs:
        leaving[f.origin].append((departs, f.destination))
    for f, departs in legs:
        arrives = departs + f.duration_min
        for leaves, to in leaving[f.destination]:
            if 45 <= leaves - arrives <= 240 and to != f.origin:
                count[f.origin, f.destination, to] += 1
                broken[f.origin, f.destination, to] += leaves < 45 + arrives + last.get(f.flight_id, (0, 0))[1]
    return {k: (n, broken[k]) for k, n in count.items()}


def _expected_seats(flights, bookings):
    by_id = {f.flight_id: f for f in flights}
    waiting, out = defaultdict(list), {}
    for b in bookings:
        f = by_id.get(b.flight_id)
        if f is not None and _form(b.status) == "EMITIDA" and _form(f.status) == "CANCELADO":
            out[b.booking_id] = (b.customer_id, b.flight_id, None, None)
            if f.origin is not None and f.destination is not None and _departs(f) is not None:
                waiting[f.origin, f.destination].append((_departs(f), f.flight_id, b.booking_id))
    for people in waiting.values():
        people.sort()
    open_flights = [f for f in flights if _form(f.status) != "CANCELADO" and _departs(f) is not None and f.capacity is not None and f.occupied is not None]
    for f in sorted(open_flights, key=lambda f: (_departs(f), f.flight_id)):
        people, free = waiting.get((f.origin, f.destination), []), f.capacity - f.occupied
        while people and free > 0 and people[0][0] < _departs(f):
            departed, old, booking = people.pop(0)
            out[booking] = (*out[booking][:2], f.flight_id, _departs(f) - departed)
            free -= 1
    return out


def test_rebooking_matches_a_queue(spark, odd):
    s = Sources(spark, odd)
    got = {r[0]: tuple(r[1:]) for r in cancelled_passenger_rebooking(spark, odd).collect()}
    assert got == _expected_seats(s.flights.collect(), s.bookings.collect())


def test_rebooking_on_one_busy_route(spark):
    # Made-up flights every few hours, some cancelled, with few free seats each.
    flights = [(f"F{i:03}", "AAA", "BBB", dt.date(2026, 1, 1 + i // 9), f"{2 * (i % 9)}:0", 60, "Cancelado" if i % 4 == 0 else None, 10, None, 10 - i % 3)
               for i in range(120)]
    bookings = [(f"R{i:04}", f"C{i % 7}", f"F{i % 120:03}", None, None, "Emitida") for i in range(420)]
    frames = spark.createDataFrame(flights, FLIGHTS.schema), spark.createDataFrame(bookings, "booking_id string, customer_id string, flight_id string, booked_on date, cabin string, status string")
    got = {r[0]: tuple(r[1:]) for r in rebook(*frames).collect()}
    expected = _expected_seats(frames[0].collect(), frames[1].collect())
    assert got == expected and any(r[2] for r in expected.values()) and not all(r[2] for r in expected.values())


def _expected_versions(flights, updates):
    def order(values):
        return [(v is not None, v) for v in values]

    states = defaultdict(dict)
    for r in flights:
        states[r[0]][None] = tuple(r)
    for *values, at in updates:
        known = states[values[0]].get(at)
        if known is None or order(values) > order(known):
            states[values[0]][at] = tuple(values)
    out = set()
    for found in states.values():
        kept = []
        for at in sorted(found, key=lambda t: (t is not None, t)):
            if not kept or kept[-1][1] != found[at]:
                kept.append((at, found[at]))
        for i, (at, values) in enumerate(kept):
            until = kept[i + 1][0] if i + 1 < len(kept) else None
            out.add((*values, i + 1, at, until, until is None))
    return out


def test_versions_in_any_arrival_order(spark, odd):
    s = Sources(spark, odd)
    stored = s.flights.selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS extracted_at")
    expected = _expected_versions(s.flights.collect(), s.flight_updates.collect())
    wh = fresh_warehouse(spark, "history")
    late, early = (s.flight_updates.where(f"extracted_at {op} TIMESTAMP_NTZ'2027-01-01'") for op in (">=", "<"))
    for extract in (late, stored, early):
        table = load_history(wh, extract)
    assert {tuple(r) for r in table.collect()} == expected
    before = wh.version("dim_flight_history")
    assert {tuple(r) for r in load_history(wh, early).collect()} == expected
    from starmart.plans.history import DIM_FLIGHT_HISTORY
    assert wh.changes(DIM_FLIGHT_HISTORY, before).count() == 0
