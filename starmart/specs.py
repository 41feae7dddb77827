"""Table specifications: declared schemas, keys, text limits and defaults.

Source limits are the operational database's column sizes; warehouse limits
are the star schema's.  Jobs check values against them instead of truncating.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

S, I, D, B, L = T.StringType(), T.IntegerType(), T.DateType(), T.BooleanType(), T.LongType()
TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    #: Makes one row per key of the rows that several writes added; None if keys never repeat.
    combine: Callable[[DataFrame], DataFrame] | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


FLIGHT_COLUMNS = (
    ("flight_id", S), ("origin", S), ("destination", S), ("departure_date", D),
    ("departure_time", S), ("duration_min", I), ("status", S), ("capacity", I),
    ("cabin", S), ("occupied", I),
)

FLIGHTS = TableSpec(
    "flights", _schema(*FLIGHT_COLUMNS), ("flight_id",),
    {"flight_id": 10, "origin": 50, "destination": 50, "status": 20, "cabin": 20})
FLIGHT_UPDATES = TableSpec(
    "flight_updates", _schema(*FLIGHT_COLUMNS, ("extracted_at", TS)), (),
    dict(FLIGHTS.max_length))
CUSTOMERS = TableSpec(
    "customers",
    _schema(("customer_id", S), ("name", S), ("country", S), ("age", I),
            ("is_frequent", B), ("tier", S)),
    ("customer_id",),
    {"customer_id": 10, "name": 100, "country": 50, "tier": 20})
BOOKINGS = TableSpec(
    "bookings",
    _schema(("booking_id", S), ("customer_id", S), ("flight_id", S), ("booked_on", D),
            ("cabin", S), ("status", S)),
    ("booking_id",),
    {"booking_id": 10, "customer_id": 10, "flight_id": 10, "cabin": 20, "status": 20})
DELAYS = TableSpec(
    "delays",
    _schema(("delay_id", S), ("flight_id", S), ("reason", S), ("delay_minutes", I),
            ("delay_date", D), ("reported_at", TS)),
    ("delay_id",),
    {"delay_id": 10, "flight_id": 10, "reason": 100})
CREW = TableSpec(
    "crew",
    _schema(("crew_id", S), ("name", S), ("role", S), ("assigned_flights", I),
            ("monthly_hours", I)),
    ("crew_id",),
    {"crew_id": 10, "name": 100, "role": 50})
CUSTOMER_ACTIVITY = TableSpec(
    "customer_activity",
    _schema(("customer_id", L), ("name", S), ("total_flights", I),
            ("top_destinations", S), ("updated_at", TS)),
    (),
    {"name": 100})

CUSTOMER_REGISTRATIONS = TableSpec(
    "customer_registrations", _schema(("registration_id", L), ("name", S), ("country", S), ("age", I)), ("registration_id",))

SOURCES = {s.name: s for s in (FLIGHTS, FLIGHT_UPDATES, CUSTOMERS, BOOKINGS, DELAYS,
                               CREW, CUSTOMER_ACTIVITY, CUSTOMER_REGISTRATIONS)}

# Warehouse tables of the star schema.
BY = T.ByteType()
SH = T.ShortType()

DIM_DATE = TableSpec(
    "dim_date",
    _schema(("date_key", I), ("calendar_date", D), ("year", SH), ("quarter", BY),
            ("month", BY), ("month_name", S), ("day", BY), ("weekday", BY),
            ("weekday_name", S), ("is_weekend", BY)),
    ("date_key",), {"month_name": 15, "weekday_name": 10})
DIM_ROUTE = TableSpec(
    "dim_route",
    _schema(("route_key", L), ("origin", S), ("destination", S), ("origin_region", S),
            ("destination_region", S), ("distance_km", I)),
    ("route_key",), {"origin": 5, "destination": 5, "origin_region": 30,
                     "destination_region": 30})
DIM_CABIN = TableSpec("dim_cabin", _schema(("cabin_key", BY), ("cabin", S)),
                      ("cabin_key",), {"cabin": 20})
DIM_STATUS = TableSpec("dim_status", _schema(("status_key", BY), ("status", S)),
                       ("status_key",), {"status": 20})
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    _schema(("customer_key", L), ("customer_id", S), ("name", S), ("country", S), ("tier", S)),
    ("customer_key",), {"customer_id": 10, "name": 100, "country": 50, "tier": 20})
DIM_FLIGHT = TableSpec(
    "dim_flight",
    _schema(("flight_key", L), ("flight_id", S), ("origin", S), ("destination", S), ("cabin", S)),
    ("flight_key",), {"flight_id": 10, "origin": 5, "destination": 5, "cabin": 20})
FACT_FLIGHT = TableSpec(
    "fact_flight",
    _schema(("flight_id", S), ("date_key", I), ("route_key", L), ("cabin_key", BY),
            ("status_key", BY), ("total_seats", SH), ("occupied_seats", SH),
            ("delay_minutes", SH), ("is_cancelled", BY)),
    ("flight_id",), {"flight_id": 10},
    {"total_seats": 0, "occupied_seats": 0, "delay_minutes": 0, "is_cancelled": 0})
ROUTE_STATS = TableSpec(
    "route_stats",
    _schema(("route", S), ("flights", L), ("total_seats", L), ("occupied_seats", L),
            ("occupancy_pct", T.DecimalType(6, 2))),
    ("route",), {"route": 101})
CUSTOMER_STATS = TableSpec(
    "customer_stats",
    _schema(("id", BY), ("customers", L), ("frequent_customers", L), ("frequent_pct", T.DoubleType())),
    ("id",))
CUSTOMER_SUMMARY = TableSpec(
    "customer_summary",
    _schema(("customer_id", L), ("name", S), ("total_flights", I), ("top_destinations", S),
            ("category", S)),
    ("customer_id",), {"name": 100, "category": 50})

WAREHOUSE = {s.name: s for s in (DIM_DATE, DIM_ROUTE, DIM_CABIN, DIM_STATUS, DIM_CUSTOMER,
                                 DIM_FLIGHT, FACT_FLIGHT, ROUTE_STATS, CUSTOMER_STATS,
                                 CUSTOMER_SUMMARY)}
