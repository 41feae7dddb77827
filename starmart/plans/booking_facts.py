"""The booking fact: bookings tied to customers, flights and cabins of the star schema."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import specs
from starmart.functions.text import label_norm
from starmart.operators.lookups import lookup_skewed, normalized_dimension
from starmart.plans.common import fresh_warehouse, has_status
from starmart.plans.dimensions import load_dimensions
from starmart.sources.tables import Sources
from starmart.sources.warehouse import Warehouse
from starmart.specs import BY, D, L, S, TableSpec

log = logging.getLogger(__name__)

FACT_BOOKING = TableSpec(
    "fact_booking", specs._schema(("booking_id", S), ("customer_key", L), ("flight_key", L), ("cabin_key", BY), ("booked_on", D),
                                  ("is_issued", BY), ("is_voided", BY)), ("booking_id",))
#: Why a booking is refused, and the key that is missing then.
REJECTS = {"no_customer": "customer_key", "no_flight": "flight_key", "no_cabin": "cabin_key"}


def resolve_bookings(bookings: DataFrame, dim_customer: DataFrame, dim_flight: DataFrame, dim_cabin: DataFrame) -> DataFrame:
    """Every booking with the keys found for it; a key is NULL if its lookup fails.

    Labels become keys and flags first, so that the lookups shuffle short rows.
    """
    cabins = F.broadcast(normalized_dimension(dim_cabin, "cabin", "cabin_key", label_norm))  # 127 members at most

    def flag(status: str) -> Column:
        return has_status("status", status).cast("byte")

    found = bookings.withColumn("_norm", label_norm("cabin")).join(cabins, "_norm", "left").select(
        "booking_id", "customer_id", "flight_id", "cabin_key", "booked_on", flag("EMITIDA").alias("is_issued"), flag("ANULADA").alias("is_voided"))
    found = lookup_skewed(found, dim_customer, "customer_id", ["customer_key"], "booking_id", counted=bookings)
    found = lookup_skewed(found, dim_flight, "flight_id", ["flight_key"], "booking_id", counted=bookings)
    return found.select(*FACT_BOOKING.columns)


def load_booking_fact(wh: Warehouse, bookings: DataFrame) -> dict[str, int]:
    """Replace fact_booking rows by booking_id and write the bookings that fail a
    lookup to fact_booking_rejects; returns how many were read, rejected and loaded.

    An empty batch leaves fact_booking as it is.
    """
    wh.ensure(FACT_BOOKING)
    if bookings.isEmpty():
        log.warning("booking load: no bookings in the batch, fact_booking left unchanged")
        return {"bookings_read": 0, "bookings_rejected": 0, "bookings_loaded": 0}
    resolved = resolve_bookings(bookings, wh.read(specs.DIM_CUSTOMER), wh.read(specs.DIM_FLIGHT), wh.read(specs.DIM_CABIN)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        complete = F.lit(True)
        for key in REJECTS.values():
            complete = complete & F.col(key).isNotNull()
        wh.merge(FACT_BOOKING, resolved.where(complete))
        rejects = resolved.where(~complete).select("booking_id", *(F.col(key).isNull().alias(flag) for flag, key in REJECTS.items()))
        rejected, read = wh.write("fact_booking_rejects", rejects).count(), resolved.count()
    finally:
        resolved.unpersist()
    counts = {"bookings_read": read, "bookings_rejected": rejected, "bookings_loaded": read - rejected}
    log.info("booking load: read %(bookings_read)d, rejected %(bookings_rejected)d, loaded %(bookings_loaded)d", counts)
    return counts


def fact_booking_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The booking fact after a load into an empty warehouse."""
    s, wh = Sources(spark, source_dir), fresh_warehouse(spark, "fact-booking")
    load_dimensions(wh, s.flights, s.customers, tables=("dim_customer", "dim_flight", "dim_cabin"))
    load_booking_fact(wh, s.bookings)
    return wh.read(FACT_BOOKING)
