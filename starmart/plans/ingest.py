"""Ingest jobs: read a source table with its declared schema, flag rows that
break the source's limits or references, and split valid rows (staging) from
the rest (quarantine).

Staging and quarantine are separate warehouse tables, so a reader of the staging
table never meets a quarantined row.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import specs
from starmart.operators.quality import length_checks, problems_column, unmatched_keys
from starmart.plans.common import fresh_warehouse
from starmart.sources.tables import Sources
from starmart.sources.warehouse import Warehouse


def unknown_reference(df: DataFrame, parent: DataFrame, fk: str, pk: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the non-NULL ``fk`` equals no ``pk`` exactly."""
    unknown = unmatched_keys(df, parent, fk, pk).withColumn(flag, F.lit(True))
    return df.join(unknown, fk, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def checked(df: DataFrame, checks: dict[str, Column], columns: list[str]) -> DataFrame:
    return df.select(*columns, problems_column(checks).alias("problems"))


def write_checked(wh: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Write valid rows to table ``name`` and the others to ``<name>_quarantine``,
    each as a new version; return every checked row.

    The checked rows are persisted so that both writes share one computation.
    """
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantined = wh.write(f"{name}_quarantine", rows.where(F.size("problems") > 0))
        staged = wh.write(name, rows.where(F.size("problems") == 0))
    finally:
        rows.unpersist()
    return staged.unionByName(quarantined)


def flights_checked(flights: DataFrame) -> DataFrame:
    cols = specs.FLIGHTS.columns
    return checked(flights, length_checks(specs.FLIGHTS.max_length), cols)


def updates_checked(updates: DataFrame) -> DataFrame:
    cols = specs.FLIGHT_UPDATES.columns
    return checked(updates.dropDuplicates(), length_checks(specs.FLIGHT_UPDATES.max_length), cols)


def customers_checked(customers: DataFrame) -> DataFrame:
    return checked(customers, length_checks(specs.CUSTOMERS.max_length), specs.CUSTOMERS.columns)


def crew_checked(crew: DataFrame) -> DataFrame:
    return checked(crew, length_checks(specs.CREW.max_length), specs.CREW.columns)


def bookings_checked(bookings: DataFrame, customers: DataFrame, flights: DataFrame) -> DataFrame:
    b = unknown_reference(bookings, customers, "customer_id", "customer_id", "unknown_customer")
    b = unknown_reference(b, flights, "flight_id", "flight_id", "unknown_flight")
    checks = length_checks(specs.BOOKINGS.max_length)
    checks["unknown_customer"] = F.col("unknown_customer")
    checks["unknown_flight"] = F.col("unknown_flight")
    return checked(b, checks, specs.BOOKINGS.columns)


def delays_checked(delays: DataFrame, flights: DataFrame) -> DataFrame:
    d = unknown_reference(delays, flights, "flight_id", "flight_id", "unknown_flight")
    checks = length_checks(specs.DELAYS.max_length)
    checks["unknown_flight"] = F.col("unknown_flight")
    return checked(d, checks, specs.DELAYS.columns)


def _ingest(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    return write_checked(fresh_warehouse(spark, f"ingest-{name}"), name, rows)


def flights_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights with their declared schema and the failed length checks."""
    return _ingest(spark, "flights", flights_checked(Sources(spark, source_dir).flights))


def flight_updates_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The later extract with exact repeats collapsed and length checks."""
    return _ingest(spark, "flight_updates",
                   updates_checked(Sources(spark, source_dir).flight_updates))


def customers_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with their declared schema and the failed length checks."""
    return _ingest(spark, "customers", customers_checked(Sources(spark, source_dir).customers))


def crew_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crew with their declared schema and the failed length checks."""
    return _ingest(spark, "crew", crew_checked(Sources(spark, source_dir).crew))


def bookings_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings with length checks and both foreign keys checked."""
    s = Sources(spark, source_dir)
    return _ingest(spark, "bookings", bookings_checked(s.bookings, s.customers, s.flights))


def delays_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delay reports with length checks and the flight reference checked."""
    s = Sources(spark, source_dir)
    return _ingest(spark, "delays", delays_checked(s.delays, s.flights))


# Reference SQL (DuckDB).

def _problems_sql(checks: dict[str, str]) -> str:
    parts = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{name}' END"
                      for name, cond in sorted(checks.items()))
    return f"list_filter([{parts}], lambda x: x IS NOT NULL)"


def _length_sql(spec) -> dict[str, str]:
    return {f"long_{c}": f"length({c}) > {n}" for c, n in spec.max_length.items()}


FLIGHTS_CHECKED_SQL = f"SELECT *, {_problems_sql(_length_sql(specs.FLIGHTS))} AS problems FROM flights"
UPDATES_CHECKED_SQL = (f"SELECT *, {_problems_sql(_length_sql(specs.FLIGHT_UPDATES))} AS problems "
                       f"FROM (SELECT DISTINCT * FROM flight_updates)")
CUSTOMERS_CHECKED_SQL = f"SELECT *, {_problems_sql(_length_sql(specs.CUSTOMERS))} AS problems FROM customers"
CREW_CHECKED_SQL = f"SELECT *, {_problems_sql(_length_sql(specs.CREW))} AS problems FROM crew"
BOOKINGS_CHECKED_SQL = "SELECT b.*, " + _problems_sql({
    **_length_sql(specs.BOOKINGS),
    "unknown_customer": "b.customer_id IS NOT NULL AND NOT EXISTS "
                        "(SELECT 1 FROM customers c WHERE c.customer_id = b.customer_id)",
    "unknown_flight": "b.flight_id IS NOT NULL AND NOT EXISTS "
                      "(SELECT 1 FROM flights f WHERE f.flight_id = b.flight_id)",
}) + " AS problems FROM bookings b"
DELAYS_CHECKED_SQL = "SELECT d.*, " + _problems_sql({
    **_length_sql(specs.DELAYS),
    "unknown_flight": "d.flight_id IS NOT NULL AND NOT EXISTS "
                      "(SELECT 1 FROM flights f WHERE f.flight_id = d.flight_id)",
}) + " AS problems FROM delays d"
