"""The streaming jobs.

* latest flight row per flight_id from the extract stream,
* daily delay totals by event date with late reports set aside,
* running booking counts per flight,
* the customer summary kept by upsert,
* the flight fact kept current as delay reports arrive.

Each micro-batch is reduced by key and appended; rows of the same key are
combined on read, so a batch writes no more than its own rows and no state
grows in the stream.  The customer summary and the flight fact take the rows that
a batch changes by merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import specs
from starmart.operators.dedup import keep_last
from starmart.operators.loads import missing_rows
from starmart.plans.common import fresh_warehouse, has_status, non_null
from starmart.plans.dimensions import load_dimensions
from starmart.plans.facts import FACT_DIMENSIONS, fact_rows, resolve
from starmart.plans.sql import norm as sql_norm
from starmart.plans.summaries import label_customers
from starmart.sources.tables import read_source, table_path
from starmart.sources.warehouse import Warehouse
from starmart.specs import TableSpec, _schema
from starmart.streaming.runner import already_applied, parquet_stream, run_available

LATE_AFTER_HOURS = 48


def add_batch(wh: Warehouse, spec: TableSpec, batch: DataFrame, batch_id: int) -> None:
    """Append a micro-batch, combined to one row per key, unless it was applied before."""
    if not already_applied(wh, spec.name, batch_id):
        wh.append(spec, spec.combine(batch.select(*spec.columns)), batch_id)


# Latest flight row per flight_id.

def last_extracted(rows: DataFrame) -> DataFrame:
    return keep_last(rows, ["flight_id"], ["extracted_at"])


KEPT_FLIGHTS = TableSpec("flights_latest", specs.FLIGHT_UPDATES.schema, ("flight_id",), combine=last_extracted)


def merge_latest(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    add_batch(wh, KEPT_FLIGHTS, non_null(batch, "flight_id"), batch_id)


def stream_latest_flights(wh: Warehouse, source: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    stream = parquet_stream(wh.spark, source, specs.FLIGHT_UPDATES.schema, max_files_per_trigger)
    run_available(stream, checkpoint, lambda b, i: merge_latest(wh, b, i))
    return wh.read(KEPT_FLIGHTS)


def flight_updates_stream_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest row per flight from the extract read as a stream."""
    wh = fresh_warehouse(spark, "stream-latest")
    return stream_latest_flights(wh, table_path(source_dir, "flight_updates"),
                                 f"{wh.root}/_checkpoints/flights_latest")


# Daily delay totals by event date.

def sum_day_flights(rows: DataFrame) -> DataFrame:
    """One row per (delay_date, flight_id); NULL flight_ids are one key."""
    return rows.groupBy("delay_date", "flight_id").agg(
        *[F.sum(c).alias(c) for c in ("reports", "minutes", "with_minutes")])


DAY_FLIGHT = TableSpec("delay_day_flight", _schema(
    ("delay_date", T.DateType()), ("flight_id", T.StringType()), ("reports", T.LongType()),
    ("minutes", T.LongType()), ("with_minutes", T.LongType())), ("delay_date", "flight_id"), combine=sum_day_flights)
LATE_REPORTS = TableSpec("late_delay_reports", specs.DELAYS.schema, ("delay_id",))


def on_time() -> F.Column:
    limit = F.col("delay_date").cast("timestamp_ntz") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
    return F.col("delay_date").isNotNull() & (F.col("reported_at") <= limit)


def add_delays(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Add late reports with a new delay_id to the side table, and the others to
    the totals per date and flight."""
    if not already_applied(wh, LATE_REPORTS.name, batch_id):
        wh.append(LATE_REPORTS, missing_rows(wh.read(LATE_REPORTS), batch.where(~on_time()), ["delay_id"]), batch_id)
    reports = batch.where(on_time()).select(
        "delay_date", "flight_id", F.lit(1).cast("long").alias("reports"), F.col("delay_minutes").cast("long").alias("minutes"),
        F.col("delay_minutes").isNotNull().cast("long").alias("with_minutes"))
    add_batch(wh, DAY_FLIGHT, reports, batch_id)


def daily_totals(day_flight: DataFrame) -> DataFrame:
    g = day_flight.groupBy("delay_date").agg(
        F.sum("reports").cast("long").alias("reports"),
        F.sum("minutes").cast("long").alias("total_minutes"),
        F.sum("with_minutes").alias("_with"),
        F.count("flight_id").alias("flights"))
    return g.select("delay_date", "reports",
                    F.when(F.col("_with") > 0, F.col("total_minutes")).alias("total_minutes"),
                    "flights")


def stream_delay_days(wh: Warehouse, source: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Late reports go to a side table, the others to totals per date and
    flight.  Daily totals are read from those, so distinct flights per day stay
    exact."""
    stream = parquet_stream(wh.spark, source, specs.DELAYS.schema, max_files_per_trigger)
    run_available(stream, checkpoint, lambda b, i: add_delays(wh, b, i))
    return daily_totals(wh.read(DAY_FLIGHT))


def delay_stream_daily_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily delay totals by event date from the delay stream, late reports
    (over two days after the delay date) written to a side table."""
    wh = fresh_warehouse(spark, "stream-delay-days")
    return stream_delay_days(wh, table_path(source_dir, "delays"),
                             f"{wh.root}/_checkpoints/delay_days")


# Running booking counts per flight.

def sum_booking_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("flight_id").agg(
        F.sum("bookings").alias("bookings"), F.sum("issued").alias("issued"),
        F.min("first_booked_on").alias("first_booked_on"), F.max("last_booked_on").alias("last_booked_on"))


FLIGHT_COUNTS = TableSpec("flight_booking_counts", _schema(
    ("flight_id", T.StringType()), ("bookings", T.LongType()), ("issued", T.LongType()),
    ("first_booked_on", T.DateType()), ("last_booked_on", T.DateType())), ("flight_id",), combine=sum_booking_counts)


def add_bookings(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Add the micro-batch's counts per flight."""
    issued = F.coalesce(has_status("status", "EMITIDA"), F.lit(False)).cast("long")
    rows = non_null(batch, "flight_id").select(
        "flight_id", F.lit(1).cast("long").alias("bookings"), issued.alias("issued"),
        F.col("booked_on").alias("first_booked_on"), F.col("booked_on").alias("last_booked_on"))
    add_batch(wh, FLIGHT_COUNTS, rows, batch_id)


def stream_booking_counts(wh: Warehouse, source: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    stream = parquet_stream(wh.spark, source, specs.BOOKINGS.schema, max_files_per_trigger)
    run_available(stream, checkpoint, lambda b, i: add_bookings(wh, b, i))
    return wh.read(FLIGHT_COUNTS)


def bookings_stream_flight_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running per-flight booking counts and booking-date range from a stream."""
    wh = fresh_warehouse(spark, "stream-booking-counts")
    return stream_booking_counts(wh, table_path(source_dir, "bookings"),
                                 f"{wh.root}/_checkpoints/booking_counts")


# Customer summary by upsert.

WIN_ORDER = ["updated_at", "total_flights", "name", "top_destinations"]


def last_activity(rows: DataFrame) -> DataFrame:
    return keep_last(rows, ["customer_id"], WIN_ORDER)


SUMMARY_STATE = TableSpec("customer_summary_state", _schema(
    ("customer_id", T.LongType()), ("name", T.StringType()), ("total_flights", T.IntegerType()),
    ("top_destinations", T.StringType()), ("updated_at", T.TimestampNTZType())), ("customer_id",), combine=last_activity)
SUMMARY_REJECTS = TableSpec("customer_summary_rejects", specs.CUSTOMER_ACTIVITY.schema)


def merge_summary(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Upsert the micro-batch's customers into customer_summary; rows without an id are set aside.

    The last activity of each customer is kept with its time, so a row that
    arrives late never replaces a newer one.
    """
    if not already_applied(wh, SUMMARY_REJECTS.name, batch_id):
        wh.append(SUMMARY_REJECTS, batch.where(F.col("customer_id").isNull()), batch_id)
    known = non_null(batch, "customer_id")
    add_batch(wh, SUMMARY_STATE, known, batch_id)
    if not already_applied(wh, specs.CUSTOMER_SUMMARY.name, batch_id):
        last = wh.read(SUMMARY_STATE).join(known.select("customer_id"), "customer_id", "left_semi")
        wh.merge(specs.CUSTOMER_SUMMARY, label_customers(last), batch_id=batch_id)


def stream_customer_summary(wh: Warehouse, source: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    stream = parquet_stream(wh.spark, source, specs.CUSTOMER_ACTIVITY.schema, max_files_per_trigger)
    run_available(stream, checkpoint, lambda b, i: merge_summary(wh, b, i))
    return wh.read(specs.CUSTOMER_SUMMARY)


def customer_activity_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer summary kept by upserting the activity stream."""
    wh = fresh_warehouse(spark, "stream-summary")
    return stream_customer_summary(wh, table_path(source_dir, "customer_activity"),
                                   f"{wh.root}/_checkpoints/customer_summary")


# Flight fact following the delay stream.

def greatest_delay(rows: DataFrame) -> DataFrame:
    return keep_last(rows, ["flight_id"], ["delay_id"])


LAST_DELAYS = TableSpec("last_delay_state", _schema(
    ("flight_id", T.StringType()), ("delay_id", T.StringType()), ("reason", T.StringType()),
    ("delay_minutes", T.IntegerType()), ("delay_date", T.DateType())), ("flight_id",), combine=greatest_delay)


def prepare_fact(wh: Warehouse, flights: DataFrame) -> None:
    """Dimensions and the fact as a load with no delay reports yet."""
    load_dimensions(wh, flights, None, tables=FACT_DIMENSIONS)
    wh.ensure(LAST_DELAYS)
    wh.ensure(specs.FACT_FLIGHT)
    if wh.committed_batch(specs.FACT_FLIGHT.name) is None and wh.read(specs.FACT_FLIGHT).isEmpty():
        no_delays = wh.spark.createDataFrame([], specs.DELAYS.schema)
        wh.write(specs.FACT_FLIGHT, fact_rows(_resolve(wh, flights, no_delays)))


def _resolve(wh: Warehouse, flights: DataFrame, delays: DataFrame) -> DataFrame:
    return resolve(flights, delays, wh.read(specs.DIM_DATE), wh.read(specs.DIM_ROUTE),
                   wh.read(specs.DIM_CABIN), wh.read(specs.DIM_STATUS))


def merge_fact_delays(wh: Warehouse, flights: DataFrame, batch: DataFrame, batch_id: int) -> None:
    if already_applied(wh, specs.FACT_FLIGHT.name, batch_id):
        return
    add_batch(wh, LAST_DELAYS, non_null(batch, "flight_id"), batch_id)
    affected = non_null(batch, "flight_id").select("flight_id").distinct()
    touched = flights.join(affected, "flight_id", "left_semi")
    state = wh.read(LAST_DELAYS).join(affected, "flight_id", "left_semi") \
        .withColumn("reported_at", F.lit(None).cast("timestamp_ntz"))
    redone = fact_rows(_resolve(wh, touched, state)).persist()
    # Affected flights are recomputed whole: accepted ones replace their row,
    # and a flight its new delay pushes out of range leaves the fact.
    wh.merge(specs.FACT_FLIGHT, redone, affected.join(redone, "flight_id", "left_anti"), batch_id)
    redone.unpersist()


def stream_fact_delays(wh: Warehouse, flights: DataFrame, source: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    prepare_fact(wh, flights)
    stream = parquet_stream(wh.spark, source, specs.DELAYS.schema, max_files_per_trigger)
    run_available(stream, checkpoint, lambda b, i: merge_fact_delays(wh, flights, b, i))
    return wh.read(specs.FACT_FLIGHT)


def fact_flight_stream_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """fact_flight kept current while delay reports stream in."""
    wh = fresh_warehouse(spark, "stream-fact")
    return stream_fact_delays(wh, read_source(spark, source_dir, "flights"),
                              table_path(source_dir, "delays"), f"{wh.root}/_checkpoints/fact")


# Reference SQL (DuckDB) for the state once the whole stream is read.

_TIE = ", ".join(f"{c} DESC NULLS LAST" for c in specs.FLIGHTS.columns[1:])
LATEST_FLIGHTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY extracted_at DESC, {_TIE}) AS rn
  FROM flight_updates WHERE flight_id IS NOT NULL) WHERE rn = 1
"""

DELAY_DAYS_SQL = f"""
SELECT delay_date, count(*) AS reports, CAST(sum(delay_minutes) AS BIGINT) AS total_minutes,
       count(DISTINCT flight_id) AS flights
FROM delays
WHERE delay_date IS NOT NULL AND reported_at <= CAST(delay_date AS TIMESTAMP) + INTERVAL {LATE_AFTER_HOURS} HOUR
GROUP BY 1
"""

BOOKING_COUNTS_SQL = f"""
SELECT flight_id, count(*) AS bookings,
       count(*) FILTER (WHERE {sql_norm("status")} = 'EMITIDA')
         AS issued,
       min(booked_on) AS first_booked_on, max(booked_on) AS last_booked_on
FROM bookings WHERE flight_id IS NOT NULL GROUP BY 1
"""
