"""Booking reports.

Bookings are the largest table, so every report that needs flight attributes
first reduces bookings per ``flight_id`` (an aggregate with map-side combine)
and joins the reduced rows to flights: the join then moves one row per flight
instead of one per booking.  Distinct counts merge HyperLogLog sketches built
per flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.text import label_norm
from starmart.plans.common import has_status, non_null
from starmart.plans.sql import norm as sql_norm
from starmart.sources.tables import Sources

TOP_BUCKETS = 64


def flight_booking_counts(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    per_flight = non_null(bookings, "flight_id").groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(has_status("status", "EMITIDA")).alias("issued"),
        F.count_if(has_status("status", "ANULADA")).alias("voided"))
    j = flights.select("flight_id", "capacity", "occupied").join(per_flight, "flight_id", "left")
    return j.select("flight_id",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("bookings", "issued", "voided")],
                    "capacity", "occupied")


def bookings_per_flight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per flight its bookings, issued and voided, next to its seats."""
    s = Sources(spark, source_dir)
    return flight_booking_counts(s.flights, s.bookings)


def overbooked(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    issued = non_null(bookings, "flight_id").where(has_status("status", "EMITIDA")) \
        .groupBy("flight_id").agg(F.count(F.lit(1)).alias("issued"))
    f = non_null(flights, "capacity").select("flight_id", "capacity")
    j = f.join(issued, "flight_id").where(F.col("issued") > F.col("capacity"))
    return j.select("flight_id", "capacity", "issued",
                    (F.col("issued") - F.col("capacity")).cast("long").alias("excess"))


def overbooked_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights with more issued bookings than seats."""
    s = Sources(spark, source_dir)
    return overbooked(s.flights, s.bookings)


def lead_time_by_route(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    # Lead = departure - booked_on.  Per flight, the sum, min and max of leads
    # follow from the count, sum, max and min of booked_on, so bookings are
    # reduced per flight before the join without losing exactness.
    day = F.unix_date(F.col("booked_on")).cast("long")
    per_flight = non_null(bookings, "flight_id", "booked_on").groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(day).alias("_sum_day"),
        F.min("booked_on").alias("_first"), F.max("booked_on").alias("_last"))
    f = non_null(flights, "origin", "destination", "departure_date") \
        .select("flight_id", "origin", "destination", "departure_date")
    j = f.join(per_flight, "flight_id")
    dep = F.unix_date(F.col("departure_date")).cast("long")
    g = j.groupBy("origin", "destination").agg(
        F.sum("_n").alias("bookings"),
        F.sum(F.col("_n") * dep - F.col("_sum_day")).alias("_lead_sum"),
        F.min(F.datediff("departure_date", "_last")).alias("min_lead_days"),
        F.max(F.datediff("departure_date", "_first")).alias("max_lead_days"))
    return g.select("origin", "destination", F.col("bookings").cast("long").alias("bookings"),
                    (F.col("_lead_sum") / F.col("bookings")).alias("avg_lead_days"),
                    F.col("min_lead_days").cast("int"), F.col("max_lead_days").cast("int"))


def booking_lead_time_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far ahead bookings are made, per directed route."""
    s = Sources(spark, source_dir)
    return lead_time_by_route(s.flights, s.bookings)


def cabin_crosstab(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    per_flight = non_null(bookings, "flight_id").groupBy(
        "flight_id", label_norm("cabin").alias("booking_cabin")).agg(F.count(F.lit(1)).alias("_n"))
    f = flights.select("flight_id", label_norm("cabin").alias("flight_cabin"))
    g = f.join(per_flight, "flight_id").groupBy("flight_cabin", "booking_cabin") \
        .agg(F.sum("_n").cast("long").alias("bookings"))
    matches = F.coalesce(F.col("flight_cabin") == F.col("booking_cabin"), F.lit(False))
    return g.withColumn("matches", matches)


def booking_cabin_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked cabin against the flight's cabin, in normal form."""
    s = Sources(spark, source_dir)
    return cabin_crosstab(s.flights, s.bookings)


def booked_after_departure(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    b = non_null(bookings, "flight_id", "booked_on").select("booking_id", "flight_id", "booked_on")
    f = non_null(flights, "departure_date").select("flight_id", "departure_date")
    j = b.join(f, "flight_id").where(F.col("booked_on") > F.col("departure_date"))
    return j.select("booking_id", "flight_id", "booked_on", "departure_date",
                    F.datediff("booked_on", "departure_date").cast("int").alias("days_late"))


def bookings_after_departure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings dated after their flight departed."""
    s = Sources(spark, source_dir)
    return booked_after_departure(s.flights, s.bookings)


def top_customers_per_country(customers: DataFrame, bookings: DataFrame, k: int = 5) -> DataFrame:
    counts = non_null(bookings, "customer_id").groupBy("customer_id") \
        .agg(F.count(F.lit(1)).alias("bookings"))
    c = customers.select("customer_id", label_norm("country").alias("country"))
    j = c.join(counts, "customer_id")
    order = [F.col("bookings").desc(), F.col("customer_id").asc()]
    # Two-stage top-k: the best k inside hash buckets of each country, then the
    # best k among those candidates, so a dominant country never lands whole in
    # one window task.
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(TOP_BUCKETS))
    stage1 = j.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("country", "_b").orderBy(*order))) \
        .where(F.col("_r") <= k)
    ranked = stage1.withColumn(
        "rank", F.row_number().over(Window.partitionBy("country").orderBy(*order))) \
        .where(F.col("rank") <= k)
    return ranked.select("country", F.col("rank").cast("int"), "customer_id", "bookings")


def customer_booking_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five customers with the most bookings in each country."""
    s = Sources(spark, source_dir)
    return top_customers_per_country(s.customers, s.bookings, 5)


def distinct_customers_per_route(flights: DataFrame, bookings: DataFrame,
                                 lg_config_k: int = 14) -> DataFrame:
    sketches = non_null(bookings, "flight_id").groupBy("flight_id").agg(
        F.hll_sketch_agg("customer_id", lg_config_k).alias("_sk"))
    f = non_null(flights, "origin", "destination").select("flight_id", "origin", "destination")
    g = f.join(sketches, "flight_id").groupBy("origin", "destination").agg(
        F.hll_union_agg("_sk", True).alias("_sk"))
    return g.select("origin", "destination",
                    F.hll_sketch_estimate("_sk").cast("long").alias("distinct_customers"))


def approx_distinct_customers_per_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated number of different customers that booked each route."""
    s = Sources(spark, source_dir)
    return distinct_customers_per_route(s.flights, s.bookings)


def _uniform(seed: int, *cols) -> F.Column:
    """A reproducible draw in [0, 1) from a seeded 64-bit hash of ``cols``."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 53)) / float(1 << 53)


def stratified_sample(flights: DataFrame, bookings: DataFrame, fraction: float = 0.01,
                      seed: int = 42) -> DataFrame:
    """Each booking of a known route is taken independently with probability
    ``fraction``, reproducibly for a given seed on any partitioning or retry.

    The draw needs nothing but the booking's id, so it comes before the join.
    """
    f = non_null(flights, "origin", "destination").select("flight_id", "origin", "destination")
    drawn = bookings.where(_uniform(seed, F.col("booking_id")) < fraction)
    return drawn.join(f, "flight_id").select("booking_id", "customer_id", "flight_id", "booked_on", "cabin",
                                             "status", "origin", "destination")


def booking_sample_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reproducible one-percent sample of the bookings of known routes."""
    s = Sources(spark, source_dir)
    return stratified_sample(s.flights, s.bookings, 0.01, 42)


def activity_from_bookings(bookings: DataFrame, flights: DataFrame, customers: DataFrame,
                           top: int = 3) -> DataFrame:
    issued = non_null(bookings, "customer_id", "flight_id").where(has_status("status", "EMITIDA"))
    per_flight = issued.groupBy("customer_id", "flight_id").agg(F.count(F.lit(1)).alias("_n"))
    j = per_flight.join(flights.select("flight_id", "destination"), "flight_id")
    per_dest = j.groupBy("customer_id", "destination").agg(F.sum("_n").alias("_n"))
    totals = per_dest.groupBy("customer_id").agg(F.sum("_n").cast("long").alias("total_flights"))
    # One row per customer and destination value: a group is bounded by the
    # number of destinations, never by the number of bookings.
    w = Window.partitionBy("customer_id").orderBy(F.col("_n").desc(), F.col("destination").asc())
    best = per_dest.where(F.col("destination").isNotNull()) \
        .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top)
    tops = best.groupBy("customer_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_r", "destination"))),
                                 lambda x: x["destination"]), ", ").alias("top_destinations"))
    out = totals.join(tops, "customer_id", "left") \
        .join(customers.select("customer_id", "name"), "customer_id", "left")
    return out.select("customer_id", "name", "total_flights", "top_destinations")


def customer_activity_from_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's issued bookings and three most-booked destinations."""
    s = Sources(spark, source_dir)
    return activity_from_bookings(s.bookings, s.flights, s.customers)


# Reference SQL (DuckDB) for the exact reports above.

FLIGHT_BOOKING_COUNTS_SQL = f"""
SELECT f.flight_id, count(b.booking_id) AS bookings,
       count(b.booking_id) FILTER (WHERE {sql_norm("b.status")} = 'EMITIDA') AS issued,
       count(b.booking_id) FILTER (WHERE {sql_norm("b.status")} = 'ANULADA') AS voided,
       f.capacity, f.occupied
FROM flights f LEFT JOIN bookings b ON b.flight_id = f.flight_id
GROUP BY f.flight_id, f.capacity, f.occupied
"""

OVERBOOKED_SQL = f"""
SELECT f.flight_id, f.capacity, count(*) AS issued, count(*) - f.capacity AS excess
FROM flights f JOIN bookings b ON b.flight_id = f.flight_id
WHERE f.capacity IS NOT NULL AND {sql_norm("b.status")} = 'EMITIDA'
GROUP BY f.flight_id, f.capacity HAVING count(*) > f.capacity
"""

LEAD_TIME_SQL = """
SELECT f.origin, f.destination, count(*) AS bookings,
       avg(f.departure_date - b.booked_on) AS avg_lead_days,
       CAST(min(f.departure_date - b.booked_on) AS INTEGER) AS min_lead_days,
       CAST(max(f.departure_date - b.booked_on) AS INTEGER) AS max_lead_days
FROM bookings b JOIN flights f ON b.flight_id = f.flight_id
WHERE b.booked_on IS NOT NULL AND f.departure_date IS NOT NULL
  AND f.origin IS NOT NULL AND f.destination IS NOT NULL
GROUP BY 1, 2
"""

CABIN_CROSSTAB_SQL = f"""
SELECT {sql_norm("f.cabin")} AS flight_cabin, {sql_norm("b.cabin")} AS booking_cabin,
       count(*) AS bookings,
       coalesce({sql_norm("f.cabin")} = {sql_norm("b.cabin")}, false) AS matches
FROM bookings b JOIN flights f ON b.flight_id = f.flight_id
GROUP BY 1, 2
"""

AFTER_DEPARTURE_SQL = """
SELECT b.booking_id, b.flight_id, b.booked_on, f.departure_date,
       CAST(b.booked_on - f.departure_date AS INTEGER) AS days_late
FROM bookings b JOIN flights f ON b.flight_id = f.flight_id
WHERE b.booked_on > f.departure_date
"""

TOP_CUSTOMERS_SQL = f"""
SELECT country, CAST(rank AS INTEGER) AS rank, customer_id, bookings FROM (
  SELECT {sql_norm("c.country")} AS country, c.customer_id, n AS bookings,
         row_number() OVER (PARTITION BY {sql_norm("c.country")} ORDER BY n DESC, c.customer_id) AS rank
  FROM customers c
  JOIN (SELECT customer_id, count(*) AS n FROM bookings GROUP BY 1) b ON b.customer_id = c.customer_id)
WHERE rank <= 5
"""

ACTIVITY_FROM_BOOKINGS_SQL = f"""
WITH j AS (
  SELECT b.customer_id, f.destination
  FROM bookings b JOIN flights f ON b.flight_id = f.flight_id
  WHERE b.customer_id IS NOT NULL AND {sql_norm("b.status")} = 'EMITIDA'),
d AS (SELECT customer_id, destination, count(*) AS n FROM j WHERE destination IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, destination) AS rk FROM d),
t AS (SELECT customer_id, string_agg(destination, ', ' ORDER BY rk) AS top_destinations
      FROM r WHERE rk <= 3 GROUP BY 1)
SELECT a.customer_id, c.name, a.total_flights, t.top_destinations
FROM (SELECT customer_id, count(*) AS total_flights FROM j GROUP BY 1) a
LEFT JOIN t ON t.customer_id = a.customer_id
LEFT JOIN customers c ON c.customer_id = a.customer_id
"""

EXACT_DISTINCT_CUSTOMERS_SQL = """
SELECT f.origin, f.destination, count(DISTINCT b.customer_id) AS distinct_customers
FROM bookings b JOIN flights f ON b.flight_id = f.flight_id
WHERE f.origin IS NOT NULL AND f.destination IS NOT NULL
GROUP BY 1, 2
"""
