"""Flight-operations reports: occupancy, cancellations and traffic by route,
airport, cabin and period.  Each is one or two aggregations with map-side
combine, so hub routes carrying a large share of the flights stay cheap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.numeric import percent_half_up
from starmart.functions.text import label_norm
from starmart.operators.keys import assign_dense_keys
from starmart.plans.common import (
    CALENDAR_END, CALENDAR_START, is_cancelled, non_null, route_label, total_rows)
from starmart.plans.sql import cancelled as sql_cancelled
from starmart.plans.sql import norm as sql_norm
from starmart.plans.sql import pct as sql_pct
from starmart.sources.tables import Sources


def _seat_sums() -> list:
    return [F.count(F.lit(1)).alias("flights"),
            F.sum(F.col("capacity").cast("long")).alias("total_seats"),
            F.sum(F.col("occupied").cast("long")).alias("occupied_seats")]


def _with_pct(df: DataFrame) -> DataFrame:
    return df.withColumn("occupancy_pct", percent_half_up("occupied_seats", "total_seats"))


def route_month_occupancy(flights: DataFrame) -> DataFrame:
    f = non_null(flights, "origin", "destination", "departure_date")
    g = f.groupBy("origin", "destination",
                  F.year("departure_date").alias("year"),
                  F.month("departure_date").alias("month")).agg(*_seat_sums())
    return _with_pct(g)


def occupancy_by_route_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seat occupancy per directed route and departure month."""
    return route_month_occupancy(Sources(spark, source_dir).flights)


def cabin_occupancy(flights: DataFrame) -> DataFrame:
    g = flights.groupBy(label_norm("cabin").alias("cabin")).agg(*_seat_sums())
    return _with_pct(g)


def cabin_load_factor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seat occupancy per normalised cabin label."""
    return cabin_occupancy(Sources(spark, source_dir).flights)


def pair_occupancy(flights: DataFrame) -> DataFrame:
    f = non_null(flights, "origin", "destination")
    a = F.least("origin", "destination")
    b = F.greatest("origin", "destination")
    g = f.groupBy(a.alias("airport_a"), b.alias("airport_b")).agg(
        F.count_if(F.col("origin") == a).alias("flights_ab"),
        F.count_if(F.col("origin") != a).alias("flights_ba"),
        F.sum(F.col("capacity").cast("long")).alias("total_seats"),
        F.sum(F.col("occupied").cast("long")).alias("occupied_seats"))
    return _with_pct(g)


def bidirectional_route_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traffic and occupancy per unordered airport pair."""
    return pair_occupancy(Sources(spark, source_dir).flights)


def top_routes(flights: DataFrame, n: int = 10) -> DataFrame:
    f = non_null(flights, "origin", "destination")
    g = f.groupBy("origin", "destination").agg(
        F.sum(F.col("occupied").cast("long")).alias("occupied_seats"),
        F.count(F.lit(1)).alias("flights")).withColumn("route", route_label())
    order = [F.col("occupied_seats").desc_nulls_last(), F.col("route").asc()]
    # A distributed top-k (TakeOrderedAndProject); the window then sees n rows.
    top = g.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "route", "occupied_seats", "flights")


def top_routes_by_occupied_seats(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten directed routes with the most occupied seats."""
    return top_routes(Sources(spark, source_dir).flights, 10)


def origin_share(flights: DataFrame) -> DataFrame:
    f = non_null(flights, "origin")
    g = f.groupBy("origin").agg(F.count(F.lit(1)).alias("departures"))
    return g.withColumn("share_pct", percent_half_up("departures", total_rows(f)))


def hub_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each origin airport's share of all departures."""
    return origin_share(Sources(spark, source_dir).flights)


def daily_departures(flights: DataFrame) -> DataFrame:
    f = non_null(flights, "origin", "departure_date")
    return f.groupBy("origin", "departure_date").agg(
        F.count(F.lit(1)).alias("departures"),
        F.sum(F.col("capacity").cast("long")).alias("seats"),
        F.count_if(is_cancelled()).alias("cancelled"))


def airport_daily_departures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures, seats and cancellations per origin airport and day."""
    return daily_departures(Sources(spark, source_dir).flights)


def running_occupied(flights: DataFrame) -> DataFrame:
    f = non_null(flights, "origin", "destination", "departure_date")
    daily = f.groupBy("origin", "destination", "departure_date").agg(
        F.sum(F.coalesce(F.col("occupied").cast("long"), F.lit(0))).alias("occupied_seats"))
    # The window runs over daily totals: one row per route and day.
    w = Window.partitionBy("origin", "destination").orderBy("departure_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_occupied", F.sum("occupied_seats").over(w))


def route_running_occupied(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupied seats per route and day with their running total."""
    return running_occupied(Sources(spark, source_dir).flights)


def monthly_change(flights: DataFrame) -> DataFrame:
    f = non_null(flights, "origin", "destination", "departure_date")
    g = f.groupBy("origin", "destination",
                  F.year("departure_date").alias("year"),
                  F.month("departure_date").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"))
    idx = F.col("year") * 12 + F.col("month") - 1
    prev = g.select("origin", "destination", (idx + 1).alias("_idx"),
                    F.col("flights").alias("prev_flights"))
    out = g.withColumn("_idx", idx).join(prev, ["origin", "destination", "_idx"], "left")
    return out.select("origin", "destination", "year", "month", "flights",
                      F.coalesce("prev_flights", F.lit(0)).alias("prev_flights")) \
        .withColumn("change", F.col("flights") - F.col("prev_flights"))


def route_monthly_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights per route and month against the preceding calendar month."""
    return monthly_change(Sources(spark, source_dir).flights)


def kpi_rollup(flights: DataFrame) -> DataFrame:
    f = non_null(flights, "departure_date").select(
        F.year("departure_date").alias("year"), F.quarter("departure_date").alias("quarter"),
        F.month("departure_date").alias("month"), "capacity", "occupied",
        is_cancelled().alias("_cancelled"))
    g = f.rollup("year", "quarter", "month").agg(
        *_seat_sums(), F.count_if("_cancelled").alias("cancelled"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "quarter")
             .when(F.col("_gid") == 3, "year").otherwise("all"))
    return _with_pct(g).select(level.alias("level"), "year", "quarter", "month", "flights",
                               "total_seats", "occupied_seats", "occupancy_pct", "cancelled")


def monthly_kpi_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly flight KPIs with quarter, year and grand-total subtotals."""
    return kpi_rollup(Sources(spark, source_dir).flights)


def monthly_cancellations(flights: DataFrame) -> DataFrame:
    f = non_null(flights, "departure_date")
    g = f.groupBy(F.year("departure_date").alias("year"),
                  F.month("departure_date").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(is_cancelled()).alias("cancelled"))
    return g.withColumn("cancelled_pct", percent_half_up("cancelled", "flights"))


def cancellation_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of cancelled flights per departure month."""
    return monthly_cancellations(Sources(spark, source_dir).flights)


def punctuality(flights: DataFrame, delays: DataFrame) -> DataFrame:
    f = non_null(flights, "origin", "destination")
    delayed = non_null(delays, "flight_id").select("flight_id").distinct() \
        .withColumn("_delayed", F.lit(True))
    j = f.join(delayed, "flight_id", "left")
    g = j.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(is_cancelled()).alias("cancelled"),
        F.count_if(F.col("_delayed").isNotNull()).alias("delayed"))
    return g.withColumn("cancelled_pct", percent_half_up("cancelled", "flights")) \
        .withColumn("delayed_pct", percent_half_up("delayed", "flights"))


def route_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per route: flights, cancellations and delayed flights with their shares."""
    s = Sources(spark, source_dir)
    return punctuality(s.flights, s.delays)


def departures_calendar(flights: DataFrame) -> DataFrame:
    f = non_null(flights, "departure_date")
    daily = f.groupBy(F.col("departure_date").alias("day")).agg(
        F.count(F.lit(1)).alias("departures"), F.count_if(is_cancelled()).alias("cancelled"))
    bounds = f.agg(F.min("departure_date").alias("lo"), F.max("departure_date").alias("hi"))
    # The spine has one row per day of the range: its size follows the calendar,
    # not the number of flights.
    spine = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("day"))
    out = spine.join(daily, "day", "left")
    return out.select(
        "day", F.coalesce("departures", F.lit(0)).alias("departures"),
        F.coalesce("cancelled", F.lit(0)).alias("cancelled"),
        F.col("day").between(F.lit(CALENDAR_START).cast("date"),
                             F.lit(CALENDAR_END).cast("date")).alias("in_calendar"))


def flight_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-by-day spine over the flights' date range with departures per day."""
    return departures_calendar(Sources(spark, source_dir).flights)


def first_flight_per_route(flights: DataFrame) -> DataFrame:
    f = non_null(flights, "origin", "destination")
    g = f.groupBy("origin", "destination").agg(
        F.min(F.struct("flight_id", "departure_date")).alias("_first"),
        F.count(F.lit(1)).alias("flights"))
    g = g.select("origin", "destination", F.col("_first.flight_id").alias("first_flight_id"),
                 F.col("_first.departure_date").alias("first_departure_date"), "flights")
    return assign_dense_keys(g, ["first_flight_id"], "position")


def route_first_flight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each route's first flight by id and the route's position in that order."""
    return first_flight_per_route(Sources(spark, source_dir).flights)


# Reference SQL (DuckDB) for the reports above, over the source tables.

ROUTE_MONTH_OCCUPANCY_SQL = f"""
SELECT origin, destination, CAST(year(departure_date) AS INTEGER) AS year,
       CAST(month(departure_date) AS INTEGER) AS month, count(*) AS flights,
       CAST(sum(capacity) AS BIGINT) AS total_seats, CAST(sum(occupied) AS BIGINT) AS occupied_seats,
       {sql_pct("sum(occupied)", "sum(capacity)")} AS occupancy_pct
FROM flights
WHERE origin IS NOT NULL AND destination IS NOT NULL AND departure_date IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

CABIN_OCCUPANCY_SQL = f"""
SELECT {sql_norm("cabin")} AS cabin, count(*) AS flights,
       CAST(sum(capacity) AS BIGINT) AS total_seats, CAST(sum(occupied) AS BIGINT) AS occupied_seats,
       {sql_pct("sum(occupied)", "sum(capacity)")} AS occupancy_pct
FROM flights GROUP BY 1
"""

PAIR_OCCUPANCY_SQL = f"""
SELECT least(origin, destination) AS airport_a, greatest(origin, destination) AS airport_b,
       count(*) FILTER (WHERE origin = least(origin, destination)) AS flights_ab,
       count(*) FILTER (WHERE origin <> least(origin, destination)) AS flights_ba,
       CAST(sum(capacity) AS BIGINT) AS total_seats, CAST(sum(occupied) AS BIGINT) AS occupied_seats,
       {sql_pct("sum(occupied)", "sum(capacity)")} AS occupancy_pct
FROM flights WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY 1, 2
"""

TOP_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY occupied_seats DESC NULLS LAST, route) AS INTEGER) AS rank,
       route, occupied_seats, flights
FROM (SELECT origin || '-' || destination AS route, CAST(sum(occupied) AS BIGINT) AS occupied_seats,
             count(*) AS flights
      FROM flights WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY origin, destination)
QUALIFY rank <= 10
"""

ORIGIN_SHARE_SQL = f"""
SELECT origin, count(*) AS departures,
       {sql_pct("count(*)", "(SELECT count(*) FROM flights WHERE origin IS NOT NULL)")} AS share_pct
FROM flights WHERE origin IS NOT NULL GROUP BY origin
"""

DAILY_DEPARTURES_SQL = f"""
SELECT origin, departure_date, count(*) AS departures, CAST(sum(capacity) AS BIGINT) AS seats,
       count(*) FILTER (WHERE {sql_cancelled()}) AS cancelled
FROM flights WHERE origin IS NOT NULL AND departure_date IS NOT NULL GROUP BY 1, 2
"""

RUNNING_OCCUPIED_SQL = """
SELECT origin, destination, departure_date, occupied_seats,
       CAST(sum(occupied_seats) OVER (PARTITION BY origin, destination ORDER BY departure_date) AS BIGINT)
         AS running_occupied
FROM (SELECT origin, destination, departure_date, CAST(sum(coalesce(occupied, 0)) AS BIGINT) AS occupied_seats
      FROM flights
      WHERE origin IS NOT NULL AND destination IS NOT NULL AND departure_date IS NOT NULL
      GROUP BY 1, 2, 3)
"""

MONTHLY_CHANGE_SQL = """
WITH m AS (
  SELECT origin, destination, CAST(year(departure_date) AS INTEGER) AS year,
         CAST(month(departure_date) AS INTEGER) AS month, count(*) AS flights
  FROM flights
  WHERE origin IS NOT NULL AND destination IS NOT NULL AND departure_date IS NOT NULL
  GROUP BY 1, 2, 3, 4)
SELECT a.origin, a.destination, a.year, a.month, a.flights, coalesce(b.flights, 0) AS prev_flights,
       a.flights - coalesce(b.flights, 0) AS change
FROM m a LEFT JOIN m b
  ON a.origin = b.origin AND a.destination = b.destination
 AND b.year * 12 + b.month = a.year * 12 + a.month - 1
"""

KPI_ROLLUP_SQL = f"""
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, quarter, month, count(*) AS flights,
       CAST(sum(capacity) AS BIGINT) AS total_seats, CAST(sum(occupied) AS BIGINT) AS occupied_seats,
       {sql_pct("sum(occupied)", "sum(capacity)")} AS occupancy_pct,
       count(*) FILTER (WHERE {sql_cancelled()}) AS cancelled
FROM (SELECT CAST(year(departure_date) AS INTEGER) AS year, CAST(quarter(departure_date) AS INTEGER) AS quarter,
             CAST(month(departure_date) AS INTEGER) AS month, capacity, occupied, status
      FROM flights WHERE departure_date IS NOT NULL)
GROUP BY ROLLUP (year, quarter, month)
"""

MONTHLY_CANCELLATIONS_SQL = f"""
SELECT CAST(year(departure_date) AS INTEGER) AS year, CAST(month(departure_date) AS INTEGER) AS month,
       count(*) AS flights, count(*) FILTER (WHERE {sql_cancelled()}) AS cancelled,
       {sql_pct(f"count(*) FILTER (WHERE {sql_cancelled()})", "count(*)")} AS cancelled_pct
FROM flights WHERE departure_date IS NOT NULL GROUP BY 1, 2
"""

PUNCTUALITY_SQL = f"""
WITH d AS (SELECT DISTINCT flight_id FROM delays WHERE flight_id IS NOT NULL),
g AS (
  SELECT origin, destination, count(*) AS flights,
         count(*) FILTER (WHERE {sql_cancelled("f.status")}) AS cancelled,
         count(d.flight_id) AS delayed
  FROM flights f LEFT JOIN d ON f.flight_id = d.flight_id
  WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY 1, 2)
SELECT origin, destination, flights, cancelled, delayed,
       {sql_pct("cancelled", "flights")} AS cancelled_pct, {sql_pct("delayed", "flights")} AS delayed_pct
FROM g
"""

DEPARTURES_CALENDAR_SQL = f"""
WITH f AS (SELECT * FROM flights WHERE departure_date IS NOT NULL),
spine AS (
  SELECT CAST(unnest(generate_series(min(departure_date), max(departure_date), INTERVAL 1 DAY)) AS DATE)
         AS day
  FROM f HAVING count(*) > 0),
d AS (SELECT departure_date AS day, count(*) AS departures,
             count(*) FILTER (WHERE {sql_cancelled()}) AS cancelled FROM f GROUP BY 1)
SELECT s.day, coalesce(d.departures, 0) AS departures, coalesce(d.cancelled, 0) AS cancelled,
       s.day BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' AS in_calendar
FROM spine s LEFT JOIN d ON s.day = d.day
"""

FIRST_FLIGHT_SQL = """
SELECT origin, destination, first_flight_id, first_departure_date, flights,
       row_number() OVER (ORDER BY first_flight_id) AS position
FROM (SELECT origin, destination, min(flight_id) AS first_flight_id,
             arg_min_null(departure_date, flight_id) AS first_departure_date, count(*) AS flights
      FROM flights WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY 1, 2)
"""
