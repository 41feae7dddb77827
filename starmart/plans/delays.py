"""Delay reports and the delay side of the fact load.

A flight may have dozens of delay reports; reductions per flight are
aggregates combined map-side, so such a flight costs one row after the
partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import label_norm
from starmart.plans.common import non_null
from starmart.plans.sql import norm as sql_norm
from starmart.sources.tables import Sources


def minutes_by_reason(delays: DataFrame) -> DataFrame:
    g = delays.groupBy(label_norm("reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("delays"),
        F.count("delay_minutes").alias("with_minutes"),
        F.sum(F.col("delay_minutes").cast("long")).alias("total_minutes"))
    return g.withColumn("avg_minutes", F.col("total_minutes") / F.col("with_minutes"))


def delay_minutes_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delay counts and minutes per normalised delay reason."""
    return minutes_by_reason(Sources(spark, source_dir).delays)


def minutes_quantiles(delays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 per reason; each value is one of the
    group's values, within 1/accuracy of the exact rank (a mergeable sketch)."""
    d = non_null(delays, "delay_minutes")
    g = d.groupBy(label_norm("reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay_minutes", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("reason", "n", *[F.col("_q")[i].cast("int").alias(name)
                                     for i, name in enumerate(("p50", "p90", "p99"))])


def delay_minutes_quantiles_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delay minutes per reason."""
    return minutes_quantiles(Sources(spark, source_dir).delays)


def last_delay(delays: DataFrame) -> DataFrame:
    """Per flight_id the delay with the greatest delay_id, and the delay count."""
    d = non_null(delays, "flight_id")
    g = d.groupBy("flight_id").agg(
        F.max(F.struct("delay_id", "reason", "delay_minutes", "delay_date")).alias("_last"),
        F.count(F.lit(1)).alias("delays"))
    return g.select("flight_id", "_last.delay_id", "_last.reason", "_last.delay_minutes",
                    "_last.delay_date", "delays")


def last_delay_per_flight(spark: SparkSession, source_dir: str) -> DataFrame:
    """One delay per flight: the one with the greatest delay id."""
    return last_delay(Sources(spark, source_dir).delays)


def flights_with_delays(flights: DataFrame, delays: DataFrame) -> DataFrame:
    d = non_null(delays, "flight_id").select("flight_id", "delay_id",
                                             F.col("delay_minutes").alias("_m"))
    f = flights.select("flight_id", "origin", "destination", "departure_date", "cabin", "status",
                       "capacity", "occupied")
    j = f.join(d, "flight_id", "left")
    return j.select(*f.columns, "delay_id",
                    F.coalesce("_m", F.lit(0)).cast("int").alias("delay_minutes"))


def flight_delay_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every flight joined to its delays, undelayed flights kept."""
    s = Sources(spark, source_dir)
    return flights_with_delays(s.flights, s.delays)


def date_mismatch(delays: DataFrame, flights: DataFrame) -> DataFrame:
    d = non_null(delays, "flight_id", "delay_date").select("delay_id", "flight_id", "delay_date")
    f = non_null(flights, "departure_date").select("flight_id", "departure_date")
    j = d.join(f, "flight_id").where(F.col("delay_date") != F.col("departure_date"))
    return j.select("delay_id", "flight_id", "delay_date", "departure_date",
                    F.datediff("delay_date", "departure_date").cast("int").alias("days_apart"))


def delay_date_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delay reports dated differently from their flight's departure."""
    s = Sources(spark, source_dir)
    return date_mismatch(s.delays, s.flights)


# Reference SQL (DuckDB).

MINUTES_BY_REASON_SQL = f"""
SELECT {sql_norm("reason")} AS reason, count(*) AS delays, count(delay_minutes) AS with_minutes,
       CAST(sum(delay_minutes) AS BIGINT) AS total_minutes,
       CAST(sum(delay_minutes) AS DOUBLE) / count(delay_minutes) AS avg_minutes
FROM delays GROUP BY 1
"""

LAST_DELAY_SQL = """
SELECT flight_id, arg_max(delay_id, delay_id) AS delay_id, arg_max_null(reason, delay_id) AS reason,
       arg_max_null(delay_minutes, delay_id) AS delay_minutes,
       arg_max_null(delay_date, delay_id) AS delay_date, count(*) AS delays
FROM delays WHERE flight_id IS NOT NULL GROUP BY 1
"""

FLIGHTS_WITH_DELAYS_SQL = """
SELECT f.flight_id, f.origin, f.destination, f.departure_date, f.cabin, f.status, f.capacity,
       f.occupied, d.delay_id, CAST(coalesce(d.delay_minutes, 0) AS INTEGER) AS delay_minutes
FROM flights f LEFT JOIN delays d ON d.flight_id = f.flight_id
"""

DATE_MISMATCH_SQL = """
SELECT d.delay_id, d.flight_id, d.delay_date, f.departure_date,
       CAST(d.delay_date - f.departure_date AS INTEGER) AS days_apart
FROM delays d JOIN flights f ON d.flight_id = f.flight_id
WHERE d.delay_date <> f.departure_date
"""
