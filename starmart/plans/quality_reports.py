"""Source data-quality reports: repeated keys, missing required values,
orphan references, values too large for the warehouse, label variants and
impossible seat counts.  Each scans a table once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import label_norm
from starmart.operators.quality import check_foreign_key, check_not_null, out_of_short, too_long
from starmart.plans.sql import norm as sql_norm
from starmart.sources.tables import Sources

KEY_COLUMNS = (("flights", "flight_id"), ("flight_updates", "flight_id"),
               ("customers", "customer_id"), ("bookings", "booking_id"),
               ("delays", "delay_id"), ("crew", "crew_id"),
               ("customer_activity", "customer_id"))

REQUIRED_COLUMNS = (("flights", "origin"), ("flights", "destination"),
                    ("flights", "departure_date"), ("flights", "status"), ("flights", "cabin"),
                    ("customer_activity", "customer_id"), ("delays", "flight_id"),
                    ("bookings", "customer_id"), ("bookings", "flight_id"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def repeated_keys(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Key values in more than one row, with how many rows and distinct rows.

    Two hashes of 64 bits stand for a row's values, with those that are NULL told
    apart, so no table is shuffled with all its columns or joined with itself.  Both
    steps are aggregations with map-side combine.
    """
    values = [*df.columns, *(F.col(c).isNull() for c in df.columns)]
    rows = df.where(F.col(key).isNotNull()) \
        .groupBy(key, F.xxhash64(*values).alias("_h1"), F.xxhash64(*reversed(values)).alias("_h2")).agg(F.count("*").alias("_n"))
    g = rows.groupBy(key).agg(F.sum("_n").alias("occurrences"), F.count("*").alias("distinct_rows")).where("occurrences > 1")
    return g.select(F.lit(table_name).alias("table_name"),
                    F.col(key).cast("string").alias("key_value"),
                    F.col("occurrences").cast("long"), F.col("distinct_rows").cast("long"))


def duplicate_keys(sources: Sources) -> DataFrame:
    return _union([repeated_keys(t, getattr(sources, t), k) for t, k in KEY_COLUMNS])


def duplicate_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated primary keys in every source table, exact repeats told apart."""
    return duplicate_keys(Sources(spark, source_dir))


def required_nulls(sources: Sources) -> DataFrame:
    """One row per required column with its NULL count, one pass per table."""
    frames = []
    for table in dict.fromkeys(t for t, _ in REQUIRED_COLUMNS):
        cols = [c for t, c in REQUIRED_COLUMNS if t == table]
        frames.append(check_not_null(getattr(sources, table), cols)
                      .select(F.lit(table).alias("table_name"), "*"))
    return _union(frames).select("table_name", "column_name", F.col("null_rows").cast("long"),
                                 F.col("total_rows").cast("long"))


def required_nulls_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values in the source columns the warehouse requires."""
    return required_nulls(Sources(spark, source_dir))


def _orphans(child: DataFrame, parent: DataFrame, table: str, row_id: str, fk: str,
             pk: str) -> DataFrame:
    o = check_foreign_key(child.select(row_id, fk), parent.select(pk), fk, pk)
    return o.select(F.lit(table).alias("table_name"), F.col(row_id).alias("row_id"),
                    F.lit(fk).alias("column_name"), F.col(fk).cast("string").alias("value"))


def orphan_references(sources: Sources) -> DataFrame:
    b, c, f, d = sources.bookings, sources.customers, sources.flights, sources.delays
    return _union([_orphans(b, c, "bookings", "booking_id", "customer_id", "customer_id"),
                   _orphans(b, f, "bookings", "booking_id", "flight_id", "flight_id"),
                   _orphans(d, f, "delays", "delay_id", "flight_id", "flight_id")])


def orphan_references_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows whose foreign key matches no parent row."""
    return orphan_references(Sources(spark, source_dir))


def _failing_values(df: DataFrame, table: str, row_id: str,
                    checks: list[tuple[str, Column]]) -> DataFrame:
    flagged = F.array(*[F.when(cond, F.struct(F.lit(col).alias("column_name"),
                                              F.col(col).cast("string").alias("value")))
                        for col, cond in checks])
    exploded = df.select(F.col(row_id).alias("row_id"),
                         F.explode(F.filter(flagged, lambda x: x.isNotNull())).alias("_v"))
    return exploded.select(F.lit(table).alias("table_name"), "row_id",
                           F.col("_v.column_name"), F.col("_v.value"))


def oversize_values(sources: Sources) -> DataFrame:
    f = _failing_values(sources.flights, "flights", "flight_id", [
        ("origin", too_long("origin", 5)), ("destination", too_long("destination", 5)),
        ("cabin", too_long("cabin", 20)), ("status", too_long("status", 20)),
        ("capacity", out_of_short("capacity")), ("occupied", out_of_short("occupied"))])
    d = _failing_values(sources.delays, "delays", "delay_id",
                        [("delay_minutes", out_of_short("delay_minutes"))])
    c = _failing_values(sources.customers, "customers", "customer_id", [
        ("name", too_long("name", 100)), ("country", too_long("country", 50)),
        ("tier", too_long("tier", 20))])
    return _union([f, d, c])


def oversize_values_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source values that do not fit their warehouse column."""
    return oversize_values(Sources(spark, source_dir))


def label_variants(flights: DataFrame) -> DataFrame:
    pairs = flights.select(F.explode(F.array(
        F.struct(F.lit("cabin").alias("attribute"), F.col("cabin").alias("raw")),
        F.struct(F.lit("status").alias("attribute"), F.col("status").alias("raw")))).alias("_l")) \
        .select("_l.attribute", "_l.raw").where(F.col("raw").isNotNull())
    spellings = pairs.groupBy("attribute", "raw").agg(F.count(F.lit(1)).alias("_n"))
    # One row per distinct spelling: the collected arrays hold spellings, not flights.
    g = spellings.groupBy("attribute", label_norm("raw").alias("normal_form")).agg(
        F.array_sort(F.collect_list("raw")).alias("spellings"),
        F.sum("_n").cast("long").alias("flights"))
    return g.where(F.size("spellings") >= 2)


def label_variants_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cabin and status labels spelled in more than one way."""
    return label_variants(Sources(spark, source_dir).flights)


def seat_anomalies(flights: DataFrame) -> DataFrame:
    zero = F.coalesce(F.col("capacity") <= 0, F.lit(False))
    neg = F.coalesce(F.col("occupied") < 0, F.lit(False))
    over = F.coalesce(F.col("occupied") > F.col("capacity"), F.lit(False))
    return flights.select("flight_id", "capacity", "occupied", zero.alias("zero_capacity"),
                          neg.alias("negative_occupied"), over.alias("over_capacity")) \
        .where(F.col("zero_capacity") | F.col("negative_occupied") | F.col("over_capacity"))


def seat_count_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights whose seat counts cannot be right."""
    return seat_anomalies(Sources(spark, source_dir).flights)


# Reference SQL (DuckDB).

DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS occurrences,
           count(DISTINCT {t}) AS distinct_rows
        FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"""
    for t, k in KEY_COLUMNS)

REQUIRED_NULLS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
           count(*) FILTER (WHERE {c} IS NULL) AS null_rows, count(*) AS total_rows FROM {t}"""
    for t, c in REQUIRED_COLUMNS)

ORPHAN_REFERENCES_SQL = """
SELECT 'bookings' AS table_name, booking_id AS row_id, 'customer_id' AS column_name, customer_id AS value
FROM bookings b WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = b.customer_id)
UNION ALL
SELECT 'bookings', booking_id, 'flight_id', flight_id FROM bookings b WHERE flight_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM flights f WHERE f.flight_id = b.flight_id)
UNION ALL
SELECT 'delays', delay_id, 'flight_id', flight_id FROM delays d WHERE flight_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM flights f WHERE f.flight_id = d.flight_id)
"""

_OVERSIZE = (("flights", "flight_id", "origin", "length(origin) > 5"),
             ("flights", "flight_id", "destination", "length(destination) > 5"),
             ("flights", "flight_id", "cabin", "length(cabin) > 20"),
             ("flights", "flight_id", "status", "length(status) > 20"),
             ("flights", "flight_id", "capacity", "capacity NOT BETWEEN -32768 AND 32767"),
             ("flights", "flight_id", "occupied", "occupied NOT BETWEEN -32768 AND 32767"),
             ("delays", "delay_id", "delay_minutes", "delay_minutes NOT BETWEEN -32768 AND 32767"),
             ("customers", "customer_id", "name", "length(name) > 100"),
             ("customers", "customer_id", "country", "length(country) > 50"),
             ("customers", "customer_id", "tier", "length(tier) > 20"))

OVERSIZE_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {rid} AS row_id, '{c}' AS column_name, "
    f"CAST({c} AS VARCHAR) AS value FROM {t} WHERE {cond}"
    for t, rid, c, cond in _OVERSIZE)

LABEL_VARIANTS_SQL = f"""
WITH l AS (SELECT 'cabin' AS attribute, cabin AS raw FROM flights WHERE cabin IS NOT NULL
           UNION ALL SELECT 'status', status FROM flights WHERE status IS NOT NULL)
SELECT attribute, {sql_norm("raw")} AS normal_form, list_sort(list(DISTINCT raw)) AS spellings,
       count(*) AS flights
FROM l GROUP BY 1, 2 HAVING count(DISTINCT raw) >= 2
"""

SEAT_ANOMALIES_SQL = """
SELECT flight_id, capacity, occupied, coalesce(capacity <= 0, false) AS zero_capacity,
       coalesce(occupied < 0, false) AS negative_occupied,
       coalesce(occupied > capacity, false) AS over_capacity
FROM flights
WHERE coalesce(capacity <= 0, false) OR coalesce(occupied < 0, false) OR coalesce(occupied > capacity, false)
"""
