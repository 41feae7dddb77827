"""Dimension builds: calendar, routes, cabin and status labels, customers
and flights.

Every data-driven dimension is insert-only: a run adds natural keys that are
not stored yet and never changes stored rows, so surrogate keys stay stable
across runs.  New members get the next keys after the stored maximum, gap
free, in an explicit order (``assign_dense_keys``).  Values too long for a
dimension column are reported, never truncated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import specs
from starmart.functions.dates import date_key, month_name, weekday_mon0, weekday_name
from starmart.functions.numeric import BYTE_MAX
from starmart.operators.keys import assign_dense_keys, max_key
from starmart.operators.loads import replace_by_key
from starmart.operators.quality import too_long
from starmart.plans.common import CALENDAR_END, CALENDAR_START, fresh_warehouse, non_null
from starmart.plans.flight_loads import REPLACE_SQL as NEXT_STATE_SQL
from starmart.plans.flight_loads import latest_updates
from starmart.session import checkpoint_dir
from starmart.sources.tables import Sources
from starmart.sources.warehouse import ADDED, CHANGE, Warehouse


class DimensionLimitError(ValueError):
    """A label dimension would exceed its key range or column width."""


def calendar(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included: the ten
    calendar columns of dim_date."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"),
                                                      F.lit(end).cast("date"))).alias("d"))
    d = F.col("d")
    return days.select(
        date_key(d).alias("date_key"), d.alias("calendar_date"),
        F.year(d).cast("short").alias("year"), F.quarter(d).cast("byte").alias("quarter"),
        F.month(d).cast("byte").alias("month"), month_name(d).alias("month_name"),
        F.dayofmonth(d).cast("byte").alias("day"), weekday_mon0(d).cast("byte").alias("weekday"),
        weekday_name(d).alias("weekday_name"),
        (weekday_mon0(d) >= 5).cast("byte").alias("is_weekend"))


# The columns of flights that each dimension of few members is made of.
MEMBER_COLUMNS = {"dim_route": ["origin", "destination"], "dim_cabin": ["cabin"], "dim_status": ["status"]}


def flight_members(flights: DataFrame, tables: Sequence[str]) -> DataFrame:
    """The distinct routes, cabins and statuses that ``tables`` need, found in one pass
    over the flights; with routes, the smallest flight_id of each combination.

    They are few next to the flights; they are written once and read by every step
    that needs them.  The smallest text is found by sorting, so each flight is one row
    there, and labels alone are not sorted.
    """
    columns = [c for table, names in MEMBER_COLUMNS.items() if table in tables for c in names]
    if "dim_route" in tables:
        return flights.groupBy(*columns).agg(F.min("flight_id").alias("flight_id")).checkpoint()
    return flights.select(*columns).distinct().checkpoint()


def route_candidates(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pairs that qualify with their smallest flight_id, flights whose
    endpoint is too long for the dimension)."""
    long = F.coalesce(too_long("origin", 5), F.lit(False)) | F.coalesce(too_long("destination", 5), F.lit(False))
    pairs = non_null(flights, "origin", "destination").where(~long).groupBy("origin", "destination") \
        .agg(F.min("flight_id").alias("_first_flight"))
    rejected = flights.where(long).select("flight_id", "origin", "destination")
    return pairs, rejected


def new_routes(stored: DataFrame, flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows to add to dim_route, keyed after the stored maximum in order of
    each new pair's smallest flight_id; and the rejected flights."""
    pairs, rejected = route_candidates(flights)
    fresh = pairs.join(stored.select("origin", "destination"), ["origin", "destination"], "left_anti")
    keyed = assign_dense_keys(fresh, ["_first_flight"], "route_key", max_key(stored, "route_key"))
    rows = keyed.select("route_key", "origin", "destination",
                        F.lit(None).cast("string").alias("origin_region"),
                        F.lit(None).cast("string").alias("destination_region"),
                        F.lit(None).cast("int").alias("distance_km"))
    return rows, rejected


def new_labels(stored: DataFrame, values: DataFrame, label_col: str, key_col: str,
               max_length: int = 20) -> DataFrame:
    """Rows to add to a label dimension: distinct non-NULL raw labels not
    stored yet (matched by exact text), keyed after the stored maximum in
    code-point order.  Raises ``DimensionLimitError`` before anything is
    written if a label is too long or the keys would pass 127."""
    labels = values.select(F.col(label_col).alias("label")).where(F.col("label").isNotNull()).distinct()
    fresh = labels.join(stored.select(F.col(label_col).alias("label")), "label", "left_anti")
    stats = fresh.agg(F.count(F.lit(1)).alias("n"), F.max(F.length("label")).alias("longest")).collect()[0]
    start = max_key(stored, key_col)
    if stats["longest"] is not None and stats["longest"] > max_length:
        raise DimensionLimitError(f"{label_col}: a label is longer than {max_length} characters")
    if start + stats["n"] > BYTE_MAX:
        raise DimensionLimitError(f"{label_col}: more than {BYTE_MAX} members")
    # At most 127 rows after the check above, so a global window is safe here.
    ranked = fresh.withColumn("_r", F.row_number().over(Window.orderBy("label")))
    return ranked.select((F.col("_r") + F.lit(start)).cast("byte").alias(key_col),
                         F.col("label").alias(label_col))


def _fits(limits: dict[str, int]):
    cond = F.lit(True)
    for c, n in limits.items():
        cond = cond & ~too_long(c, n)
    return cond


def new_entities(stored: DataFrame, source: DataFrame, id_col: str, key_col: str,
                 attrs: list[str], limits: dict[str, int]) -> tuple[DataFrame, DataFrame]:
    """Rows to add to an entity dimension (customers, flights) keyed after the
    stored maximum in id order, and the source rows rejected as too long."""
    src = non_null(source, id_col).select(id_col, *attrs)
    ok = _fits(limits)
    rejected = src.where(~ok)

    def members(rows: DataFrame) -> DataFrame:
        """One row per natural key: the smallest by its attributes, so a repeated id
        never doubles a member."""
        return rows.groupBy(id_col).agg(F.min(F.struct(*attrs)).alias("_a")) \
            .select(id_col, *[F.col(f"_a.{a}").alias(a) for a in attrs])

    fresh = src.where(ok).join(stored.select(id_col), id_col, "left_anti")
    keyed = assign_dense_keys(fresh, [id_col], key_col, max_key(stored, key_col), reduce=members)
    return keyed.select(key_col, id_col, *attrs), rejected


def new_customers(stored: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    return new_entities(stored, customers, "customer_id", "customer_key",
                        ["name", "country", "tier"], {"name": 100, "country": 50, "tier": 20})


def new_flights(stored: DataFrame, flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    return new_entities(stored, flights, "flight_id", "flight_key",
                        ["origin", "destination", "cabin"],
                        {"origin": 5, "destination": 5, "cabin": 20})


@dataclass
class DimensionResult:
    table_name: str
    rows_inserted: int
    rows_after: int


def load_dimensions(wh: Warehouse, flights: DataFrame, customers: DataFrame | None,
                    calendar_range: tuple[str, str] = (CALENDAR_START, CALENDAR_END),
                    tables: tuple[str, ...] = ("dim_date", "dim_route", "dim_cabin", "dim_status",
                                               "dim_customer", "dim_flight")) -> list[DimensionResult]:
    """The dimension job: create missing tables, then load each dimension.

    dim_date is replaced by key; the others are insert-only.  Each table is
    committed as a new version, so a rerun after a stop loads again from the
    last committed state and ends with the same keys.
    """
    spark = wh.spark
    results: list[DimensionResult] = []
    checkpoint_dir(spark)
    members = flight_members(flights, tables) if set(MEMBER_COLUMNS) & set(tables) else flights
    # The limits of both label tables are checked here, before anything is written.
    labels = {spec.name: new_labels(wh.read(spec), members, label, f"{label}_key")
              for spec, label in ((specs.DIM_CABIN, "cabin"), (specs.DIM_STATUS, "status")) if spec.name in tables}
    for spec in (specs.DIM_DATE, specs.DIM_ROUTE, specs.DIM_CABIN, specs.DIM_STATUS,
                 specs.DIM_CUSTOMER, specs.DIM_FLIGHT):
        if spec.name in tables:
            wh.ensure(spec)

    def commit(spec, stored: DataFrame, rows: DataFrame, replace: bool = False) -> None:
        before = stored.count()
        if replace:
            inserted = wh.merge(spec, rows).where(F.col(CHANGE) == ADDED).count()
            after = before + inserted
        else:
            # Insert-only: only the new members are written, as a delta version.
            inserted = wh.append(spec, rows.select(*stored.columns)).count()
            after = before + inserted
        results.append(DimensionResult(spec.name, inserted, after))

    if "dim_date" in tables:
        commit(specs.DIM_DATE, wh.read(specs.DIM_DATE), calendar(spark, *calendar_range), replace=True)
    if "dim_route" in tables:
        stored = wh.read(specs.DIM_ROUTE)
        rows, _ = new_routes(stored, members)
        wh.write("dim_route_rejects", route_candidates(flights)[1])
        commit(specs.DIM_ROUTE, stored, rows)
    if "dim_cabin" in tables:
        commit(specs.DIM_CABIN, wh.read(specs.DIM_CABIN), labels["dim_cabin"])
    if "dim_status" in tables:
        commit(specs.DIM_STATUS, wh.read(specs.DIM_STATUS), labels["dim_status"])
    if "dim_customer" in tables and customers is not None:
        stored = wh.read(specs.DIM_CUSTOMER)
        rows, rejected = new_customers(stored, customers)
        wh.write("dim_customer_rejects", rejected)
        commit(specs.DIM_CUSTOMER, stored, rows)
    if "dim_flight" in tables:
        stored = wh.read(specs.DIM_FLIGHT)
        rows, rejected = new_flights(stored, flights)
        wh.write("dim_flight_rejects", rejected)
        commit(specs.DIM_FLIGHT, stored, rows)
    return results


def results_frame(spark: SparkSession, results: list[DimensionResult]) -> DataFrame:
    return spark.createDataFrame([(r.table_name, r.rows_inserted, r.rows_after) for r in results],
                                 "table_name string, rows_inserted long, rows_after long")


def next_flight_state(flights: DataFrame, flight_updates: DataFrame) -> DataFrame:
    """Flights after the later extract: each updated flight replaced by its
    latest extract row, new flights added (replace-by-key)."""
    return replace_by_key(flights, latest_updates(flight_updates), ["flight_id"])


# Runnable forms: each builds a fresh warehouse and returns the written table.

def _one_dimension(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    s = Sources(spark, source_dir)
    wh = fresh_warehouse(spark, table)
    load_dimensions(wh, s.flights, s.customers if table == "dim_customer" else None,
                    tables=(table,))
    return wh.read(specs.WAREHOUSE[table])


def dim_date_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar dimension for 2025 and 2026.  Flights dated outside it, or not
    at all, are written to dim_date_rejects: the fact load will refuse them."""
    wh, flights = fresh_warehouse(spark, "dim_date"), Sources(spark, source_dir).flights
    load_dimensions(wh, flights, None, tables=("dim_date",))
    inside = F.coalesce(F.col("departure_date").between(CALENDAR_START, CALENDAR_END), F.lit(False))
    wh.write("dim_date_rejects", flights.where(~inside).select("flight_id", "departure_date"))
    return wh.read(specs.DIM_DATE)


def dim_route_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route dimension: distinct directed pairs keyed in first-flight order."""
    return _one_dimension(spark, source_dir, "dim_route")


def dim_cabin_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cabin dimension: raw labels keyed by sorted position."""
    return _one_dimension(spark, source_dir, "dim_cabin")


def dim_status_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight-status dimension: raw labels keyed by sorted position."""
    return _one_dimension(spark, source_dir, "dim_status")


def dim_customer_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension keyed in customer_id order."""
    return _one_dimension(spark, source_dir, "dim_customer")


def dim_flight_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight dimension keyed in flight_id order."""
    return _one_dimension(spark, source_dir, "dim_flight")


def dimensions_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole dimension job on an empty warehouse, with per-table sizes."""
    s = Sources(spark, source_dir)
    wh = fresh_warehouse(spark, "dimensions")
    return results_frame(spark, load_dimensions(wh, s.flights, s.customers))


def _two_runs(spark: SparkSession, source_dir: str, tables: tuple[str, ...]) -> Warehouse:
    s = Sources(spark, source_dir)
    wh = fresh_warehouse(spark, "extend")
    load_dimensions(wh, s.flights, None, tables=tables)
    load_dimensions(wh, next_flight_state(s.flights, s.flight_updates), None, tables=tables)
    return wh


def dim_route_extend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route dimension after a second run on the next state of flights."""
    return _two_runs(spark, source_dir, ("dim_route",)).read(specs.DIM_ROUTE)


def dim_flight_extend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight dimension after a second run on the next state of flights."""
    return _two_runs(spark, source_dir, ("dim_flight",)).read(specs.DIM_FLIGHT)


def dim_label_extend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cabin and status dimensions after a second run, in one frame."""
    wh = _two_runs(spark, source_dir, ("dim_cabin", "dim_status"))
    cab = wh.read(specs.DIM_CABIN).select(F.lit("cabin").alias("dimension"),
                                           F.col("cabin_key").alias("label_key"),
                                           F.col("cabin").alias("label"))
    st = wh.read(specs.DIM_STATUS).select(F.lit("status").alias("dimension"),
                                           F.col("status_key").alias("label_key"),
                                           F.col("status").alias("label"))
    return cab.unionByName(st)


# Reference SQL (DuckDB) for the dimensions of a first load.

CALENDAR_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS calendar_date,
       CAST(year(d) AS SMALLINT) AS year, CAST(quarter(d) AS TINYINT) AS quarter,
       CAST(month(d) AS TINYINT) AS month, strftime(d, '%B') AS month_name,
       CAST(day(d) AS TINYINT) AS day, CAST(isodow(d) - 1 AS TINYINT) AS weekday,
       strftime(d, '%A') AS weekday_name, CAST(isodow(d) >= 6 AS TINYINT) AS is_weekend
FROM (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS d)
"""

ROUTES_SQL = """
SELECT row_number() OVER (ORDER BY min(flight_id)) AS route_key, origin, destination,
       CAST(NULL AS VARCHAR) AS origin_region, CAST(NULL AS VARCHAR) AS destination_region,
       CAST(NULL AS INTEGER) AS distance_km
FROM flights
WHERE origin IS NOT NULL AND destination IS NOT NULL AND length(origin) <= 5 AND length(destination) <= 5
GROUP BY origin, destination
"""

CABINS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cabin) AS TINYINT) AS cabin_key, cabin
FROM (SELECT DISTINCT cabin FROM flights WHERE cabin IS NOT NULL)
"""

STATUSES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY status) AS TINYINT) AS status_key, status
FROM (SELECT DISTINCT status FROM flights WHERE status IS NOT NULL)
"""

CUSTOMERS_SQL = """
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, name, country, tier
FROM customers
WHERE customer_id IS NOT NULL AND coalesce(length(name) <= 100, true)
  AND coalesce(length(country) <= 50, true) AND coalesce(length(tier) <= 20, true)
"""

FLIGHTS_SQL = """
SELECT row_number() OVER (ORDER BY flight_id) AS flight_key, flight_id, origin, destination, cabin
FROM flights
WHERE coalesce(length(origin) <= 5, true) AND coalesce(length(destination) <= 5, true)
  AND coalesce(length(cabin) <= 20, true)
"""


ROUTE_EXTEND_SQL = f"""
WITH nxt AS ({NEXT_STATE_SQL}),
first AS (
  SELECT origin, destination, row_number() OVER (ORDER BY min(flight_id)) AS route_key
  FROM flights
  WHERE origin IS NOT NULL AND destination IS NOT NULL AND length(origin) <= 5 AND length(destination) <= 5
  GROUP BY origin, destination),
added AS (
  SELECT n.origin, n.destination,
         (SELECT coalesce(max(route_key), 0) FROM first)
           + row_number() OVER (ORDER BY min(n.flight_id)) AS route_key
  FROM nxt n
  WHERE n.origin IS NOT NULL AND n.destination IS NOT NULL AND length(n.origin) <= 5
    AND length(n.destination) <= 5
    AND NOT EXISTS (SELECT 1 FROM first f WHERE f.origin = n.origin AND f.destination = n.destination)
  GROUP BY n.origin, n.destination)
SELECT route_key, origin, destination, CAST(NULL AS VARCHAR) AS origin_region,
       CAST(NULL AS VARCHAR) AS destination_region, CAST(NULL AS INTEGER) AS distance_km
FROM (SELECT * FROM first UNION ALL SELECT * FROM added)
"""

_FLIGHT_FITS = ("coalesce(length(origin) <= 5, true) AND coalesce(length(destination) <= 5, true) "
                "AND coalesce(length(cabin) <= 20, true)")

FLIGHT_EXTEND_SQL = f"""
WITH nxt AS ({NEXT_STATE_SQL}),
first AS (
  SELECT row_number() OVER (ORDER BY flight_id) AS flight_key, flight_id, origin, destination, cabin
  FROM flights WHERE {_FLIGHT_FITS}),
added AS (
  SELECT (SELECT coalesce(max(flight_key), 0) FROM first) + row_number() OVER (ORDER BY flight_id)
           AS flight_key, flight_id, origin, destination, cabin
  FROM nxt n WHERE {_FLIGHT_FITS}
    AND NOT EXISTS (SELECT 1 FROM first f WHERE f.flight_id = n.flight_id))
SELECT * FROM first UNION ALL SELECT * FROM added
"""


def _label_extend_sql(col: str) -> str:
    return f"""
  SELECT '{col}' AS dimension, CAST(k AS TINYINT) AS label_key, label FROM (
    SELECT row_number() OVER (ORDER BY label) AS k, label
    FROM (SELECT DISTINCT {col} AS label FROM flights WHERE {col} IS NOT NULL)
    UNION ALL
    SELECT (SELECT count(DISTINCT {col}) FROM flights) + row_number() OVER (ORDER BY label), label
    FROM (SELECT DISTINCT {col} AS label FROM nxt WHERE {col} IS NOT NULL
          EXCEPT SELECT DISTINCT {col} FROM flights WHERE {col} IS NOT NULL))"""


LABEL_EXTEND_SQL = (f"WITH nxt AS ({NEXT_STATE_SQL})" + _label_extend_sql("cabin")
                    + "\nUNION ALL" + _label_extend_sql("status"))
