"""Flight versions over time: every state a flight was extracted in, with its validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import specs
from starmart.operators.dedup import keep_last
from starmart.plans.common import fresh_warehouse
from starmart.sources.tables import Sources
from starmart.sources.warehouse import Warehouse
from starmart.specs import B, I, TS, TableSpec

VALUES = specs.FLIGHTS.columns[1:]
DIM_FLIGHT_HISTORY = TableSpec(
    "dim_flight_history",
    specs._schema(*specs.FLIGHT_COLUMNS, ("version", I), ("valid_from", TS), ("valid_to", TS), ("is_current", B)),
    ("flight_id", "version"))


def flight_states(rows: DataFrame) -> DataFrame:
    """One state per flight and time: of several the greatest by its values."""
    return keep_last(rows, ["flight_id", "extracted_at"], VALUES)


#: All states seen so far, which late rows are placed among.
FLIGHT_STATES = TableSpec("flight_states", specs.FLIGHT_UPDATES.schema, ("flight_id", "extracted_at"), combine=flight_states)


def versions(states: DataFrame) -> DataFrame:
    """Versions of each flight from its states, whatever order they arrived in.

    A state equal to the one before it adds none.  The state without a time is the
    flight's first.  A flight has few states next to the table, and every flight
    is ordered on its own.
    """
    by_time = Window.partitionBy("flight_id").orderBy(F.asc_nulls_first("extracted_at"))
    values = F.struct(*VALUES)
    new = states.withColumn("_before", F.lag(values).over(by_time)).withColumn("_place", F.row_number().over(by_time)) \
        .where((F.col("_place") == 1) | ~values.eqNullSafe(F.col("_before")))
    following = F.lead("extracted_at").over(by_time)
    return new.select(*specs.FLIGHTS.columns, F.row_number().over(by_time).alias("version"), F.col("extracted_at").alias("valid_from"),
                      following.alias("valid_to"), following.isNull().alias("is_current"))


def load_history(wh: Warehouse, extract: DataFrame) -> DataFrame:
    """Add an extract's states and redo the versions of its flights alone.

    ``extract`` has the columns of flight_updates; the time is NULL for rows of the
    flights table itself.  Of several rows without a time the greatest counts.
    Flights are ordered anew from all their states, so a late row takes its place in
    time; versions that a flight no longer has are removed.
    """
    wh.ensure(DIM_FLIGHT_HISTORY)
    wh.ensure(FLIGHT_STATES)
    extract = flight_states(extract.where("flight_id IS NOT NULL").select(*FLIGHT_STATES.columns)).persist()
    flights = extract.select("flight_id").distinct()

    def of_these(table: TableSpec) -> DataFrame:
        return wh.read(table).join(flights, "flight_id", "left_semi")

    # States are stored before the versions that follow from them, so a stopped load only needs to run again.
    wh.append(FLIGHT_STATES, extract.subtract(of_these(FLIGHT_STATES).select(*FLIGHT_STATES.columns)))
    redone = versions(of_these(FLIGHT_STATES)).persist()
    keys = list(DIM_FLIGHT_HISTORY.key)
    wh.merge(DIM_FLIGHT_HISTORY, redone, of_these(DIM_FLIGHT_HISTORY).select(*keys).join(redone, keys, "left_anti"))
    redone.unpersist()
    extract.unpersist()
    return wh.read(DIM_FLIGHT_HISTORY)


def dim_flight_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each flight, from the flights and their later extract."""
    s = Sources(spark, source_dir)
    stored = s.flights.withColumn("extracted_at", F.lit(None).cast("timestamp_ntz"))
    return load_history(fresh_warehouse(spark, "history"), stored.unionByName(s.flight_updates))
