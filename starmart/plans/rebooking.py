"""Seats for the passengers of cancelled flights on later flights of their route.

Each route is a queue that flights serve in batches.  With A the passengers who wait
by a flight's departure and C the free seats up to and with that flight, the number
served by then is C + min(0, least A - C so far).  So who flies where follows from
running sums and a running minimum, and no flight has to wait for the one before.
Both run within each day of a route first and then over its days, which keeps a busy
route from filling one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans.common import has_status, is_cancelled
from starmart.plans.connections import departure_minute
from starmart.session import checkpoint_dir
from starmart.sources.tables import Sources

ROUTE = ["origin", "destination"]


def _running(events: DataFrame, order: list[str | Column], value: str, name: str, least: str | None = None) -> DataFrame:
    """Adds the running sum of ``value`` along each route; with ``least``, also the
    least running sum so far at rows where ``mark`` is true."""
    within = Window.partitionBy(*ROUTE, "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = events.withColumn("_sum", F.sum(value).over(within))
    totals = [F.sum(value).alias("_total")]
    if least:
        rows = rows.withColumn("_least", F.min(F.when(F.col("mark"), F.col("_sum"))).over(within))
        totals.append(F.min(F.when(F.col("mark"), F.col("_sum"))).alias("_low"))
    days = rows.groupBy(*ROUTE, "day").agg(*totals)
    before = Window.partitionBy(*ROUTE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_start", F.coalesce(F.sum("_total").over(before), F.lit(0)))
    if least:
        days = days.withColumn("_low", F.min(F.col("_start") + F.col("_low")).over(before))
    out = rows.join(days.drop("_total"), [*ROUTE, "day"]).withColumn(name, F.col("_start") + F.col("_sum"))
    if least:
        out = out.withColumn(least, F.least("_low", F.col("_start") + F.col("_least")))
    return out.drop("_sum", "_start", "_low", "_least")


def rebook(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """(booking_id, customer_id, flight_id, new_flight_id, wait_minutes) of every
    issued booking on a cancelled flight; the last two are NULL without a seat.

    Flights fill in order of departure, each with those who have waited longest.
    """
    timed = flights.select("flight_id", *ROUTE, departure_minute().alias("departs"), is_cancelled("status").alias("cancelled"),
                           F.greatest(F.col("capacity").cast("long") - F.col("occupied"), F.lit(0)).alias("free"), "capacity", "occupied")
    placed = F.col("origin").isNotNull() & F.col("destination").isNotNull() & F.col("departs").isNotNull()
    day = F.floor(F.col("departs") / 1440).alias("day")
    stranded = bookings.where(has_status("status", "EMITIDA")).select("booking_id", "customer_id", "flight_id") \
        .join(timed.where("cancelled").select("flight_id", *ROUTE, "departs"), "flight_id").checkpoint()
    waiting = _running(stranded.where(placed).select("*", day, F.lit(1).alias("one")), ["departs", "flight_id", "booking_id"], "one", "rank")
    seats = timed.where(placed & ~F.col("cancelled") & F.col("capacity").isNotNull() & F.col("occupied").isNotNull() & (F.col("free") > 0))

    # Passengers who leave at the same minute as a flight come after it, since they can't take it.
    groups = stranded.where(placed).groupBy(*ROUTE, "departs").agg(F.count("*").alias("people"))
    events = seats.select("flight_id", *ROUTE, "departs", day, F.lit(True).alias("mark"), (-F.col("free")).alias("change"), "free") \
        .unionByName(groups.select(F.lit("").alias("flight_id"), *ROUTE, "departs", day, F.lit(False).alias("mark"), F.col("people").alias("change"), F.lit(0).alias("free")))
    order = ["departs", F.desc("mark"), "flight_id"]
    events = _running(events, order, "change", "balance", least="lowest")
    served = _running(events.where("mark"), ["departs", "flight_id"], "free", "seats").withColumn("served", F.col("seats") + F.least("lowest", F.lit(0)))
    # Served so far less those of this flight: what the flight before left.
    earlier = Window.partitionBy(*ROUTE, "day").orderBy("departs", "flight_id").rowsBetween(Window.unboundedPreceding, -1)
    last = served.groupBy(*ROUTE, "day").agg(F.max("served").alias("_end"))
    last = last.withColumn("_before", F.max("_end").over(Window.partitionBy(*ROUTE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1))).drop("_end")
    taken = served.join(last, [*ROUTE, "day"]).withColumn("_from", F.coalesce(F.max("served").over(earlier), "_before", F.lit(0))).where("served > _from") \
        .select(*ROUTE, F.col("flight_id").alias("new_flight_id"), F.col("departs").alias("leaves"), F.explode(F.sequence(F.col("_from") + 1, "served")).alias("rank"))
    found = waiting.join(taken, [*ROUTE, "rank"]).select("booking_id", "new_flight_id", (F.col("leaves") - F.col("departs")).alias("wait_minutes"))
    return stranded.join(found, "booking_id", "left").select("booking_id", "customer_id", "flight_id", "new_flight_id", "wait_minutes")


def cancelled_passenger_rebooking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the passengers of cancelled flights find a seat, first come, first served."""
    s = Sources(spark, source_dir)
    checkpoint_dir(spark)
    return rebook(s.flights, s.bookings)
