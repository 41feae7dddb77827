"""Occupied-seat forecast per directed route and month.

Seasonal naive with year-over-year growth: a month is forecast as the same
calendar month one year earlier, scaled by the route's growth over the last
twelve observed months against the twelve before (clipped to [0.5, 2]).
Routes without that month last year fall back to their mean monthly value.
The last month is the latest with at least a tenth of the median month's
flights; the few flights dated later are taken for typing errors.  All steps are aggregations and joins over monthly route totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.common import non_null
from starmart.sources.tables import Sources


def monthly_occupied(flights: DataFrame) -> DataFrame:
    f = non_null(flights, "origin", "destination", "departure_date")
    return f.groupBy("origin", "destination",
                     (F.year("departure_date") * 12 + F.month("departure_date") - 1).alias("m")) \
        .agg(F.sum(F.coalesce(F.col("occupied").cast("long"), F.lit(0))).alias("occupied"),
             F.count(F.lit(1)).alias("flights"))


def last_month(monthly: DataFrame, least_share: float = 0.1) -> int | None:
    """The latest month that is not made of stray dates; None without flights."""
    months = monthly.groupBy("m").agg(F.sum("flights").alias("n"))
    usual = months.agg(F.median("n")).first()[0]
    return months.where(F.col("n") >= least_share * (usual or 0)).agg(F.max("m")).first()[0]


def occupancy_forecasts(flights: DataFrame, horizon: int = 3) -> DataFrame:
    monthly = monthly_occupied(flights)
    last = last_month(monthly)
    route = ["origin", "destination"]
    growth = monthly.groupBy(*route).agg(
        F.sum(F.when(F.col("m").between(F.lit(last) - 11, F.lit(last)), F.col("occupied"))).alias("_recent"),
        F.sum(F.when((F.col("m") <= F.lit(last) - 12) & (F.col("m") > F.lit(last) - 24), F.col("occupied")))
        .alias("_before"),
        F.avg("occupied").alias("_mean"))
    g = F.when(F.col("_before") > 0, F.least(F.greatest(F.col("_recent") / F.col("_before"), F.lit(0.5)),
                                             F.lit(2.0))).otherwise(F.lit(1.0))
    growth = growth.select(*route, g.alias("_g"), "_mean")
    steps = F.sequence(F.lit(1), F.lit(horizon))
    targets = growth.select(*route, "_g", "_mean", F.explode(steps).alias("_h")) \
        .withColumn("m", F.lit(last) + F.col("_h"))
    ago = monthly.select(*route, (F.col("m") + 12).alias("m"), F.col("occupied").alias("_ago"))
    j = targets.join(ago, [*route, "m"], "left")
    fc = F.coalesce(F.col("_ago") * F.col("_g"), F.col("_mean"))
    return j.select(*route, F.floor(F.col("m") / 12).cast("int").alias("year"),
                    (F.col("m") % 12 + 1).cast("int").alias("month"),
                    F.round(fc, 1).alias("forecast_occupied"))


def occupancy_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast occupied seats per route for the three months after the data."""
    return occupancy_forecasts(Sources(spark, source_dir).flights)


