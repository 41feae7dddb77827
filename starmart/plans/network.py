"""The route network: airports linked by flights.

Airport values compare exactly as stored.  The edge lists are aggregated
from flights first (one row per distinct pair), so the iterative algorithms
work on a graph whose size follows the number of airports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components, min_hops, pagerank
from starmart.plans.common import non_null
from starmart.sources.tables import Sources


def route_edges(flights: DataFrame) -> DataFrame:
    """(src, dst, weight): distinct directed pairs with their flight counts."""
    return non_null(flights, "origin", "destination").groupBy(
        F.col("origin").alias("src"), F.col("destination").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight"))


def airport_groups(flights: DataFrame) -> DataFrame:
    labels = connected_components(route_edges(flights))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("airport"), F.col("component").alias("group_id"), "group_size")


def airport_connected_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports grouped into networks connected by any route, either direction."""
    return airport_groups(Sources(spark, source_dir).flights)


def fewest_hops(flights: DataFrame) -> DataFrame:
    h = min_hops(route_edges(flights))
    return h.select(F.col("from_node").alias("from_airport"), F.col("to_node").alias("to_airport"),
                    F.col("hops").cast("int"))


def airport_min_hops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fewest flights from each airport to each other reachable airport."""
    return fewest_hops(Sources(spark, source_dir).flights)


def airport_importance(flights: DataFrame) -> DataFrame:
    r = pagerank(route_edges(flights))
    return r.select(F.col("node").alias("airport"), F.col("rank").cast("double"))


def airport_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of airports, each route weighted by its number of flights."""
    return airport_importance(Sources(spark, source_dir).flights)
