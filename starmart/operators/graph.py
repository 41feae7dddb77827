"""Iterative graph algorithms on edge DataFrames.

The graphs here are route networks: nodes are airport values and edges the
distinct airport pairs, so both grow with the number of distinct airports, not
with the number of flights.  Every iteration is a join and an aggregation;
lineage is cut with reliable ``checkpoint()`` so a long loop neither grows its
plan without bound nor depends on executors that may be lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         unroll: int = 4, max_rounds: int = 10000) -> DataFrame:
    """(node, component) with the smallest node value reachable through edges
    taken in either direction.

    Min-label propagation over links in both directions plus a self link per
    node, so each step is one join and one aggregation over the previous
    labels; ``unroll`` steps share a job before the labels are checkpointed.
    Converges after at most the graph's diameter in steps.  Edges with a NULL
    end link nothing.
    """
    checkpoint_dir(edges.sparkSession)
    x, y = F.col(src), F.col(dst)
    ends = F.array(*[F.struct(a.alias("a"), b.alias("b")) for a, b in ((x, y), (y, x), (x, x), (y, y))])
    links = _cut(edges.where(x.isNotNull() & y.isNotNull()).select(F.explode(ends).alias("l")).select("l.a", "l.b").distinct())
    # Every node starts as its own component, so the first step needs no join.
    labels = links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component"))
    for _ in range(0, max_rounds, unroll):
        for _ in range(unroll):
            # The self link carries the label that the node had before.
            before = F.max(F.when(F.col("a") == F.col("b"), F.col("component")))
            labels = links.join(labels.select(F.col("node").alias("a"), "component"), "a") \
                .groupBy(F.col("b").alias("node")).agg(F.min("component").alias("component"), before.alias("before"))
        labels = _cut(labels)
        if labels.where("component != before").isEmpty():
            return labels.drop("before")
    raise RuntimeError("connected components did not converge")


def min_hops(edges: DataFrame, src: str = "src", dst: str = "dst",
             max_hops: int = 100000) -> DataFrame:
    """(from_node, to_node, hops) for every ordered pair of different nodes
    where to_node is reachable along directed edges; breadth first, one level
    per round, so the first time a pair appears its hop count is minimal."""
    checkpoint_dir(edges.sparkSession)
    links = _cut(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct())
    frontier = _cut(links.where(F.col("a") != F.col("b"))
                    .select(F.col("a").alias("from_node"), F.col("b").alias("to_node"))
                    .withColumn("hops", F.lit(1)))
    known = frontier
    hops = 1
    while hops < max_hops:
        hops += 1
        step = frontier.join(links, frontier["to_node"] == links["a"]) \
            .select("from_node", F.col("b").alias("to_node")) \
            .where(F.col("from_node") != F.col("to_node")).distinct()
        new = _cut(step.join(known, ["from_node", "to_node"], "left_anti")
                   .withColumn("hops", F.lit(hops)))
        if new.isEmpty():
            return known
        known = _cut(known.unionByName(new))
        frontier = new
    raise RuntimeError("breadth-first search did not finish")


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tolerance: float = 1e-8, unroll: int = 10,
             max_iterations: int = 5000) -> DataFrame:
    """(node, rank) for a weighted directed graph.

    The fixed point of rank(b) = (1 - d)/N + d * (sum_a rank(a) w(a,b)/W(a)
    + D/N), where D is the rank held by nodes without out-links.  Dangling
    nodes pass their rank to a sink row, which spreads it evenly over all N
    nodes one step later; the fixed point is unchanged, and every step is a
    single join and aggregation over the previous ranks.  Iterates until the
    largest relative change over ``unroll`` steps is below ``tolerance``; with
    a contraction rate near the damping factor the remaining error is a small
    multiple of that change (well under 1e-6 relative for the default).
    ``unroll`` steps share a job before the ranks are checkpointed.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    real, sink = F.lit(False), F.lit(True)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"),
                     F.col(weight).cast("double").alias("w"))
    nodes = _cut(e.select(F.col("a").alias("node")).unionByName(e.select(F.col("b").alias("node")))
                 .distinct().withColumn("is_sink", real))
    n = nodes.count()
    if not n:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    out_w = e.groupBy("a").agg(F.sum("w").alias("_W"))
    linked = e.join(out_w, "a").select(
        "a", real.alias("a_sink"), "b", real.alias("b_sink"), (F.col("w") / F.col("_W")).alias("p"))
    to_sink = nodes.join(out_w.withColumnRenamed("a", "node"), "node", "left_anti").select(
        F.col("node").alias("a"), real.alias("a_sink"), F.lit("").alias("b"), sink.alias("b_sink"),
        F.lit(1.0).alias("p"))
    from_sink = nodes.select(F.lit("").alias("a"), sink.alias("a_sink"), F.col("node").alias("b"),
                             real.alias("b_sink"), F.lit(1.0 / n).alias("p"))
    trans = _cut(linked.unionByName(to_sink).unionByName(from_sink))
    states = _cut(nodes.unionByName(spark.createDataFrame([("", True)], "node string, is_sink boolean")))
    rank = _cut(states.select("node", "is_sink",
                              F.when(F.col("is_sink"), F.lit(0.0)).otherwise(F.lit(1.0 / n)).alias("rank")))
    base = (1.0 - damping) / n
    zeros = states.withColumn("_in", F.lit(0.0))
    done = 0
    while done < max_iterations:
        prev = rank
        for _ in range(unroll):
            flow = rank.select(F.col("node").alias("a"), F.col("is_sink").alias("a_sink"), "rank") \
                .join(trans, ["a", "a_sink"]) \
                .select(F.col("b").alias("node"), F.col("b_sink").alias("is_sink"),
                        (F.col("rank") * F.col("p")).alias("_in"))
            # A zero row per node keeps nodes without in-links in the result,
            # so one aggregation yields every node's next rank.
            inflow = flow.unionByName(zeros).groupBy("node", "is_sink").agg(F.sum("_in").alias("_in"))
            rank = inflow.select(
                "node", "is_sink",
                F.when(F.col("is_sink"), F.col("_in"))
                .otherwise(F.lit(base) + F.lit(damping) * F.col("_in")).alias("rank"))
        rank = _cut(rank)
        done += unroll
        delta = rank.where(~F.col("is_sink")).join(
            prev.select("node", "is_sink", F.col("rank").alias("_old")), ["node", "is_sink"]) \
            .agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")).alias("d")).collect()[0]["d"]
        if delta is not None and delta < tolerance:
            return rank.where(~F.col("is_sink")).select("node", "rank")
    raise RuntimeError("pagerank did not converge")
