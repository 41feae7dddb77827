"""Learned estimates over the operational tables.

* cancellation: a logistic regression (Spark ML, distributed training) on
  calendar and flight attributes, fitted on 2025 departures and scoring 2026;
* delay minutes: the median delay per normalised reason in 2025 (the constant
  that minimises absolute error within each reason), from a mergeable
  quantile sketch so no reason's values are collected in one place.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import label_norm
from starmart.operators.lookups import sized_broadcast
from starmart.plans.common import is_cancelled, non_null
from starmart.session import checkpoint_dir
from starmart.sources.tables import Sources

FEATURES_CATEGORICAL = ("month", "weekday", "cabin_norm")


def cancellation_features(flights: DataFrame) -> DataFrame:
    f = non_null(flights, "status", "departure_date")
    return f.select(
        "flight_id", F.year("departure_date").alias("year"),
        is_cancelled("status").cast("double").alias("label"),
        F.month("departure_date").cast("string").alias("month"),
        F.weekday("departure_date").cast("string").alias("weekday"),
        F.coalesce(label_norm("cabin"), F.lit("?")).alias("cabin_norm"),
        F.coalesce(F.col("duration_min").cast("double"), F.lit(0.0)).alias("duration"),
        F.coalesce(F.when(F.col("capacity") > 1000, 1000).otherwise(F.col("capacity")).cast("double"),
                   F.lit(0.0)).alias("seats"))


def cancellation_scores(flights: DataFrame, train_year: int = 2025, score_year: int = 2026) -> DataFrame:
    """(flight_id, p_cancel) for flights departing in ``score_year``; the
    model never reads a label of that year."""
    data = cancellation_features(flights)
    train = data.where(F.col("year") == train_year)
    score = data.where(F.col("year") == score_year).drop("label")
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep")
                for c in FEATURES_CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in FEATURES_CATEGORICAL],
                            outputCols=[f"{c}_v" for c in FEATURES_CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in FEATURES_CATEGORICAL] + ["duration", "seats"],
                                outputCol="features")
    model = Pipeline(stages=[*indexers, encoder, assembler,
                             LogisticRegression(maxIter=50, regParam=0.001)]).fit(train)
    scored = model.transform(score)
    return scored.select("flight_id", vector_to_array("probability")[1].alias("p_cancel"))


def cancellation_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancellation probability of every 2026 flight, learned from 2025."""
    return cancellation_scores(Sources(spark, source_dir).flights)


def delay_examples(delays: DataFrame) -> DataFrame:
    d = non_null(delays, "delay_date").where(F.col("delay_minutes").between(0, 1440))
    return d.select("delay_id", F.year("delay_date").alias("year"),
                    label_norm("reason").alias("reason_norm"), "delay_minutes")


def delay_predictions(delays: DataFrame, train_year: int = 2025, score_year: int = 2026,
                      accuracy: int = 10000) -> DataFrame:
    """(delay_id, predicted_minutes) for reports dated in ``score_year``: the
    training median of the report's normalised reason, or the overall
    training median for a reason not seen in training."""
    ex = delay_examples(delays)
    train = ex.where(F.col("year") == train_year)
    per_reason = train.groupBy("reason_norm").agg(
        F.percentile_approx("delay_minutes", 0.5, accuracy).cast("double").alias("_m"))
    overall = train.agg(F.percentile_approx("delay_minutes", 0.5, accuracy).cast("double")).scalar()
    score = ex.where(F.col("year") == score_year)
    j = score.join(sized_broadcast(per_reason), score["reason_norm"].eqNullSafe(per_reason["reason_norm"]),
                   "left")
    return j.select("delay_id", F.greatest(F.coalesce(F.col("_m"), overall), F.lit(0.0))
                    .alias("predicted_minutes"))


def delay_minutes_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted minutes of every 2026 delay report, learned from 2025."""
    return delay_predictions(Sources(spark, source_dir).delays)


def customer_features(customers: DataFrame, bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Per customer: bookings, issued share, distinct routes booked, age,
    normalised country and tier.  Bookings are reduced per customer first."""
    f = flights.select("flight_id", "origin", "destination")
    per_pair = non_null(bookings, "customer_id").join(f, "flight_id", "left") \
        .groupBy("customer_id", "origin", "destination").agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(label_norm("status") == "EMITIDA").alias("_issued"))
    activity = per_pair.groupBy("customer_id").agg(
        F.sum("_n").alias("bookings"), F.sum("_issued").alias("issued"),
        F.count_if(F.col("origin").isNotNull() & F.col("destination").isNotNull()).alias("routes"))
    c = customers.select("customer_id", "age", F.coalesce(label_norm("country"), F.lit("?")).alias("country"),
                         F.coalesce(label_norm("tier"), F.lit("?")).alias("tier"))
    j = c.join(activity, "customer_id", "left")
    return j.select(
        "customer_id", "country", "tier",
        F.log1p(F.coalesce("bookings", F.lit(0)).cast("double")).alias("log_bookings"),
        F.coalesce(F.col("issued") / F.col("bookings"), F.lit(0.0)).alias("issued_share"),
        F.log1p(F.coalesce("routes", F.lit(0)).cast("double")).alias("log_routes"),
        (F.least(F.greatest(F.coalesce("age", F.lit(45)), F.lit(0)), F.lit(120)) / 100.0).alias("age_scaled"))


def customer_segments_kmeans(customers: DataFrame, bookings: DataFrame, flights: DataFrame,
                             k: int = 6, seed: int = 7) -> DataFrame:
    """(customer_id, segment, distance): k-means segments over booking
    behaviour, age, country and tier (one-hot), trained and applied with
    Spark ML, so the work is spread over the cluster.  Every stage reads the
    features again, so they are written once."""
    checkpoint_dir(customers.sparkSession)
    feats = customer_features(customers, bookings, flights).checkpoint()
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep")
              for c in ("country", "tier")]
    stages.append(OneHotEncoder(inputCols=["country_i", "tier_i"], outputCols=["country_v", "tier_v"],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=["log_bookings", "issued_share", "log_routes", "age_scaled"],
                                  outputCol="_num"))
    stages.append(StandardScaler(inputCol="_num", outputCol="_num_s"))
    stages.append(VectorAssembler(inputCols=["_num_s", "country_v", "tier_v"], outputCol="features"))
    stages.append(KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"))
    model = Pipeline(stages=stages).fit(feats)
    centers = model.stages[-1].clusterCenters()
    out = model.transform(feats)
    # Distance to the assigned centre, computed in the JVM from the k centres.
    arr = vector_to_array("features")
    center = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])[F.col("segment")]
    d = F.sqrt(F.aggregate(F.zip_with(arr, center, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                           lambda acc, x: acc + x))
    return out.select("customer_id", F.col("segment").cast("int"), d.alias("distance"))


def customer_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Behavioural customer segments from bookings, age, country and tier."""
    s = Sources(spark, source_dir)
    return customer_segments_kmeans(s.customers, s.bookings, s.flights)
