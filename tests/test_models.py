"""Learned estimates: held-out quality on the later year."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starmart.plans import models as md
from starmart.sources.tables import Sources


def test_cancellation_model_beats_chance(spark, sf_dir):
    flights = Sources(spark, sf_dir).flights
    scores = md.cancellation_model(spark, sf_dir)
    truth = md.cancellation_features(flights).where(F.col("year") == 2026).select("flight_id", "label")
    assert scores.count() == truth.count()
    joined = scores.join(truth, "flight_id")
    assert joined.where((F.col("p_cancel") < 0) | (F.col("p_cancel") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_cancel", labelCol="label",
                                        metricName="areaUnderROC").evaluate(joined)
    assert auc >= 0.53


def test_delay_model_beats_median(spark, sf_dir):
    delays = Sources(spark, sf_dir).delays
    ex = md.delay_examples(delays)
    median = ex.where(F.col("year") == 2025).agg(F.percentile("delay_minutes", 0.5)).first()[0]
    test = ex.where(F.col("year") == 2026)
    pred = md.delay_minutes_model(spark, sf_dir)
    assert pred.count() == test.count()
    j = test.join(pred, "delay_id")
    mae = j.agg(F.avg(F.abs(F.col("delay_minutes") - F.col("predicted_minutes")))).first()[0]
    base = test.agg(F.avg(F.abs(F.col("delay_minutes") - F.lit(median)))).first()[0]
    assert pred.where(F.col("predicted_minutes") < 0).count() == 0
    assert mae <= 0.97 * base
