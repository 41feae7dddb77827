from pyspark.sql import functions as F

from starmart.plans import forecast as fo
from starmart.plans import matching as mt
from starmart.plans import models as md


def _customers(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, name string, country string, age int, "
                                       "is_frequent boolean, tier string")


def test_fuzzy_matching_links_one_edit_apart(spark):
    # Made-up customers: spelling variants of one person and unrelated records.
    rows = [("C1", "María López", "Norland", 30, True, "Oro"),
            ("C2", "Maria López", "norland ", 30, True, "Oro"),
            ("C3", "María Lópezz", "Norland", 30, False, None),
            ("C4", "María López", "Norland", 31, True, "Oro"),
            ("C5", "Pedro Ruiz", "Norland", 30, True, "Oro"),
            ("C6", None, "Norland", 30, True, "Oro")]
    got = sorted(tuple(r) for r in mt.match_groups(_customers(spark, rows)).collect())
    assert got == [("C1", "C1", 3), ("C2", "C1", 3), ("C3", "C1", 3)]


def test_forecast_covers_months_after_the_data(spark, sf_dir):
    f = fo.occupancy_forecast(spark, sf_dir)
    months = {(r.year, r.month) for r in f.select("year", "month").distinct().collect()}
    assert months == {(2027, 1), (2027, 2), (2027, 3)}
    assert f.where(F.col("forecast_occupied").isNull()).count() == 0
    routes = fo.monthly_occupied(spark.read.parquet(f"{sf_dir}/flights.parquet")) \
        .select("origin", "destination").distinct().count()
    assert f.count() == 3 * routes


def test_clusters_assign_every_customer(spark, sf_dir):
    c = md.customer_clusters(spark, sf_dir)
    n = spark.read.parquet(f"{sf_dir}/customers.parquet").count()
    assert c.count() == n
    assert c.select("customer_id").distinct().count() == n
    assert c.select("segment").distinct().count() == 6


def test_clusters_read_the_sources_once(spark, sf_dir):
    assert md.customer_clusters(spark, sf_dir).inputFiles() == []
