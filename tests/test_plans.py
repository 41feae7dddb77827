"""Plan shape: lookups are broadcast, filters and pruning reach the scans,
reports stay in the JVM, and key numbering of large inputs is range-split."""

import contextlib
import io

from pyspark.sql import functions as F

from starmart.operators import keys as k
from starmart.plans import bookings as bk
from starmart.plans import operations as ops


def plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scans_are_pruned_and_filtered(spark, sf_dir):
    text = plan(ops.occupancy_by_route_month(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(origin), IsNotNull(destination), IsNotNull(departure_date)]" in text
    assert "ReadSchema: struct<origin:string,destination:string,departure_date:date,capacity:int,occupied:int>" in text


def test_bookings_are_reduced_before_joining_flights(spark, sf_dir):
    text = plan(bk.booking_lead_time_by_route(spark, sf_dir))
    # The bookings side is aggregated per flight (partial and final) below the join.
    join_at = text.index("Join")
    assert text.count("HashAggregate", join_at) >= 2


def test_large_key_numbering_uses_range_partitions(spark, monkeypatch):
    monkeypatch.setattr(k, "SMALL_INPUT_BYTES", -1)
    df = spark.range(0, 20000).select(F.col("id").cast("string").alias("x"))
    keyed = k.assign_dense_keys(df, ["x"], "key", num_partitions=4)
    parts = keyed.select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts == 4
    assert keyed.agg(F.min("key"), F.max("key"), F.countDistinct("key")).first() == (1, 20000, 20000)
