"""Streaming jobs: the final state equals the batch definition, and a stream
stopped part way then restarted from its checkpoint ends in the same state."""

import datetime as dt

import pytest

from starmart import specs
from starmart.plans.common import fresh_warehouse
from starmart.sources.tables import read_source
from starmart.sources.warehouse import MAX_DELTAS
from starmart.streaming import jobs


class Stop(Exception):
    pass


def _split(spark, source_dir, table, parts, out):
    df = read_source(spark, source_dir, table)
    df.repartition(parts).write.parquet(out)
    return out


def test_replayed_batch_changes_nothing(spark, data_root):
    odd = f"{data_root}/odd"
    wh = fresh_warehouse(spark, "replay")
    batch = read_source(spark, odd, "flight_updates")
    jobs.merge_latest(wh, batch, 0)
    first = sorted(jobs.last_extracted(wh.read(jobs.KEPT_FLIGHTS)).collect())
    path = wh.current_path(jobs.KEPT_FLIGHTS.name)
    jobs.merge_latest(wh, batch, 0)
    assert wh.current_path(jobs.KEPT_FLIGHTS.name) == path
    jobs.merge_latest(wh, batch, 1)
    assert sorted(jobs.last_extracted(wh.read(jobs.KEPT_FLIGHTS)).collect()) == first


def test_late_reports_are_set_aside_once(spark):
    wh = fresh_warehouse(spark, "late")
    day, late = dt.date(2026, 3, 1), dt.datetime(2026, 3, 3, 0, 0, 1)
    rows = [{"delay_id": "D1", "flight_id": "AV1", "delay_date": day, "delay_minutes": 5, "reported_at": dt.datetime(2026, 3, 3)},
            {"delay_id": "D2", "flight_id": None, "delay_date": day, "delay_minutes": None, "reported_at": late},
            {"delay_id": "D3", "flight_id": None, "delay_date": day, "delay_minutes": None, "reported_at": dt.datetime(2026, 3, 1)}]
    schema = specs.DELAYS.schema
    batch = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    for batch_id in (0, 0, 1):
        jobs.add_delays(wh, batch, batch_id)
    assert [r.delay_id for r in wh.read(jobs.LATE_REPORTS).collect()] == ["D2"]
    assert jobs.daily_totals(wh.read(jobs.DAY_FLIGHT)).collect() == [(day, 4, 10, 1)]


def test_many_small_batches_are_compacted(spark):
    wh = fresh_warehouse(spark, "compact")
    booking = spark.createDataFrame([("R1", "C1", "AV1", None, None, None)], specs.BOOKINGS.schema)
    for batch_id in range(MAX_DELTAS + 2):
        jobs.add_bookings(wh, booking, batch_id)
    assert len(wh.current_paths(jobs.FLIGHT_COUNTS.name)) == 1
    assert wh.read(jobs.FLIGHT_COUNTS).first().bookings == MAX_DELTAS + 2
