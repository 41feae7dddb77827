"""Small hand-written inputs with known results."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions.numeric import percent_half_up
from starmart.operators.graph import pagerank
from starmart.plans.common import fresh_warehouse
from starmart.plans.dimensions import DimensionLimitError, load_dimensions
from starmart.plans.forecast import occupancy_forecasts
from starmart.plans.ingest import crew_checked, write_checked
from starmart.plans.matching import match_groups


def test_percent_of_large_and_negative_totals(spark):
    rows = spark.createDataFrame([(3_100_000_000_0, 6_200_000_000_0), (-1, 4), (1, -4), (5, 0)], "n bigint, d bigint")
    got = [r[0] for r in rows.select(percent_half_up("n", "d")).collect()]
    assert got == [Decimal("50.00"), Decimal("-25.00"), Decimal("-25.00"), None]


def test_names_match_only_one_edit_apart(spark):
    # Made-up names: abcd and bcde share "bcd" but are two edits apart.
    names = {"1": "abcd", "2": "bcde", "3": "klmno", "4": "klmo", "5": "stuv", "6": "stxv", "7": None}
    rows = spark.createDataFrame([(k, v, "Norland", 30) for k, v in names.items()],
                                 "customer_id string, name string, country string, age int")
    groups = {r.customer_id: r.match_group for r in match_groups(rows).collect()}
    assert groups == {"3": "3", "4": "3", "5": "5", "6": "5"}


def test_forecast_follows_the_data_and_ignores_stray_dates(spark):
    days = [dt.date(2028, m, 10) for m in range(1, 13) for _ in range(20)] + [dt.date(2031, 5, 1)]
    flights = spark.createDataFrame([(f"F{i}", "AAA", "BBB", d, 10) for i, d in enumerate(days)],
                                    "flight_id string, origin string, destination string, departure_date date, occupied int")
    got = {(r.year, r.month): r.forecast_occupied for r in occupancy_forecasts(flights).collect()}
    assert got == {(2029, 1): 200.0, (2029, 2): 200.0, (2029, 3): 200.0}


def test_pagerank_of_nothing_is_empty(spark):
    edges = spark.createDataFrame([], "src string, dst string, weight double")
    assert pagerank(edges).where(F.col("rank") > 0).count() == 0


def test_ingest_separates_quarantine_and_runs_again(spark):
    wh = fresh_warehouse(spark, "crew")
    schema = "crew_id string, name string, role string, assigned_flights int, monthly_hours int"

    def ingest(*ids):
        rows = spark.createDataFrame([(i, "Ana", None, 1, 2) for i in ids], schema)
        returned = {r.crew_id for r in write_checked(wh, "crew", crew_checked(rows)).collect()}
        assert returned == set(ids)
        return [{r.crew_id for r in wh.read(t).collect()} for t in ("crew", "crew_quarantine")]

    too_long = "T" * 40
    assert ingest("T1", too_long) == [{"T1"}, {too_long}]
    assert ingest("T2") == [{"T2"}, set()]
    assert ingest() == [set(), set()]


def test_overlong_label_stops_the_dimension_job_before_any_write(spark):
    flights = spark.createDataFrame([("F1", "AAA", "BBB", "Turista", "x" * 30)],
                                    "flight_id string, origin string, destination string, cabin string, status string")
    wh = fresh_warehouse(spark, "labels")
    with pytest.raises(DimensionLimitError):
        load_dimensions(wh, flights, None)
    assert not any(wh.exists(t) for t in ("dim_date", "dim_route", "dim_cabin", "dim_status"))
