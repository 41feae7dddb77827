import pytest

from starmart.plans import operations as ops
from tests.helpers import assert_same

CASES = [
    (ops.occupancy_by_route_month, ops.ROUTE_MONTH_OCCUPANCY_SQL),
    (ops.cabin_load_factor, ops.CABIN_OCCUPANCY_SQL),
    (ops.bidirectional_route_stats, ops.PAIR_OCCUPANCY_SQL),
    (ops.top_routes_by_occupied_seats, ops.TOP_ROUTES_SQL),
    (ops.hub_share, ops.ORIGIN_SHARE_SQL),
    (ops.airport_daily_departures, ops.DAILY_DEPARTURES_SQL),
    (ops.route_running_occupied, ops.RUNNING_OCCUPIED_SQL),
    (ops.route_monthly_change, ops.MONTHLY_CHANGE_SQL),
    (ops.monthly_kpi_rollup, ops.KPI_ROLLUP_SQL),
    (ops.cancellation_rate_by_month, ops.MONTHLY_CANCELLATIONS_SQL),
    (ops.route_punctuality, ops.PUNCTUALITY_SQL),
    (ops.flight_calendar, ops.DEPARTURES_CALENDAR_SQL),
    (ops.route_first_flight, ops.FIRST_FLIGHT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), sql, odd)
