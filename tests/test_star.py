import pytest

from starmart.plans import dimensions as dm
from tests.helpers import assert_same


EXTEND_CASES = [
    (dm.dim_route_extend, dm.ROUTE_EXTEND_SQL),
    (dm.dim_flight_extend, dm.FLIGHT_EXTEND_SQL),
    (dm.dim_label_extend, dm.LABEL_EXTEND_SQL),
]
EXTEND_IDS = [c[0].__name__ for c in EXTEND_CASES]


@pytest.mark.parametrize("job,sql", EXTEND_CASES, ids=EXTEND_IDS)
def test_extend_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", EXTEND_CASES, ids=EXTEND_IDS)
def test_extend_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), sql, odd)
