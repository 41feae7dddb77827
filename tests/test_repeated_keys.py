"""Repeated keys and the different rows among them."""

from starmart.plans.quality_reports import repeated_keys


def test_versions_are_told_apart_without_a_join(spark):
    rows = [(1, "a", None), (1, None, "a"), (1, "a", None), (2, "a", "b"), (2, "a", "b"), (3, "a", "b"), (None, "a", "b"), (None, "a", "b")]
    got = repeated_keys("t", spark.createDataFrame(rows, "id long, x string, y string"), "id")
    assert {tuple(r) for r in got.collect()} == {("t", "1", 3, 2), ("t", "2", 2, 1)}
    assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()
