from starmart.plans import operations as ops
from starmart.sources.tables import register_views
from tests.helpers import assert_same


def test_sql_over_registered_views(spark, sf_dir):
    views = register_views(spark, sf_dir, prefix="src_")
    assert "src_flights" in views
    df = spark.sql("""
        SELECT origin, count(*) AS departures
        FROM src_flights WHERE origin IS NOT NULL GROUP BY origin""")
    expected = ops.origin_share(spark.table("src_flights")).select("origin", "departures")
    assert sorted(df.collect()) == sorted(expected.collect())


def test_declared_schema_types(spark, sf_dir):
    register_views(spark, sf_dir, prefix="typed_")
    types = dict(spark.table("typed_delays").dtypes)
    assert types["reported_at"] == "timestamp_ntz" and types["delay_date"] == "date"
    assert_same(spark.table("typed_crew"), "SELECT * FROM crew", sf_dir)
