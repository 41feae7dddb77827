"""The distinct routes and labels that the dimensions are built from."""

from starmart.plans.dimensions import flight_members

SCHEMA = "flight_id string, origin string, destination string, cabin string, status string"


def test_a_flight_is_one_row_of_the_members(spark):
    rows = [("F2", "A", "B", "Y", "ok"), ("F1", "A", "B", "Y", "ok"), ("F3", "A", "B", None, "ok"), ("F4", None, "B", "Y", "ok")]
    flights = spark.createDataFrame(rows, SCHEMA)
    members = flight_members(flights, ("dim_route", "dim_cabin", "dim_status"))
    assert {(r.origin, r.cabin, r.flight_id) for r in members.collect()} == {("A", "Y", "F1"), ("A", None, "F3"), (None, "Y", "F4")}
    assert [tuple(r) for r in flight_members(flights.where("origin = 'A'"), ("dim_route",)).collect()] == [("A", "B", "F1")]


def test_labels_need_no_flight_id(spark):
    flights = spark.createDataFrame([(f"F{i}", "A", "B", "Y", "ok") for i in range(5)], SCHEMA)
    assert [r.asDict() for r in flight_members(flights, ("dim_cabin", "dim_status")).collect()] == [{"cabin": "Y", "status": "ok"}]
