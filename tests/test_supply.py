"""Car balance, cars needed, idle drivers, next legs, cancel index and association on requests whose results can be worked out by hand.

All requests are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from curbside.jobs import association, drivers, profiling, supply
from curbside.streaming.requests import RAW_REQUEST_SCHEMA

DONE, LOST, NONE = "Trip Completed", "Cancelled", "No Cars Available"


@pytest.fixture
def log(spark, tmp_path):
    """Writes requests given as (pickup, driver, status, request time, drop time) on 4 March 2025 and returns their folder."""

    def write(*requests):
        at = dt.datetime(2025, 3, 9)
        rows = [(i, p, d, s, r and f"04-03-2025 {r}:00", e and f"{e}:00", at) for i, (p, d, s, r, e) in enumerate(requests, 1)]
        spark.createDataFrame(rows, RAW_REQUEST_SCHEMA).write.parquet(f"{tmp_path}/ride_requests.parquet")
        return str(tmp_path)

    return write


def test_cars_pile_up_where_trips_end(spark, log):
    base = log(
        ("City", 1, DONE, "08:10", "04-03-2025 09:05"),
        ("City", 2, DONE, "08:50", "04-03-2025 08:59"),
        ("City", None, NONE, "08:55", None),
        ("Airport", 1, DONE, "23:30", "05-03-2025 00:15"),  # over midnight
        ("Airport", 3, DONE, "09:30", "04-03-2025 09:10"),  # ends before it begins: no trip
        ("Airport", 3, None, "09:40", None),
        (None, 3, DONE, "09:40", "04-03-2025 10:10"),
        ("City", 3, DONE, None, None),
    )
    day = dt.datetime(2025, 3, 4)
    found = {tuple(r) for r in supply.car_balance_hourly(spark, base).collect()}
    assert found == {
        ("City", day.replace(hour=8), 3, 1, 2, 0, -2),
        ("Airport", day.replace(hour=8), 0, 0, 0, 1, 1),
        ("Airport", day.replace(hour=9), 2, 0, 0, 1, 2),
        ("Airport", day.replace(hour=23), 1, 0, 1, 0, 1),
        ("City", dt.datetime(2025, 3, 5), 0, 0, 0, 1, 1),
    }


def test_what_drivers_do_after_a_drop_off(spark, log):
    base = log(
        ("City", 1, DONE, "06:00", "04-03-2025 07:00"),  # waits 30 minutes at the Airport
        ("Airport", 1, DONE, "07:30", "04-03-2025 08:30"),  # drives back to the Airport
        ("Airport", 1, DONE, "10:30", "04-03-2025 11:30"),  # no next trip within two hours
        ("Airport", 1, DONE, "13:31", "04-03-2025 14:00"),
        ("City", 2, DONE, "06:10", "04-03-2025 07:10"),  # waits an hour
        ("Airport", 2, DONE, "08:10", "04-03-2025 08:40"),  # the next trip begins before this one ends
        ("City", 2, DONE, "08:20", "04-03-2025 08:50"),
    )
    found = {tuple(r) for r in supply.driver_next_leg(spark, base).collect()}
    assert found == {
        ("Airport", "06 AM - 09 AM", 3, 1, 0, 2, 0, 45.0),
        ("City", "06 AM - 09 AM", 2, 0, 1, 0, 1, None),
        ("City", "09 AM - 12 PM", 1, 1, 0, 0, 0, None),
        ("City", "12 PM - 03 PM", 1, 1, 0, 0, 0, None),
    }


def test_cars_needed_to_serve_everyone(spark, log):
    base = log(
        ("City", 1, DONE, "08:00", "04-03-2025 09:00"),
        ("City", 2, DONE, "08:10", "04-03-2025 08:40"),  # of the two trips the shorter counts as usual
        ("City", None, NONE, "08:20", None),  # would arrive at 08:50
        ("Airport", 1, DONE, "09:00", "05-03-2025 00:30"),  # leaves as the first car arrives; ends on another day
        ("Airport", None, NONE, "08:40", None),
        (None, 3, DONE, "09:40", "04-03-2025 10:10"),
    )
    day = dt.date(2025, 3, 4)
    assert {tuple(r) for r in supply.cars_needed_daily(spark, base).collect()} == {(day, "City", 3, 2, 3), (day, "Airport", 2, 0, 0)}


def test_rides_are_not_shuffled_by_their_two_points(spark, log):
    base = log(*[(("City", "Airport")[i % 2], i, DONE, f"{i % 24:02}:{i % 60:02}", f"05-03-2025 {i % 23:02}:{i % 59:02}") for i in range(3000)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "3000")  # so that the rides count as a large table
    try:
        needed = supply.cars_needed_daily(spark, base)
        assert sum(r.requests for r in needed.collect()) == 3000
        plan = needed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_drivers_idle_when_no_car_was_found(spark, log):
    base = log(
        ("City", 1, DONE, "06:00", "04-03-2025 07:00"),  # idle at the Airport until 08:00
        ("Airport", 1, DONE, "08:00", "04-03-2025 08:30"),
        ("City", 2, DONE, "06:30", "04-03-2025 07:30"),  # idle there until 09:30
        ("City", 3, LOST, "06:30", None),
        *[("Airport", None, NONE, t, None) for t in ("06:59", "07:00", "07:30", "08:00", "09:30", "09:31")],
        ("City", None, NONE, "08:30", None),
        ("City", None, NONE, None, None),
    )
    found = sorted((r.request_id, r.idle_drivers) for r in supply.no_car_idle_drivers(spark, base).collect())
    assert found == list(zip(range(5, 12), [0, 1, 2, 1, 1, 0, 1]))


def test_cancellations_against_the_usual_rate(spark, log):
    """Half of the City's requests at eight are cancelled, none of the Airport's."""
    base = log(
        *[("City", 1, LOST, "08:00", None)] * 2,
        *[("City", 2, DONE, "08:30", "04-03-2025 09:00")] * 2,
        ("Airport", 3, DONE, "08:30", "04-03-2025 09:00"),
        ("City", None, LOST, "08:00", None),
    )
    assert {tuple(r) for r in drivers.driver_cancel_index(spark, base).collect()} == {(1, 2, 2, 1.0, 2.0), (2, 2, 0, 1.0, 0.0), (3, 1, 0, 0.0, None)}


def test_association_of_known_tables(spark, log):
    """The City always fails and the Airport never does; hours say nothing; all requests are on one weekday."""
    requests = [("City", 1, LOST, t, None) for t in ("08:00", "12:00") for _ in range(5)]
    requests += [("Airport", 1, DONE, t, None) for t in ("08:00", "12:00") for _ in range(5)]
    base = log(*requests, ("City", 1, None, "08:00", None), (None, 1, LOST, None, None))
    found = {r.factor: tuple(r)[1:] for r in association.outcome_association(spark, base).collect()}
    assert found == {
        "pickup_point": (20, pytest.approx(20.0), 1, pytest.approx(1.0)),
        "req_hour": (20, pytest.approx(0.0), 1, pytest.approx(0.0)),
        "req_slot": (20, pytest.approx(0.0), 1, pytest.approx(0.0)),
        "req_weekday": (20, pytest.approx(0.0), 0, None),
        "pickup_slot": (20, pytest.approx(20.0), 3, pytest.approx(1.0)),
    }


def test_log_without_requests(spark, log):
    base = log()
    for job in (supply.car_balance_hourly, supply.driver_next_leg, supply.cars_needed_daily, supply.no_car_idle_drivers, association.outcome_association):
        assert job(spark, base).count() == 0


def test_schema_profile(spark, log):
    found = [tuple(r) for r in profiling.schema_profile(spark, log(("City", 1, DONE, None, None), ("City", 1, LOST, None, None))).collect()]
    assert found == [
        (1, "request_id", "bigint", 2), (2, "pickup_point", "string", 2), (3, "driver_id", "bigint", 2), (4, "status", "string", 2),
        (5, "request_timestamp", "string", 2), (6, "drop_timestamp", "string", 2), (7, "received_at", "timestamp_ntz", 2),
    ]
