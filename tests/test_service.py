"""Service measures on a few made-up calls, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from headway.operators import quality as Q
from headway.operators import service as S
from headway.operators.quality import latest_call_per_stop
from headway.operators.rollups import feed_hour_rollup, feed_stop_rollup, trip_hour_rollup
from headway.schemas import CALENDAR_EXCEPTIONS, STOP_TIMES, STOPS, TRIPS
from headway.sources.tables import Period

FRI, SAT = dt.date(2024, 4, 19), dt.date(2024, 4, 20)
AT = dt.datetime(2024, 4, 19, 3)


@pytest.fixture(scope="module")
def week(spark):
    calls = [
        (FRI, "fa", "t1", "s1", 1, "07:00:00"),
        (FRI, "fa", "t1", "s1", 1, "07:00:00"),  # repeated row
        (FRI, "fa", "t1", "s2", 2, None),
        (FRI, "fa", "t1", "s3", 5, None),
        (FRI, "fa", "t1", "s4", 6, "07:10:00"),
        (FRI, "fa", "t1", "s5", 7, None),  # no timed call after it
        (FRI, "fa", "t2", "s1", 1, "07:30:00"),
        (FRI, "fa", "t3", "s1", 1, "08:10:00"),
        (SAT, None, "t1", "s1", 1, "25:00:00"),
    ]
    rows = [(*c, c[5], None if c[5] is None else int(c[5][:2]), AT) for c in calls]
    trips = [(d, f, "Alder", t, "r1", None, None, None, t) for d, f, t in {(c[0], c[1], c[2]) for c in calls}]
    names = [(FRI, "fa", "Alder"), (SAT, None, "Alder")]
    return (
        spark.createDataFrame(rows, STOP_TIMES),
        spark.createDataFrame(trips * 2, TRIPS),
        spark.createDataFrame(names, "service_date date, feed_key string, name string"),
    )


def found(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_trips_per_hour(week):
    got = found(S.operator_hour_trips(trip_hour_rollup(week[0]), week[2]))
    assert got == {
        ("Alder", "weekday", 7, 2, 4, 2.0),
        ("Alder", "weekday", 8, 1, 1, 1.0),
        ("Alder", "weekend", 25, 1, 1, 1.0),
    }


def test_headways(week):
    line = ("Alder", "r1", None, "s1", "weekday")
    assert found(S.route_headways(week[0], week[1])) == {(*line, 7, 1, 30.0, 30.0), (*line, 8, 1, 40.0, 40.0)}


def test_periods_side_by_side(spark):
    schema = "name string, arrival_hour tinyint, day_type string, n_arrivals bigint"
    one = spark.createDataFrame([("A", 7, "weekday", 10)], schema)
    two = spark.createDataFrame([("A", 7, "weekday", 5), ("A", 9, "weekend", 4)], schema)
    whole, weekdays = Period.of("2024-04-15", "2024-04-21"), Period.of("2024-04-15", "2024-04-19")
    assert found(S.compare_periods(one, two, weekdays, whole)) == {
        ("A", "weekday", 7, 10, 5, 2.0, 1.0, -1.0),
        ("A", "weekend", 9, 0, 4, None, 2.0, None),
    }
    assert {r.change for r in S.compare_periods(two, two, whole, whole).collect()} == {0.0}


def test_holidays_count_as_weekend(spark, week):
    holidays = spark.createDataFrame([(FRI, "fa", "holiday", None)] * 2 + [(SAT, "fa", "extra_service", None)], CALENDAR_EXCEPTIONS)
    got = found(S.holiday_aware_profiles(feed_hour_rollup(week[0]), week[2], holidays))
    assert {r[2] for r in got} == {*range(24), 25} and {r[1] for r in got} == {"weekend"}
    assert {r for r in got if r[3]} == {("Alder", "weekend", h, n, 2, n / 2) for h, n in ((7, 4), (8, 1), (25, 1))}


def test_stops_on_the_map(spark, week):
    rows = [(FRI, "fa", "s1", "Old", 1.0, 2.0), (FRI, "fa", "s1", "New", 1.0, 2.0), (SAT, "fa", "s1", "Unserved", 0.0, 0.0)]
    got = found(S.stop_service_map(feed_stop_rollup(week[0]), week[2], spark.createDataFrame(rows * 2, STOPS)))
    assert ("Alder", "s1", "New", 1.0, 2.0, 4, 1) in got and ("Alder", "s5", None, None, None, 1, 0) in got
    assert len(got) == 5


def test_untimed_calls_between_timed_ones(week):
    got = {(r.trip_id, r.stop_id): r[5:] for r in S.fill_untimed_arrivals(latest_call_per_stop(week[0])).collect() if r.feed_key}
    assert got == {
        ("t1", "s1"): (25200, 7, False),
        ("t1", "s2"): (25400, 7, True),
        ("t1", "s3"): (25600, 7, True),
        ("t1", "s4"): (25800, 7, False),
        ("t1", "s5"): (None, None, False),
        ("t2", "s1"): (27000, 7, False),
        ("t3", "s1"): (29400, 8, False),
    }


def test_more_trips_are_filled_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(Q, "TASK_ROWS", 6)
    calls = [(FRI, "fa", f"t{k}", "s", n, at, at, None, AT) for k in range(200) for n, at in enumerate(("07:00:00", None, "07:10:00"))]
    filled = S.fill_untimed_arrivals(latest_call_per_stop(spark.createDataFrame(calls, STOP_TIMES)))
    assert filled.rdd.getNumPartitions() == 101
    assert sorted(r.arrival_second for r in filled.collect()) == [25200] * 200 + [25500] * 200 + [25800] * 200
