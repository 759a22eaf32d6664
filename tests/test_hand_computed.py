"""Quality checks, district tables and service measures on a few made-up rows, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from headway.operators import patterns as P
from headway.operators import quality as Q
from headway.operators import report as R
from headway.operators.naming import feed_names
from headway.schemas import ORGANIZATIONS, STOP_TIMES, TRIPS

MON, TUE, WED = (dt.date(2024, 4, d) for d in (15, 16, 17))
LONG = "caltrans_district string, source_name string, name string, day_type string, arrival_hour tinyint, n_arrivals long, n_trips long"
LONG_ROWS = [
    ("01", "Alder Schedule", "Alder", "weekday", 7, 6, 9),
    ("01", "Alder Schedule", "Alder", "weekday", 8, 0, 9),
    ("01", "Alder Schedule", "Alder", "weekday", 25, 3, 9),
    ("02", "Alder Schedule", "Alder", "weekday", 7, 6, 9),  # the same operator in a second district
    ("02", "Alder Schedule", "Alder", "weekday", 8, 0, 9),
    ("02", "Alder Schedule", "Alder", "weekday", 25, 3, 9),
    ("01", "Alder", "Alder", "weekday", 7, 1, 2),  # another operator with the same display name
    (None, "Birch", "Birch", "weekend", 12, 0, 4),
    (None, "Birch", "Birch", "weekend", 24, 0, 4),
]


def found(df) -> set:
    rows = [tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(scope="module")
def long(spark):
    return spark.createDataFrame(LONG_ROWS, LONG)


@pytest.fixture(scope="module")
def stop_times(spark):
    rows = [(MON, "f1", 1, dt.datetime(2024, 4, 15, 23, 59)), (MON, "f1", 1, dt.datetime(2024, 4, 15, 23, 59)),
            (MON, "f1", 1, dt.datetime(2024, 4, 18)), (MON, None, 1, dt.datetime(2024, 4, 16)),
            (MON, None, None, dt.datetime(2024, 4, 17, 5)), (WED, "f1", 1, dt.datetime(2024, 4, 20, 1))]
    return spark.createDataFrame([(d, f, "t", "s", n, None, None, 7, at) for d, f, n, at in rows], STOP_TIMES)


@pytest.fixture(scope="module")
def trips(spark):
    rows = [(MON, "f1", "b"), (MON, "f1", "B"), (MON, "f1", "b"), (MON, None, "x"), (MON, None, "x "), (TUE, "f1", "b"),
            (TUE, "f2", "b"), (TUE, "f2", None), (WED, "f1", "b")]
    return spark.createDataFrame([(d, f, n, "t", "r", None, None, None, str(k)) for k, (d, f, n) in enumerate(rows)], TRIPS)


def test_late_snapshots_count_from_the_earliest_extraction(stop_times):
    late = {(MON, None, dt.datetime(2024, 4, 16), 1, 2), (WED, "f1", dt.datetime(2024, 4, 20, 1), 3, 1)}
    assert found(Q.late_snapshots(stop_times)) == late


def test_whole_row_repeats_go(stop_times):
    assert Q.dedup_stop_times(stop_times).count() == 5


@pytest.mark.parametrize("job", [Q.dedup_stop_times, Q.latest_call_per_stop])
def test_more_stop_times_go_to_more_tasks(spark, monkeypatch, job):
    monkeypatch.setattr(Q, "TASK_ROWS", 4)
    calls = [(MON, "f1", f"t{k}", "s", 1, None, None, 7, dt.datetime(2024, 4, 15)) for k in range(400)]
    once = job(spark.createDataFrame(calls * 2, STOP_TIMES))
    assert once.rdd.getNumPartitions() == 200 and found(once) == set(calls)


def test_missing_service_days(spark, stop_times, trips):
    days = spark.createDataFrame([(MON,), (TUE,), (dt.date(2024, 4, 18),)], "service_date date")
    organizations = spark.createDataFrame([(TUE, "f1", "b", None, None, None)], ORGANIZATIONS)
    assert found(Q.missing_service_days(days, stop_times, trips, organizations)) == {
        (MON, True, True, False, 1),  # a feed without a key isn't counted
        (TUE, False, True, True, 0),
        (dt.date(2024, 4, 18), False, False, False, 0),
    }


def test_feeds_with_several_names_and_feed_versions(trips):
    assert found(Q.feeds_with_several_names(feed_names(trips))) == {(MON, "f1", 2, ("B", "b")), (MON, None, 2, ("x", "x "))}
    assert found(Q.feed_versions(trips)) == {("b", "f1", MON, WED, 3, 2), ("b", "f2", TUE, TUE, 1, 2), ("B", "f1", MON, MON, 1, 1)}


def test_districts_of_operators(spark):
    crosswalk = [("a", "02"), ("a", "01"), ("b", None), ("b", "01"), ("c", None), ("d", "01")]
    crosswalk = spark.createDataFrame(crosswalk, "name string, caltrans_district string")
    assert found(R.operators_in_several_districts(crosswalk)) == {("a", 2, ("01", "02"), False), ("b", 2, ("01",), True)}
    named = spark.createDataFrame([("b", 5), ("c", 6), ("d", 7), ("e", 8)], "name string, n_rows long")
    assert found(R.unmapped_operators(named, crosswalk)) == {("c", "null_district", 6), ("e", "no_crosswalk", 8)}


def test_district_tables(spark, long):
    assert found(R.cleaned_name_collisions(long)) == {("01", "Alder", 2, ("Alder", "Alder Schedule"))}
    totals = R.district_hourly_totals(long)
    assert found(totals) == {
        ("01", "weekday", 7, 7, 2), ("01", "weekday", 8, 0, 1), ("01", "weekday", 25, 3, 1),
        ("02", "weekday", 7, 6, 1), ("02", "weekday", 8, 0, 1), ("02", "weekday", 25, 3, 1),
        (None, "weekend", 12, 0, 1), (None, "weekend", 24, 0, 1),
    }
    assert found(R.district_profiles(totals)) == {
        ("01", "weekday", (7, 8, 25), (7, 0, 3)), ("02", "weekday", (7, 8, 25), (6, 0, 3)),
    }
    profiles = [("01", "a1", "a", 5), ("01", "a0", "a", 5), ("01", "b", "b", 5), ("01", "c", "c", 9), ("02", "d", "d", 1)]
    profiles = spark.createDataFrame(profiles, "caltrans_district string, source_name string, name string, n_trips long")
    assert found(R.top_operators_per_district(profiles, 3)) == {
        ("01", 1, "c", "c", 9), ("01", 2, "a0", "a", 5), ("01", 3, "a1", "a", 5), ("02", 1, "d", "d", 1),
    }


def test_measures_count_an_operator_of_two_districts_once(long):
    summary = P.profile_summary(long).select("source_name", "name", "day_type", "mean_n", "min_n", "max_n")
    assert found(summary) == {
        ("Alder Schedule", "Alder", "weekday", 3.0, 0, 6), ("Alder", "Alder", "weekday", 1.0, 1, 1), ("Birch", "Birch", "weekend", 0.0, 0, 0),
    }
    # Birch has an hour past midnight, but no arrivals in it.
    assert found(P.after_midnight_service(long)) == {("Alder Schedule", "weekday", 3, 25, 3 / 9)}


def test_time_bands_fold_hours_past_midnight(long):
    bands = P.time_of_day_totals(P.hour_profiles(long)).select("source_name", "band", "n", "share")
    none = dict.fromkeys(["owl", "early", "am_peak", "midday", "pm_peak", "evening"], 0)
    wanted = {"Alder Schedule": none | {"owl": 3, "am_peak": 6}, "Alder": none | {"am_peak": 1}, "Birch": none}
    assert found(bands) == {
        (s, b, n, n / sum(by.values()) if sum(by.values()) else None) for s, by in wanted.items() for b, n in by.items()
    }
