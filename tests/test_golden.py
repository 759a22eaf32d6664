"""A small data set whose every row exercises one rule, with hand-computed results.

All feeds, trips and operators are made up for the test. Three days with named
service: Monday 2024-04-15, Tuesday 2024-04-16 and Saturday 2024-04-20.
"""

from __future__ import annotations

import datetime as dt

import pytest

from headway.operators.naming import name_stop_times
from headway.plans import arrivals as PA
from headway.schemas import ORGANIZATIONS, STOP_TIMES, TRIPS

MON, TUE, SAT = dt.date(2024, 4, 15), dt.date(2024, 4, 16), dt.date(2024, 4, 20)
PERIOD = ("2024-04-15", "2024-04-20")
EXTRACTED = dt.datetime(2024, 4, 14, 3, 0)

# (date, feed, trip, stop_sequence, arrival_hour) and why each row is here.
STOP_ROWS = [
    (MON, "fa", "t1", 1, 7),  # ordinary row
    (MON, "fa", "t1", 2, 7),  # two arrivals, one trip
    (MON, "fa", "t2", 1, 17),  # second trip
    (MON, "fb", "t1", 1, 8),  # same trip id, another operator
    (MON, "fb", "t9", 1, None),  # a trip but not an arrival
    (MON, "fx", "t1", 1, 3),  # unknown feed: hour 3 never enters the grid
    (TUE, "fa", "t1", 1, 7),  # the trip counts again on a new day
    (TUE, "fa", "t1", None, 9),  # counts 0, but hour 9 enters the grid
    (TUE, "fc", "t1", 1, 12),  # no district, but hour 12 enters the grid
    (SAT, "fa", "t5", 1, 25),  # an hour past midnight is kept
    *((dt.date(2024, 4, d), "fx", "t1", 1, 3) for d in (17, 18, 19)),  # days on which only an unknown feed runs
]
TRIP_ROWS = [
    (MON, "fa", "Alder Transit Schedule"),
    (MON, "fa", "Alder Transit Schedule"),
    (MON, "fb", "Birch Schedule Shuttle"),
    (TUE, "fa", "Alder Transit Schedule"),
    (TUE, "fc", "Cedar Schedule"),
    (SAT, "fa", "Alder Transit Schedule"),
]
ORG_ROWS = [
    (MON, "Alder Transit Schedule", "01 - North"),
    (TUE, "Alder Transit Schedule", "01 - North"),
    (SAT, "Birch Schedule Shuttle", "01 - North"),
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("golden")
    stop_times = [
        (d, f, t, "s1", seq, None if h is None else f"{h:02d}:00:00", None if h is None else f"{h:02d}:00:00", h, EXTRACTED)
        for d, f, t, seq, h in STOP_ROWS
    ]
    trips = [(d, f, n, f"trip-{i}", None, None, None, None, None) for i, (d, f, n) in enumerate(TRIP_ROWS)]
    orgs = [(d, None, n, None, None, district) for d, n, district in ORG_ROWS]
    for name, rows, schema in (
        ("stop_times", stop_times, STOP_TIMES),
        ("trips", trips, TRIPS),
        ("organizations", orgs, ORGANIZATIONS),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(base / f"{name}.parquet"))
    return str(base)


def test_named_rows_groups_and_grid_sizes(spark, golden):
    st = spark.read.parquet(f"{golden}/stop_times.parquet")
    trips = spark.read.parquet(f"{golden}/trips.parquet")
    assert name_stop_times(st, trips).count() == 9
    assert PA.daily_arrival_counts(spark, golden, PERIOD).count() == 7
    assert PA.daily_hourly_arrivals(spark, golden, PERIOD).count() == 13


def test_long_result(spark, golden):
    got = {
        (r.name, r.arrival_hour, r.day_type, r.n_arrivals, r.n_trips, r.caltrans_district)
        for r in PA.arrivals_per_hour(spark, golden, PERIOD).collect()
    }
    north = "01 - North"
    assert got == {
        ("Alder Transit", 7, "weekday", 3, 4, north),
        ("Alder Transit", 8, "weekday", 0, 4, north),
        ("Alder Transit", 9, "weekday", 0, 4, north),
        ("Alder Transit", 12, "weekday", 0, 4, north),
        ("Alder Transit", 17, "weekday", 1, 4, north),
        ("Alder Transit", 25, "weekend", 1, 4, north),
        ("Birch  Shuttle", 7, "weekday", 0, 2, north),
        ("Birch  Shuttle", 8, "weekday", 1, 2, north),
        ("Birch  Shuttle", 17, "weekday", 0, 2, north),
    }


def test_wide_result_in_report_order(spark, golden):
    rows = PA.operator_profiles(spark, golden, PERIOD).orderBy("caltrans_district", "position").collect()
    assert [(r.caltrans_district, r.name, r.n_trips, r.weekday_arrivals, r.weekend_arrivals) for r in rows] == [
        ("01 - North", "Birch  Shuttle", 2, [0, 1, 0], None),
        ("01 - North", "Alder Transit", 4, [3, 0, 0, 0, 1], [1]),
    ]
