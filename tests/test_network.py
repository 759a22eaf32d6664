"""Versions of stops, speeds between them and feed-days that close, on made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from headway.operators import network as N
from headway.schemas import STOP_TIME_COLUMNS, STOP_TIMES
from headway.streaming.closing import FeedDayClosing, late_stop_times, published_arrivals, start_feed_day_closing

D = [dt.date(2024, 4, d) for d in range(30)[1:]]
STOPS = "service_date date, feed_key string, stop_id string, stop_name string, stop_lat double, stop_lon double"
NAMES = "service_date date, feed_key string, name string"


def found(df) -> set:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_stop_versions(spark):
    rows = [
        (D[0], "f1", "a", "Main", 1.0, 2.0),
        (D[0], "f1", "a", "Main", 1.0, 2.0),  # repeated row
        (D[0], "f1", "a", None, 1.0, 2.0),  # a missing name comes last
        (D[3], "f2", "a", "Main", 1.0, 2.0),  # no snapshot on D[1] and D[2], new feed
        (D[4], "f2", "a", "Main St", 1.0, 2.0),  # renamed
        (D[5], "f2", "a", "Main", 1.0, 2.0),  # and back
        (D[0], "f1", "b", None, None, None),
        (D[3], "f2", "b", None, None, None),
        (D[5], "f2", "b", None, None, None),  # missed D[4]
        (D[0], "f3", "a", "Nobody's", 1.0, 2.0),
    ]
    trips = spark.createDataFrame([(D[9], "f1", "Alder"), (D[3], "f2", "Alder"), (D[3], "f2", "Birch"), (D[3], "f3", None)], NAMES)
    birch = {
        ("Birch", "a", D[3], D[3], "Main", 1.0, 2.0),
        ("Birch", "a", D[4], D[4], "Main St", 1.0, 2.0),
        ("Birch", "a", D[5], D[5], "Main", 1.0, 2.0),
        ("Birch", "b", D[3], D[3], None, None, None),
        ("Birch", "b", D[5], D[5], None, None, None),
    }
    alder = {("Alder", s, D[0] if end == D[3] else start, end, *rest) for _, s, start, end, *rest in birch}
    stops = spark.createDataFrame(rows, STOPS)
    assert found(N.stop_history(stops, trips)) == alder | birch
    assert N.stop_history(stops.limit(0), trips).count() == 0


def test_segment_speeds(spark):
    calls = [
        (D[0], "f1", "t1", 1, "a", 3600), (D[0], "f1", "t1", 5, "b", 3700), (D[0], "f1", "t1", 6, "a", 3650),
        (D[0], "f1", "t1", 7, "x", None), (D[0], "f1", "t1", 8, "b", 3650), (D[0], "f1", "t1", 9, "nowhere", 3700),
        (D[1], "f1", "t1", 1, "a", 7199), (D[1], "f1", "t1", 2, "b", 7499),
    ]
    calls = [(*c, None if c[5] is None else c[5] // 3600) for c in calls]
    columns = "service_date date, feed_key string, trip_id string, stop_sequence long, stop_id string, arrival_second long, arrival_hour int"
    stops = [
        (D[0], "f1", "a", None, 0.0, 0.0), (D[0], "f1", "b", None, 0.0, 0.01), (D[0], "f1", "b", None, 0.0, 0.02),
        (D[1], "f1", "a", None, 0.0, 0.0), (D[1], "f1", "b", None, 0.0, 0.03), (D[1], "f1", "b", None, -91.0, 0.0),
        (D[0], "f1", "nowhere", None, None, 0.0),
    ]
    names = spark.createDataFrame([(D[0], "f1", "Alder"), (D[1], "f1", "Alder")], NAMES)
    got = N.segment_speeds(spark.createDataFrame(calls, columns), names, spark.createDataFrame(stops, STOPS)).collect()
    # Three runs from a to b: 0.01 degrees in 100 s and in 0 s, and 0.03 degrees in 300 s.
    degree = math.radians(1) * 6_371_000
    assert [tuple(r)[:5] for r in got] == [("Alder", "a", "b", 1, 3)]
    assert got[0].metres == pytest.approx(0.05 * degree / 3)
    assert got[0].speed_kmh == pytest.approx(0.05 * degree / 400 * 3.6)


def stop_times(spark, rows):
    """Rows of (day, feed, hour, sequence, extraction)."""
    return spark.createDataFrame([(d, f, "t", "s", n, None, None, h, at) for d, f, h, n, at in rows], STOP_TIMES)


FIRST, SECOND = dt.datetime(2024, 4, 1, 3), dt.datetime(2024, 4, 3, 23, 59, 59, 999999)
DEADLINE, AFTER = dt.datetime(2024, 4, 4), dt.datetime(2024, 4, 4, 9)
ARRIVING = [
    [(D[0], "f1", 7, 1, FIRST), (D[0], "f1", 7, 1, FIRST), (D[0], None, 8, None, FIRST), (D[0], "f1", None, 1, FIRST)],
    [(D[0], "f1", 7, 2, SECOND), (D[1], "f1", 9, 1, SECOND)],
    [(D[0], "f1", 7, 3, DEADLINE), (D[1], "f1", 9, 2, DEADLINE)],
    [(D[0], "f2", 7, 4, AFTER), (D[0], "f1", 7, 5, AFTER)],
]
PUBLISHED = {(D[0], "f1", 7, 3), (D[0], None, 8, 0)}  # the next day is still open


@pytest.mark.parametrize("cuts", [[1, 2, 3, 4], [4], [2, 4]])
def test_feed_days_close_once_however_the_stream_is_cut(spark, tmp_path, cuts):
    landing, store, checkpoint = (str(tmp_path / n) for n in ("landing", "store", "checkpoint"))
    for start, end in zip([0, *cuts], cuts):
        rows = [r for part in ARRIVING[start:end] for r in part]
        stop_times(spark, rows).coalesce(1).write.parquet(f"{landing}/{end}")
        start_feed_day_closing(spark, landing, store, checkpoint).awaitTermination()
    start_feed_day_closing(spark, landing, store, checkpoint).awaitTermination()
    assert found(published_arrivals(spark, store)) == PUBLISHED
    late = late_stop_times(spark, store)
    assert late.columns == STOP_TIME_COLUMNS
    assert found(late.select("feed_key", "stop_sequence")) == {("f1", 3), ("f2", 4), ("f1", 5)}


def test_a_replayed_batch_and_rows_out_of_order_change_nothing_published(spark, tmp_path):
    close = FeedDayClosing(str(tmp_path), days=3)
    for batch_id, rows in enumerate([*ARRIVING, [], [(D[0], "f1", 7, 6, FIRST)]]):
        for _ in range(2):
            close(stop_times(spark, rows), batch_id)
    assert found(published_arrivals(spark, str(tmp_path))) == PUBLISHED
    assert late_stop_times(spark, str(tmp_path)).where("stop_sequence = 6").count() == 1
