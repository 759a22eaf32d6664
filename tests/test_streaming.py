"""Streaming jobs on small made-up snapshots: stop, restart and out-of-order arrival.

The stores they leave must equal what the batch operators compute from all input at once.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryException

from headway.operators import revisions as RV
from headway.operators.naming import name_stop_times
from headway.plans.snapshots import read_stored_stop_times, write_stop_time_store
from headway.schemas import STOP_TIME_COLUMNS, STOP_TIMES
from headway.sources.tables import Period
from headway.streaming import snapshots
from headway.streaming.revisions import start_revision_merge
from headway.streaming.snapshots import start_live_arrivals, start_snapshot_ingest

MON = dt.date(2024, 4, 15)
TUE = dt.date(2024, 4, 16)
T0 = dt.datetime(2024, 4, 14, 3, 0)
T1 = dt.datetime(2024, 4, 18, 3, 0)
T2 = dt.datetime(2024, 4, 19, 3, 0)


def _rows(spark, rows):
    full = []
    for d, feed, trip, hour, ext in rows:
        t = f"{hour:02d}:00:00"
        full.append((d, feed, trip, "s1", 1, t, t, hour, ext))
    return spark.createDataFrame(full, STOP_TIMES)


def _sorted(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.select(*STOP_TIME_COLUMNS).collect())


def test_revision_stream_matches_batch_merge_in_any_order(spark, tmp_path):
    base = _rows(
        spark,
        [
            (MON, "f1", "t1", 6, T0),
            (MON, "f1", "t2", 7, T0),
            (MON, "f2", "t3", 8, T0),
            (MON, None, "t4", 9, T0),
        ],
    )
    newest = _rows(spark, [(MON, "f1", "t1", 7, T2), (MON, None, "t4", 10, T1), (TUE, "f9", "t6", 5, T1)])
    older = _rows(spark, [(MON, "f1", "t1", 6, T1), (MON, "f1", "t7", 6, T1)])
    store, log, ckpt, landing = (str(tmp_path / n) for n in ("store", "log", "ckpt", "landing"))
    write_stop_time_store(base, store)

    # The newest revisions land first; the older one arrives after a restart.
    for i, part in enumerate([newest, older]):
        part.coalesce(1).write.mode("overwrite").parquet(f"{landing}/round={i}")
        start_revision_merge(spark, landing, store, log, ckpt).awaitTermination()

    expected = RV.apply_stop_time_revisions(base, newest.unionByName(older))
    assert _sorted(read_stored_stop_times(spark, store)) == _sorted(expected)

    # A rerun over the same files changes nothing.
    start_revision_merge(spark, landing, store, log, ckpt).awaitTermination()
    assert _sorted(read_stored_stop_times(spark, store)) == _sorted(expected)


def test_snapshot_ingest_resumes_without_loss_or_doubling(spark, tmp_path):
    snaps = _rows(
        spark,
        [
            (MON, "f1", "t1", 6, T0),
            (MON, "f1", "t1", 6, T0),
            (MON, None, "t2", 7, T0),
            (TUE, "f1", "t3", 8, T1),
            (TUE, "f3", "t4", 9, T1),
        ],
    )
    trips = spark.createDataFrame(
        [(MON, "f1", "Alder", "t1"), (MON, None, "Nameless Feed", "t2"), (TUE, "f1", "Alder", "t3")],
        "service_date date, feed_key string, name string, trip_id string",
    )
    out, ckpt, landing = (str(tmp_path / n) for n in ("out", "ckpt", "landing"))
    for i, day in enumerate([MON, TUE]):
        snaps.where(F.col("service_date") == F.lit(day)).write.mode("overwrite").parquet(f"{landing}/day={i}")
        start_snapshot_ingest(spark, landing, lambda: trips, out, ckpt).awaitTermination()
        start_snapshot_ingest(spark, landing, lambda: trips, out, ckpt).awaitTermination()

    got = read_stored_stop_times(spark, out, named=True)
    want = name_stop_times(snaps, trips)
    key = [*STOP_TIME_COLUMNS, "name"]
    assert sorted(map(tuple, got.select(*key).collect()), key=str) == sorted(
        map(tuple, want.select(*key).collect()), key=str
    )


def test_names_that_arrive_late_and_a_batch_broken_off(spark, tmp_path, monkeypatch):
    snaps = _rows(spark, [(MON, "f1", "t1", 6, T0), (MON, "f2", "t2", 7, T0), (TUE, "f1", "t3", 8, T1)])
    columns = "service_date date, feed_key string, name string, trip_id string"
    early = [(MON, "f1", "Alder", "t1"), (TUE, "f1", "Alder", "t3")]
    known = {"trips": spark.createDataFrame(early, columns)}
    offices = spark.createDataFrame([(MON, "Alder", "D1"), (MON, "Birch", "D2")], "service_date date, name string, caltrans_district string")
    landing, out, store = (str(tmp_path / n) for n in ("landing", "out", "store"))

    def ingest():
        start_snapshot_ingest(spark, landing, lambda: known["trips"], out, f"{out}_checkpoint").awaitTermination()
        return sorted((r.trip_id, r.name) for r in read_stored_stop_times(spark, out, named=True).collect())

    def arrivals():
        period = Period.of("2024-04-15", "2024-04-16")
        read = (lambda: known["trips"], lambda: offices)
        start_live_arrivals(spark, landing, *read, period, store, f"{store}_checkpoint").awaitTermination()
        rows = spark.read.parquet(f"{store}/arrivals_per_hour").where("n_arrivals > 0").collect()
        return sorted((r.name, r.arrival_hour, r.n_arrivals, r.n_trips) for r in rows)

    snaps.where("service_date = '2024-04-15'").write.parquet(f"{landing}/day=1")
    with monkeypatch.context() as m:  # stops after the named rows are stored
        m.setattr(snapshots, "sink_table", lambda *_: 1 / 0)
        with pytest.raises(StreamingQueryException):
            ingest()
    assert ingest() == [("t1", "Alder")]
    assert arrivals() == [("Alder", 6, 1, 1)]

    known["trips"] = spark.createDataFrame([*early, (MON, "f2", "Birch", "t2")], columns)
    snaps.where("service_date = '2024-04-16'").write.parquet(f"{landing}/day=2")
    assert ingest() == [("t1", "Alder"), ("t2", "Birch"), ("t3", "Alder")]
    assert arrivals() == [("Alder", 6, 1, 2), ("Alder", 8, 1, 2), ("Birch", 7, 1, 1)]
