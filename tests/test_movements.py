"""Vehicles, breaks, stop patterns, transfers, summaries and names on made-up calls, worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from headway.operators import estimates as E
from headway.operators import movements as M
from headway.operators import summary as U
from headway.operators.naming import name_by_last_known
from headway.operators.rollups import trip_hour_rollup
from headway.plans import service as PV
from headway.plans import snapshots as PS
from headway.schemas import STOP_TIMES, TRIPS

FRI, SAT, SUN = (dt.date(2024, 4, d) for d in (19, 20, 21))
AT = dt.datetime(2024, 4, 19, 3)
NAMES = "service_date date, feed_key string, name string"


def calls(spark, rows):
    """Rows of (day, feed, trip, stop, sequence, arrival, departure)."""
    full = [(*r, None if r[5] is None or not r[5][:2].isdigit() else int(r[5][:2]), AT) for r in rows]
    return spark.createDataFrame(full, STOP_TIMES)


def trip_rows(spark, rows):
    """Rows of (day, feed, name, trip, route)."""
    return spark.createDataFrame([(*r, None, None, None, f"{r[0]}{r[3]}") for r in rows], TRIPS)


def found(df) -> set:
    return {tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect()}


def test_vehicles_in_service(spark):
    rows = [
        (FRI, "fa", "t1", "a", 1, "07:00:00", "07:01:00"),
        (FRI, "fa", "t1", "b", 2, "07:30:00", None),
        (FRI, "fa", "t1", "b", 2, "07:30:00", None),  # repeated row
        (FRI, "fa", "t2", "a", 1, "07:30:00", "07:30:00"),  # starts as t1 ends
        (FRI, "fa", "t2", "b", 2, "08:30:00", "08:30:00"),
        (FRI, None, "t3", "a", 1, "08:00:00", "bad"),
        (FRI, None, "t3", "b", 2, None, "25:00:00"),
        (FRI, "fa", "t4", "a", 1, None, None),  # no times
        (FRI, "fa", "t5", "a", 1, "09:00:00", "09:00:00"),  # never under way
        (SAT, "fa", "t6", "a", 1, "09:00:00", "09:00:00"),
        (SAT, "unnamed", "t7", "a", 1, "09:00:00", "10:00:00"),
    ]
    names = spark.createDataFrame([(FRI, "fa", "Alder"), (FRI, None, "Alder"), (SAT, "fa", "Alder")], NAMES)
    got = found(M.vehicles_in_service(calls(spark, rows), names))
    assert got == {(FRI, "Alder", 5, 0.5 + 1 + 17, 2, 8 * 3600), (SAT, "Alder", 1, 0.0, 0, None)}


def test_breaks_run_across_midnight(spark):
    times = [(FRI, "22:00:00"), (FRI, "23:00:00"), (SAT, "04:00:00"), (FRI, "28:00:00"), (SAT, "05:00:01"), (SAT, "x"), (SAT, None)]
    rows = [(d, None, f"t{k}", "a", None, t, None) for k, (d, t) in enumerate(times)] * 2
    names = spark.createDataFrame([(FRI, None, "Alder"), (SAT, None, "Alder")], NAMES)
    got = [tuple(r) for r in M.service_breaks(calls(spark, rows), names).orderBy("break_start").collect()]
    night = (dt.datetime(2024, 4, 19, 23), dt.datetime(2024, 4, 20, 4), 300.0)
    assert got == [("Alder", *night), ("Alder", dt.datetime(2024, 4, 20, 4), dt.datetime(2024, 4, 20, 5, 0, 1), 3601 / 60)]


def test_stop_patterns(spark):
    stops = {"t1": "abc", "t2": "abc", "t3": "ab", "t4": "abca", "t5": "cba", "lost": "abc", "unsure": "abc"}
    rows = [(FRI, "fa", t, s, 10 * k, f"{7 + k:02d}:00:00", None) for t, served in stops.items() for k, s in enumerate(served)]
    rows += [(FRI, "fa", "unsure", "d", None, None, None), (SAT, "fa", "t3", "b", 7, None, None), (SAT, "fa", "t3", "a", 5, None, None)]
    trips = [(FRI, "fa", "Alder", t, "r1") for t in stops if t != "lost"] + [(SAT, "fa", "Alder", "t3", "r1"), (FRI, "fa", "Alder", "t5", "r2")]
    got = found(M.trip_stop_patterns(calls(spark, rows * 2), trip_rows(spark, trips * 2)))
    r1 = [("ab", 2), ("abc", 2), ("abca", 1), ("cba", 1)]
    assert got == {("Alder", "r1", k + 1, tuple(s), n) for k, (s, n) in enumerate(r1)} | {("Alder", "r2", 1, tuple("cba"), 1)}


@pytest.mark.parametrize("crowded", [M.CELL_STOPS, 2])
def test_transfers_within_walking_distance(spark, monkeypatch, crowded):
    monkeypatch.setattr(M, "CELL_STOPS", crowded)
    step = math.degrees(100 / M.EARTH_METRES)  # a hundred metres to the north
    rows = [("A", "a1", 38.0, -121.0), ("B", "b1", 38.0 + step, -121.0), ("B", "b2", 38.0 + 2.5 * step, -121.0), ("C", "c1", 38.0, -121.0)]
    rows += [("A", "a2", 10.0, 180.0), ("B", "b3", 10.0, -180.0), ("A", "a3", 90.0, 0.0), ("C", "c2", 90.0, 77.0)]
    rows += [("A", "off", 95.0, 0.0), ("B", "off", 95.0, 0.0), ("A", "none", None, None), ("B", "none", None, None)]
    stops = spark.createDataFrame(rows, "name string, stop_id string, stop_lat double, stop_lon double")
    got = {(*r[:4], round(r[4], 3)) for r in M.transfer_points(stops).collect()}
    near = {("A", "a1", "B", "b1", 100.0), ("B", "b1", "C", "c1", 100.0), ("A", "a1", "C", "c1", 0.0)}
    assert got == near | {("A", "a2", "B", "b3", 0.0), ("A", "a3", "C", "c2", 0.0)}
    more = {tuple(r)[:4] for r in M.transfer_points(stops, 260).collect()}
    assert more == {r[:4] for r in got} | {("A", "a1", "B", "b2"), ("B", "b2", "C", "c1")}


def test_totals_at_every_level(spark):
    rows = [(FRI, "fa", "t1", "a", 1, "07:00:00", None)] * 2 + [(FRI, "fa", "t1", "b", None, "08:00:00", None)]
    rows += [(SAT, "fa", "t1", "a", 1, "07:00:00", None), (FRI, "fb", "t1", "a", 1, "07:00:00", None), (FRI, "fc", "t1", "a", 1, "07:00:00", None)]
    rows += [(FRI, "fb", "t2", "a", 1, None, None)]
    names = [(FRI, "fa", "A"), (SAT, "fa", "A"), (FRI, "fb", "B"), (FRI, "fc", "outside")]
    crosswalk = spark.createDataFrame([("A", "01"), ("A", "02"), ("B", None), ("idle", "03")], "name string, caltrans_district string")
    got = found(U.arrival_totals_by_level(trip_hour_rollup(calls(spark, rows)), spark.createDataFrame(names, NAMES), crosswalk))
    want = {("state", None, None, "weekday", 2, 3, 3), ("state", None, None, "weekend", 1, 1, 1), ("state", None, None, "all", 2, 4, 4)}
    for district, name, days in (("01", "A", ((1, 2), (1, 1))), ("02", "A", ((1, 2), (1, 1))), (None, "B", ((2, 1),))):
        for kind, (trips, arrivals) in zip(("weekday", "weekend"), days):
            want |= {("operator", district, name, kind, 1, trips, arrivals), ("district", district, None, kind, 1, trips, arrivals)}
        total = tuple(map(sum, zip(*days)))
        want |= {("operator", district, name, "all", 1, *total), ("district", district, None, "all", 1, *total)}
    assert got == want
    empty = trip_hour_rollup(calls(spark, rows).limit(0))
    assert U.arrival_totals_by_level(empty, spark.createDataFrame(names, NAMES), crosswalk).count() == 0


def test_unusual_days_stand_out(spark):
    mondays = [dt.date(2024, 4, 1) + dt.timedelta(days=7 * k) for k in range(4)]
    calendar = spark.createDataFrame([(d,) for d in mondays], "service_date date")
    counts = {"cut": [100, 102, 98, 40], "gone": [50, 50, 50, None], "steady": [100, 102, 98, 101]}
    rows = [(d, name, n) for name, ns in counts.items() for d, n in zip(mondays, ns) if n is not None]
    got = {(r["name"], r.service_date): r for r in U.unusual_service_days(spark.createDataFrame(rows, "service_date date, name string, n_arrivals long"), calendar).collect()}
    assert len(got) == 12
    assert {k for k, r in got.items() if r.unusual} == {("cut", mondays[3]), ("gone", mondays[3])}
    cut, gone = got["cut", mondays[3]], got["gone", mondays[3]]
    assert (cut.usual, cut.spread, round(cut.score, 6)) == (99.0, 2.0, round(-59 / (2 * 1.4826), 6))
    assert (gone.n_arrivals, gone.usual, gone.spread, gone.score) == (0, 50.0, 0.0, None)


def test_last_known_names_bridge_gaps(spark):
    rows = [(d, f, "t", "a", 1, None, None) for d in (FRI, SAT, SUN) for f in ("fa", None, "late")]
    trips = [(FRI, "fa", "Old", "x", "r"), (FRI, "fa", "Other", "x", "r"), (SUN, "fa", "New", "x", "r"), (FRI, None, "Null", "x", "r"), (SUN, "late", "Late", "x", "r")]
    got = {(r.service_date, r.feed_key, r["name"], r.named_on) for r in name_by_last_known(calls(spark, rows), trip_rows(spark, trips * 2)).collect()}
    want = {(d, "fa", n, FRI) for d in (FRI, SAT) for n in ("Old", "Other")} | {(SUN, "fa", "New", SUN), (SUN, "late", "Late", SUN)}
    assert got == want | {(d, None, "Null", FRI) for d in (FRI, SAT, SUN)} | {(FRI, "late", None, None), (SAT, "late", None, None)}


def test_frequent_stops_are_found_in_one_pass(spark):
    names = spark.createDataFrame([(FRI, "fa", "1:A"), (FRI, "fb", "B")], NAMES)
    ids = spark.range(40_000).select(
        F.lit(FRI).alias("service_date"), F.when(F.col("id") % 2 == 0, "fa").otherwise("fb").alias("feed_key"),
        F.when(F.col("id") % 100 < 4, F.concat(F.lit("hub:"), (F.col("id") % 100).cast("string"))).otherwise(F.col("id").cast("string")).alias("stop_id"),
        F.lit(1).cast("long").alias("stop_sequence"),
    )
    got = {(r["name"], r.stop_id): r.est_n for r in E.frequent_stops(ids.repartition(7), names, share=0.005).collect()}
    assert got.keys() == {("1:A", "hub:0"), ("B", "hub:1"), ("1:A", "hub:2"), ("B", "hub:3")}
    assert all(abs(n - 400) <= 20 for n in got.values())
    assert E.frequent_stops(ids.limit(0), names).count() == 0


def test_jobs_store_named_and_unnamed_rows_apart(spark, data_root, tmp_path):
    base = str(data_root / "odd")
    whole = spark.read.parquet(f"{base}/stop_times.parquet")
    aside = PS.quarantine_unnamed_stop_times(spark, base, str(tmp_path / "q"))
    named = spark.read.parquet(str(tmp_path / "q/named_stop_times"))
    columns = ["service_date", "feed_key", "trip_id", "stop_id", "stop_sequence"]
    assert aside.count() and named.count()
    assert named.select(*columns).intersect(aside.select(*columns)).isEmpty()
    assert named.select(*columns).union(aside.select(*columns)).distinct().count() == whole.select(*columns).distinct().count()
    bridged = PS.ingest_with_last_known_names(spark, base, out=str(tmp_path / "n"))
    assert bridged.columns == [*whole.columns, "name", "named_on"]
    assert bridged.where("named_on = service_date").count() == PS.ingest_period(spark, base).count()


def test_jobs_over_whole_tables(spark, data_root):
    base = str(data_root / "odd")
    for job in (PV.vehicles_in_service, PV.service_breaks, PV.trip_stop_patterns, PV.transfer_points, PV.arrival_totals_by_level, PV.unusual_service_days):
        assert job(spark, base).count(), job.__name__
