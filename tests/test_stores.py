"""Jobs that keep stored tables: reruns replace only their own partitions and change nothing more."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from headway.operators import revisions as RV
from headway.plans import arrivals as PA
from headway.plans import snapshots as PS
from headway.schemas import STOP_TIMES, TRIPS
from headway.sources.sinks import sink_days
from headway.sources.tables import MissingServiceDay, Period, TransitTables, scan_daily_files


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_ingest_rerun_replaces_only_its_days(spark, data_root, tmp_path):
    base = str(data_root / "sf0.001")
    out = str(tmp_path / "ingest")
    first, second = ("2024-04-15", "2024-04-17"), ("2024-04-18", "2024-04-21")
    one = _rows(PS.ingest_period(spark, base, first, out))
    two = _rows(PS.ingest_period(spark, base, second, out))
    again = _rows(PS.ingest_period(spark, base, first, out))
    assert again == one
    stored = _rows(PS.read_stored_stop_times(spark, f"{out}/named_stop_times", named=True))
    assert stored == one + two


def test_ingest_rejects_backwards_and_missing_days(spark, data_root, tmp_path):
    base = str(data_root / "sf0.001")
    with pytest.raises(ValueError):
        PS.ingest_period(spark, base, ("2024-04-21", "2024-04-15"), str(tmp_path / "a"))
    with pytest.raises(MissingServiceDay):
        PS.ingest_period(spark, base, ("2024-04-27", "2024-04-29"), str(tmp_path / "b"))


def test_revisions_applied_twice_change_nothing_more(spark, data_root, tmp_path):
    base = str(data_root / "odd")
    store = str(tmp_path / "store")
    once = _rows(PS.apply_stop_time_revisions(spark, base, store))
    PS.apply_revisions_to_store(TransitTables(spark, base).stop_time_revisions(), store)
    assert _rows(PS.read_stored_stop_times(spark, store)) == once


def test_refresh_is_incremental_and_idempotent(spark, data_root, tmp_path):
    base = str(data_root / "odd")
    out = str(tmp_path / "refresh")
    week = Period.of("2024-04-15", "2024-04-21")
    first = _rows(PS.refresh_after_revisions(spark, base, week, out))
    assert PS.stored_days(spark, f"{out}/daily_counts", week) == set(week.dates())
    assert _rows(PS.refresh_after_revisions(spark, base, week, out)) == first

    # The result equals the long result computed straight from the revised stop times.
    t = TransitTables(spark, base)
    revised = RV.apply_stop_time_revisions(t.stop_times(week), t.stop_time_revisions(week))
    plan = PA.ArrivalPlan(spark, base, week, stop_times=revised.where(week.contains()))
    assert first == _rows(plan.long())


def test_stored_days_of_absent_table_is_empty(spark, tmp_path):
    assert PS.stored_days(spark, str(tmp_path / "nothing"), Period.of("2024-04-15", "2024-04-16")) == set()


def test_daily_files_read_back_with_their_dates(spark, data_root, tmp_path):
    """Stop times split into one file per day (without the date column) read back whole."""
    week = Period.of("2024-04-15", "2024-04-17")
    st = TransitTables(spark, str(data_root / "odd")).stop_times(week)
    for d in week.dates():
        st.where(F.col("service_date") == F.lit(d)).drop("service_date").write.parquet(
            str(tmp_path / f"stop_times_{d.isoformat()}.parquet")
        )
    template = str(tmp_path / "stop_times_{date}.parquet")
    got = scan_daily_files(spark, template, week).select(*st.columns)
    assert _rows(got) == _rows(st)
    with pytest.raises(Exception):
        scan_daily_files(spark, template, Period.of("2024-04-15", "2024-04-18")).count()


def test_a_day_left_without_rows_is_cleared(spark, tmp_path):
    days = [dt.date(2024, 4, d) for d in (15, 16, 17)]
    out, rows = str(tmp_path / "days"), [(d, i) for i, d in enumerate(days)]
    schema = "service_date date, n int"
    sink_days(spark.createDataFrame(rows, schema), out, Period(days[0], days[2]))
    # The first day has no rows any more; the last lies outside the period.
    sink_days(spark.createDataFrame([(days[1], 9)], schema), out, Period(days[0], days[1]))
    assert _rows(spark.read.parquet(out).select("service_date", "n")) == Counter([(days[1], 9), (days[2], 2)])


def test_quarantine_loses_rows_whose_feed_is_named_since(spark, tmp_path):
    day, at = dt.date(2024, 4, 15), dt.datetime(2024, 4, 15, 3)
    base, out = tmp_path / "base", str(tmp_path / "out")
    stops = [(day, feed, "t1", "s1", 1, "07:00:00", "07:00:00", 7, at) for feed in ("fa", None)]
    spark.createDataFrame(stops, STOP_TIMES).write.parquet(str(base / "stop_times.parquet"))
    for named, left in ((["fa"], [None]), (["fa", None], [])):
        trips = [(day, f, "Alder", "t1", "r1", None, 0, None, "k") for f in named]
        spark.createDataFrame(trips, TRIPS).write.mode("overwrite").parquet(str(base / "trips.parquet"))
        assert [r.feed_key for r in PS.quarantine_unnamed_stop_times(spark, str(base), out).collect()] == left


def test_half_written_refresh_repairs_itself(spark, data_root, tmp_path):
    base, out = str(data_root / "sf0.001"), str(tmp_path / "refresh")
    week = Period.of("2024-04-15", "2024-04-21")
    # A run that stopped after the daily counts, with trips of three days only.
    PS.sink_daily_partitions(PA.ArrivalPlan(spark, base, week).dense(), f"{out}/daily_counts")
    some = PA.ArrivalPlan(spark, base, Period.of("2024-04-15", "2024-04-17")).daily_trips()
    PS.sink_daily_partitions(some, f"{out}/daily_trips")
    assert _rows(PS.refresh_after_revisions(spark, base, week, out)) == _rows(PS.refresh_after_revisions(spark, base, week))


def test_revisions_leave_files_of_other_feed_days(spark, data_root, tmp_path):
    base, store = str(data_root / "odd"), tmp_path / "store"
    once = _rows(PS.apply_stop_time_revisions(spark, base, str(store)))
    before = set(store.glob("service_date=*/feed_key=*/*.parquet"))
    assert _rows(PS.apply_stop_time_revisions(spark, base, str(store))) == once
    revised = TransitTables(spark, base).stop_time_revisions().select("service_date", "feed_key").distinct().collect()
    rewritten = {f.parent for f in before if not f.exists()}
    assert {(d.parent.name, d.name) for d in rewritten} <= {
        (f"service_date={r.service_date}", f"feed_key={r.feed_key or '__HIVE_DEFAULT_PARTITION__'}") for r in revised
    }


def test_arrivals_reject_a_missing_day(spark, data_root):
    with pytest.raises(MissingServiceDay):
        PA.arrivals_per_hour(spark, str(data_root / "sf0.001"), ("2024-04-27", "2024-05-03"))


def test_daily_files_give_the_rows_of_single_tables(spark, data_root, tmp_path):
    base, week = str(data_root / "odd"), Period.of("2024-04-15", "2024-04-17")
    t = TransitTables(spark, base)
    for table in ("stop_times", "trips", "organizations"):
        rows = getattr(t, table)(week)
        for d in week.dates():
            day = rows.where(F.col("service_date") == F.lit(d)).drop("service_date")
            day.write.parquet(str(tmp_path / f"{table}_{d.isoformat()}.parquet"))
    template = str(tmp_path / "{table}_{date}.parquet")
    assert _rows(PS.ingest_daily_files(spark, template, week)) == _rows(PS.ingest_period(spark, base, week))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        PS.ingest_daily_files(spark, template, ("2024-04-15", "2024-04-18"))
