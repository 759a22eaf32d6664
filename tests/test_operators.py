"""Operators on small hand-built rows, including the odd ones: NULL keys, repeats,
hours past midnight, names with stray white space and 'Schedule' in the middle.

All names, feeds and trips below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from headway.functions.calendar import day_name, day_type, service_calendar
from headway.functions.display import list_text, scale_colour, with_thousands
from headway.functions.names import clean_operator_name
from headway.operators import arrivals as A
from headway.operators import revisions as RV
from headway.operators.joins import broadcast_if_small, estimated_bytes
from headway.operators.naming import attach_names, feed_names, name_stop_times, unnamed_stop_times
from headway.operators.patterns import PatternRules, pattern_label, service_gaps, service_span
from headway.operators.reshape import dedup_keep_first, key_grid, pivot_lists
from headway.operators.rollups import feed_hour_rollup
from headway.schemas import STOP_TIMES
from headway.sources.tables import Period

MON = dt.date(2024, 4, 15)
TUE = dt.date(2024, 4, 16)
SAT = dt.date(2024, 4, 20)
T0 = dt.datetime(2024, 4, 14, 3, 0)
T1 = dt.datetime(2024, 4, 18, 3, 0)
T2 = dt.datetime(2024, 4, 19, 3, 0)


def stop_times(spark, rows):
    """Rows of (date, feed, trip, stop, seq, hour[, extracted_at]); times follow the hour."""
    full = []
    for r in rows:
        d, feed, trip, stop, seq, hour = r[:6]
        ext = r[6] if len(r) > 6 else T0
        t = None if hour is None else f"{hour:02d}:00:00"
        full.append((d, feed, trip, stop, seq, t, t, hour, ext))
    return spark.createDataFrame(full, STOP_TIMES)


def trips(spark, rows):
    return spark.createDataFrame(rows, "service_date date, feed_key string, name string, trip_id string")


# Names and calendar ------------------------------------------------------------------


def test_clean_operator_name_matches_python_rules(spark):
    raw = [
        "Birch Schedule Shuttle",
        "\tOak Transit Schedule ",
        "ScheduleSchedule",
        "Elm schedule",
        " Pine  Line  Schedule　",
        "Café Bus Schedule",
        None,
    ]
    df = spark.createDataFrame([(r,) for r in raw], "name string")
    got = [r[0] for r in df.select(clean_operator_name("name")).collect()]
    want = [None if r is None else r.replace("Schedule", "").strip() for r in raw]
    assert got == want


def test_day_type_and_name(spark):
    df = spark.createDataFrame([(MON,), (SAT,), (dt.date(2024, 4, 21),), (None,)], "d date")
    got = df.select(day_type("d"), day_name("d")).collect()
    assert [tuple(r) for r in got] == [
        ("weekday", "Monday"),
        ("weekend", "Saturday"),
        ("weekend", "Sunday"),
        (None, None),
    ]


def test_calendar_is_inclusive_and_rejects_backwards(spark):
    cal = service_calendar(spark, Period.of("2024-04-15", "2024-04-21"))
    assert [r.service_day for r in cal.orderBy("service_date").collect()][0::6] == ["2024-04-15", "2024-04-21"]
    assert cal.count() == 7
    with pytest.raises(ValueError):
        Period.of("2024-04-21", "2024-04-15")


# Naming join and rollups -------------------------------------------------------------


def test_name_join_is_null_safe_and_fans_out(spark):
    st = stop_times(
        spark,
        [
            (MON, "f1", "t1", "s1", 1, 6),
            (MON, None, "t9", "s1", 1, 6),
            (MON, "f2", "t2", "s1", 1, 7),
            (MON, "f3", "t3", "s1", 1, 7),
        ],
    )
    tr = trips(
        spark,
        [
            (MON, "f1", "Alder Schedule", "t1"),
            (MON, None, "Null Feed Schedule", "t9"),
            (MON, "f2", "Birch Schedule", "t2"),
            (MON, "f2", "Birch Too Schedule", "t2"),
            (TUE, "f3", "Cedar Schedule", "t3"),
            (MON, "f1", None, "t1"),
        ],
    )
    named = sorted((r.feed_key or "", r.name) for r in name_stop_times(st, tr).collect())
    assert named == [
        ("", "Null Feed Schedule"),
        ("f1", "Alder Schedule"),
        ("f2", "Birch Schedule"),
        ("f2", "Birch Too Schedule"),
    ]
    assert [r.feed_key for r in unnamed_stop_times(st, tr).collect()] == ["f3"]


def test_rollup_counts_non_null_sequences_and_keeps_all_null_groups(spark):
    st = stop_times(
        spark,
        [
            (MON, "f1", "t1", "s1", 1, 6),
            (MON, "f1", "t1", "s1", 1, 6),
            (MON, "f1", "t1", "s2", None, 6),
            (MON, "f1", "t2", "s3", None, 7),
            (MON, "f1", "t2", "s4", 2, None),
        ],
    )
    got = {(r.arrival_hour): (r.n_arrivals, r.n_rows) for r in feed_hour_rollup(st).collect()}
    assert got == {6: (2, 3), 7: (0, 1), None: (1, 1)}


# Dense grid, trips, long and wide results --------------------------------------------


def _counts(spark, rows):
    return spark.createDataFrame(rows, "service_date date, name string, arrival_hour int, n_arrivals bigint")


def test_dense_grid_crosses_each_days_observed_names_and_hours(spark):
    counts = _counts(
        spark,
        [(MON, "A", 5, 3), (MON, "A", 6, 1), (MON, "B", 6, 2), (MON, "B", 25, 4), (TUE, "A", 9, 1), (TUE, "C", 9, 0)],
    )
    got = sorted(tuple(r) for r in A.daily_hourly_arrivals(counts).collect())
    assert got == [
        (MON, "A", 5, 3),
        (MON, "A", 6, 1),
        (MON, "A", 25, 0),
        (MON, "B", 5, 0),
        (MON, "B", 6, 2),
        (MON, "B", 25, 4),
        (TUE, "A", 9, 1),
        (TUE, "C", 9, 0),
    ]
    full = A.daily_hourly_arrivals(counts, full_day=True)
    per_name = {(r[0], r[1]): r[2] for r in full.groupBy("service_date", "name").count().collect()}
    assert per_name == {(MON, "A"): 25, (MON, "B"): 25, (TUE, "A"): 24, (TUE, "C"): 24}


def test_key_grid_needs_a_bounding_group(spark):
    counts = _counts(spark, [(MON, "A", 5, 3), (TUE, "B", 6, 1)])
    assert key_grid(counts, ["name", "arrival_hour"], ["service_date"]).count() == 2
    with pytest.raises(ValueError):
        key_grid(counts, ["name", "arrival_hour"], [])


def test_hour_beyond_tinyint_fails_loudly(spark):
    counts = _counts(spark, [(MON, "A", 300, 1)])
    with pytest.raises(Exception, match="tinyint"):
        A.daily_hourly_arrivals(counts).collect()


def test_trip_days_count_each_day_and_merge_feeds_of_one_name(spark):
    rollup = spark.createDataFrame(
        [(MON, "f1", "t1"), (MON, "f2", "t1"), (TUE, "f1", "t1"), (MON, "f1", "t2"), (MON, "f1", None)],
        "service_date date, feed_key string, trip_id string",
    )
    names = feed_names(trips(spark, [(MON, "f1", "A", "t"), (MON, "f2", "A", "t"), (TUE, "f1", "A", "t")]))
    totals = A.operator_trip_totals(A.distinct_daily_trips(rollup, names)).collect()
    # t1 on Monday (two feeds, once), t1 on Tuesday, t2 and the NULL trip on Monday.
    assert [(r.name, r.n_trips) for r in totals] == [("A", 4)]


def test_long_and_wide_results_keep_districts_and_null_day_types(spark):
    totals = spark.createDataFrame(
        [
            ("Alder Schedule", 7, "weekday", 10),
            ("Alder Schedule", 6, "weekday", 4),
            ("Alder Schedule", 6, "weekend", 1),
            ("Birch Schedule", 8, "weekday", 2),
            ("Orphan Schedule", 8, "weekday", 2),
        ],
        "name string, arrival_hour int, day_type string, n_arrivals bigint",
    )
    trip_totals = spark.createDataFrame(
        [("Alder Schedule", 30), ("Birch Schedule", 5), ("Orphan Schedule", 1)], "name string, n_trips bigint"
    )
    crosswalk = spark.createDataFrame(
        [("Alder Schedule", "04 - Bay"), ("Alder Schedule", None), ("Birch Schedule", "04 - Bay")],
        "name string, caltrans_district string",
    )
    long = A.long_result(totals, trip_totals, crosswalk)
    assert long.count() == 7
    assert {r.name for r in long.collect()} == {"Alder", "Birch"}
    wide = {r.source_name: r for r in A.wide_result(long).collect()}
    assert set(wide) == {"Alder Schedule", "Birch Schedule"}
    assert wide["Alder Schedule"].weekday_arrivals == [4, 10]
    assert wide["Alder Schedule"].weekend_arrivals == [1]
    assert wide["Birch Schedule"].weekend_arrivals is None
    assert (wide["Birch Schedule"].position, wide["Alder Schedule"].position) == (1, 2)


def test_pivot_lists_and_keep_first(spark):
    df = spark.createDataFrame(
        [("A", "x", 2, 20), ("A", "x", 1, 10), ("A", "y", 3, 30), ("B", "x", 1, 5)],
        "k string, level string, o int, v int",
    )
    got = {r.k: (r.x_v, r.y_v) for r in pivot_lists(df, ["k"], "level", "v", "o", ["x", "y"]).collect()}
    assert got == {"A": ([10, 20], [30]), "B": ([5], None)}
    first = dedup_keep_first(df, ["k"], [F.col("o").desc()]).collect()
    assert sorted((r.k, r.v) for r in first) == [("A", 30), ("B", 5)]


# Revisions ---------------------------------------------------------------------------


def test_revisions_replace_whole_feed_days_with_the_latest(spark):
    base = stop_times(
        spark,
        [
            (MON, "f1", "t1", "s1", 1, 6),
            (MON, "f1", "t2", "s1", 1, 7),
            (MON, "f2", "t3", "s1", 1, 8),
            (MON, "f2", "t3", "s1", 1, 8),
            (MON, None, "t4", "s1", 1, 9),
        ],
    )
    revisions = stop_times(
        spark,
        [
            (MON, "f1", "t1", "s1", 1, 6, T1),
            (MON, "f1", "t1", "s1", 1, 7, T2),
            (MON, "f1", "t5", "s1", 1, 7, T2),
            (TUE, "f9", "t6", "s1", 1, 5, T1),
        ],
    )
    got = sorted(
        (r.feed_key or "", r.trip_id, r.arrival_hour) for r in RV.apply_stop_time_revisions(base, revisions).collect()
    )
    assert got == [
        ("", "t4", 9),
        ("f1", "t1", 7),
        ("f1", "t5", 7),
        ("f2", "t3", 8),
        ("f2", "t3", 8),
        ("f9", "t6", 5),
    ]
    impact = {r.feed_key: r for r in RV.revision_impact(base, revisions).collect()}
    assert (impact["f1"].before_trips, impact["f1"].after_trips, impact["f1"].n_revisions) == (2, 2, 2)
    assert (impact["f9"].before_arrivals, impact["f9"].after_arrivals) == (0, 1)


# Profiles and patterns ---------------------------------------------------------------


def _profile(spark, hours: dict[int, int], name="op"):
    p = [hours.get(h, 0) for h in range(24)]
    return spark.createDataFrame([(name, "weekday", p)], "source_name string, day_type string, profile array<bigint>")


def test_span_and_gaps_do_not_wrap(spark):
    prof = _profile(spark, {5: 1, 6: 2, 9: 1, 22: 3})
    span = service_span(prof).first()
    assert (span.first_hour, span.last_hour, span.active_hours) == (5, 22, 4)
    gaps = [(r.gap_start, r.gap_end, r.n_hours) for r in service_gaps(prof).orderBy("gap_start").collect()]
    assert gaps == [(0, 5, 5), (7, 9, 2), (10, 22, 12), (23, 24, 1)]


@pytest.mark.parametrize(
    "hours, weekend, want",
    [
        ({}, 0, "other"),
        ({7: 5, 8: 5, 16: 5, 17: 5}, 0, "commuter"),
        ({7: 5, 8: 5, 16: 5, 17: 5}, 3, "other"),
        ({9: 2, 12: 4, 16: 1}, 5, "midday"),
        ({h: 10 for h in range(24)}, 0, "traveler"),
        ({**{h: 1 for h in range(23)}, 8: 40}, 0, "steady_24h"),
        ({7: 10, 11: 2, 12: 2, 17: 9}, 1, "peak_with_midday"),
    ],
)
def test_pattern_rules_in_order(spark, hours, weekend, want):
    prof = _profile(spark, hours)
    got = prof.select(pattern_label(F.col("profile"), F.lit(weekend).cast("bigint"), PatternRules())).first()[0]
    assert got == want


# Display -----------------------------------------------------------------------------


def test_display_formats(spark):
    df = spark.createDataFrame(
        [(0.0, 1234567, [1, 2]), (1.0, 0, None), (0.5, 12, []), (None, None, None)],
        "s double, n bigint, l array<bigint>",
    )
    got = df.select(scale_colour(F.col("s")), with_thousands("n"), list_text("l")).collect()
    assert [tuple(r) for r in got] == [
        ("#FFFFFF", "1,234,567", "1, 2"),
        ("#3CB371", "0", ""),
        ("#9ED9B8", "12", ""),
        ("#D3D3D3", None, ""),
    ]


# Size-checked broadcast --------------------------------------------------------------


def test_broadcast_only_below_the_measured_size(spark):
    dim = spark.createDataFrame([("k", "x" * 1000)], "a string, b string")
    assert dim.agg(estimated_bytes(dim)).first()[0] == 16 + 1 + 1000
    facts = spark.createDataFrame([("k", 1)], "a string, v int")

    def plan(d):
        return facts.join(d, "a")._jdf.queryExecution().analyzed().toString()

    assert "broadcast" in plan(broadcast_if_small(dim)).lower()
    assert "broadcast" not in plan(broadcast_if_small(dim, max_bytes=100)).lower()


def test_attach_names_keeps_fact_columns(spark):
    facts = spark.createDataFrame([(MON, None, 6, 3)], "service_date date, feed_key string, arrival_hour int, n bigint")
    names = feed_names(trips(spark, [(MON, None, "Null Feed", "t")]))
    assert attach_names(facts, names).columns == ["service_date", "feed_key", "arrival_hour", "n", "name"]
