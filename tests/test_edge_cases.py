"""Edge cases of the long-to-wide step and the report scales, on made-up long rows."""

from __future__ import annotations

from headway.operators import arrivals as A
from headway.operators import report as R

LONG_SCHEMA = (
    "source_name string, name string, arrival_hour tinyint, day_type string, "
    "n_arrivals bigint, n_trips bigint, caltrans_district string"
)


def _long(spark, rows):
    return spark.createDataFrame(rows, LONG_SCHEMA)


def test_period_without_weekend_still_has_a_null_weekend_column(spark):
    long = _long(spark, [("Ash Schedule", "Ash", 7, "weekday", 3, 5, "02 - Hill")])
    wide = A.wide_result(long)
    assert "weekend_arrivals" in wide.columns
    assert wide.first().weekend_arrivals is None


def test_operator_in_two_districts_gets_a_wide_row_in_each(spark):
    rows = [
        ("Ash Schedule", "Ash", 7, "weekday", 3, 5, d) for d in ("02 - Hill", "04 - Bay", None)
    ]
    wide = A.wide_result(_long(spark, rows)).collect()
    assert sorted(r.caltrans_district for r in wide) == ["02 - Hill", "04 - Bay"]
    assert all(r.weekday_arrivals == [3] for r in wide)


def test_equal_trips_are_ordered_by_name(spark):
    rows = [
        ("Elm Schedule", "Elm", 7, "weekday", 1, 9, "04 - Bay"),
        ("Elm", "Elm", 8, "weekday", 2, 9, "04 - Bay"),
        ("Birch", "Birch", 7, "weekday", 1, 9, "04 - Bay"),
        ("Alder", "Alder", 7, "weekday", 1, 12, "04 - Bay"),
    ]
    wide = A.wide_result(_long(spark, rows)).orderBy("position").collect()
    # Two raw names that clean to 'Elm' stay two operators, each with its own list.
    assert [(r.position, r.source_name, r.weekday_arrivals) for r in wide] == [
        (1, "Birch", [1]),
        (2, "Elm", [2]),
        (3, "Elm Schedule", [1]),
        (4, "Alder", [1]),
    ]


def test_single_operator_district_and_flat_profile_scale_to_zero(spark):
    rows = [
        ("Ash", "Ash", 7, "weekday", 4, 5, "02 - Hill"),
        ("Ash", "Ash", 8, "weekday", 4, 5, "02 - Hill"),
    ]
    wide = A.wide_result(_long(spark, rows))
    scale = R.trip_volume_scale(wide).first()
    assert (scale.scaled, scale.colour) == (0.0, "#FFFFFF")
    points = R.profile_points(wide).collect()
    assert [p.scaled for p in points] == [0.0, 0.0]
