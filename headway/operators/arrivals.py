"""Hourly arrivals: daily counts, the dense daily grid, day-type totals, trip totals,
and the long and wide results.

Rules kept throughout:

* Arrivals are non-NULL ``stop_sequence`` values; repeated rows count again.
* Rows with a NULL name or hour add no arrival, but their trip still counts.
* A day's grid crosses the names and hours observed that day (optionally widened
  to a fixed hour domain); an hour nobody served that day is absent.
* Day types hold totals over their days, not daily means.
* Trip totals count trip-days: distinct (service_date, trip_id) per name.
* Names are cleaned after the joins; the raw name stays as ``source_name`` so two
  raw names that clean alike remain separate operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.calendar import WEEKDAY, WEEKEND, day_type
from headway.functions.names import clean_operator_name
from headway.operators.naming import attach_names
from headway.operators.reshape import key_grid, ordered_list

TINYINT_MIN, TINYINT_MAX = -128, 127


def narrow_hour(col: str | Column = "arrival_hour") -> Column:
    """Cast the hour to tinyint, failing loudly on a value outside -128..127."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        c.isNull() | c.between(TINYINT_MIN, TINYINT_MAX), c.cast("tinyint")
    ).otherwise(F.raise_error(F.concat(F.lit("arrival_hour out of tinyint range: "), c.cast("string")))).cast(
        "tinyint"
    )


def daily_arrival_counts(rollup: DataFrame, names: DataFrame) -> DataFrame:
    """Observed groups: arrivals per (service_date, name, arrival_hour), hour and name non-NULL.

    ``rollup`` is any stop-time rollup carrying service_date, feed_key, arrival_hour
    and n_arrivals; it is reduced to feed-hours before the (small) name join.
    """
    per_feed = (
        rollup.where(F.col("arrival_hour").isNotNull())
        .groupBy("service_date", "feed_key", "arrival_hour")
        .agg(F.sum("n_arrivals").alias("n_arrivals"))
    )
    return (
        attach_names(per_feed, names)
        .groupBy("service_date", "name", "arrival_hour")
        .agg(F.sum("n_arrivals").cast("bigint").alias("n_arrivals"))
    )


def daily_hourly_arrivals(counts: DataFrame, full_day: bool = False) -> DataFrame:
    """Dense daily grid: each day's names x that day's hours, absent cells 0.

    With ``full_day`` the hours 0-23 join each day's observed hours, so every name
    with groups that day has at least 24 rows.

    One shuffle and one scan: the observed groups (operators x hours per day, already
    aggregated) are hash-partitioned by service_date. On that partitioning a window
    gives every row its day's hour set (computed once per day, about 30 values), and
    the per-operator hour maps are grouped without a further exchange; the grid is
    produced by exploding the day's hours against each map. Work per row is bounded
    by the number of hours.
    """
    by_day = Window.partitionBy("service_date")
    day_hours = F.collect_set("arrival_hour").over(by_day)
    if full_day:
        day_hours = F.array_union(day_hours, F.sequence(F.lit(0), F.lit(23)))
    per_name = (
        counts.repartition("service_date")
        .withColumn("day_hours", day_hours)
        .groupBy("service_date", "name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("arrival_hour", "n_arrivals"))).alias("m"),
            F.first("day_hours").alias("day_hours"),
        )
    )
    grid = per_name.select("service_date", "name", "m", F.explode("day_hours").alias("arrival_hour"))
    return grid.select(
        "service_date",
        "name",
        narrow_hour("arrival_hour").alias("arrival_hour"),
        F.coalesce(F.col("m")[F.col("arrival_hour")], F.lit(0)).cast("bigint").alias("n_arrivals"),
    )


def daily_grid(counts: DataFrame) -> DataFrame:
    """The observed key grid alone (service_date, name, arrival_hour)."""
    return key_grid(counts, ["name", "arrival_hour"], ["service_date"])


def weekday_weekend_arrivals(dense: DataFrame) -> DataFrame:
    """Sum the daily counts to (name, arrival_hour, day_type) totals."""
    return (
        dense.withColumn("day_type", day_type("service_date"))
        .groupBy("name", "arrival_hour", "day_type")
        .agg(F.sum("n_arrivals").cast("bigint").alias("n_arrivals"))
    )


def distinct_daily_trips(rollup: DataFrame, names: DataFrame) -> DataFrame:
    """Distinct (service_date, name, trip_id): the trips each operator runs each day.

    Deduplicated per feed first (inside the rollup's shuffle), then per name, so one
    trip id in two feeds of a name on one day counts once. Rows with a NULL hour or
    stop_sequence still carry their trip.
    """
    per_feed = rollup.select("service_date", "feed_key", "trip_id").distinct()
    return attach_names(per_feed, names).select("service_date", "name", "trip_id").distinct()


def operator_trip_totals(daily_trips: DataFrame) -> DataFrame:
    """Trip-days per name over the period: a trip running on five days counts five."""
    return daily_trips.groupBy("name").agg(F.count(F.lit(1)).alias("n_trips"))


def long_result(day_type_totals: DataFrame, trip_totals: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """The long result: one row per (source_name, caltrans_district, day_type, arrival_hour).

    Inner joins on the raw name: names without a crosswalk row drop, and each crosswalk
    row of a name (a NULL district included) gives its own copy. The totals are
    aggregated before these joins, so the joins only see operators x hours rows.
    """
    joined = day_type_totals.join(trip_totals, "name", "inner").join(crosswalk, "name", "inner")
    return joined.select(
        F.col("name").alias("source_name"),
        clean_operator_name("name").alias("name"),
        F.col("arrival_hour").cast("tinyint").alias("arrival_hour"),
        "day_type",
        F.col("n_arrivals").cast("bigint").alias("n_arrivals"),
        F.col("n_trips").cast("bigint").alias("n_trips"),
        "caltrans_district",
    )


PROFILE_COLUMNS = [
    "caltrans_district",
    "source_name",
    "name",
    "n_trips",
    "weekday_arrivals",
    "weekend_arrivals",
    "position",
]


def wide_result(long: DataFrame) -> DataFrame:
    """The wide result: hour-ordered weekday and weekend lists per operator and district.

    One row per (source_name, caltrans_district) with a non-NULL district. A list holds
    one entry per long row in ascending hour, so its position is not the hour. A day
    type without rows gives NULL, and both list columns always exist. ``position``
    numbers each district's rows from 1 by n_trips, then name, then source_name.
    """
    lists = (
        long.where(F.col("caltrans_district").isNotNull())
        .groupBy("caltrans_district", "source_name", "name", "n_trips")
        .agg(
            ordered_list("n_arrivals", "arrival_hour", F.col("day_type") == F.lit(WEEKDAY)).alias(
                "weekday_arrivals"
            ),
            ordered_list("n_arrivals", "arrival_hour", F.col("day_type") == F.lit(WEEKEND)).alias(
                "weekend_arrivals"
            ),
        )
    )
    w = Window.partitionBy("caltrans_district").orderBy("n_trips", "name", "source_name")
    return lists.withColumn("position", F.row_number().over(w)).select(*PROFILE_COLUMNS)


def daily_operator_totals(trip_hours: DataFrame, names: DataFrame) -> DataFrame:
    """Per (service_date, name): arrivals with a known hour, distinct trips, first and last hour."""
    named = attach_names(trip_hours, names)
    hour = F.col("arrival_hour")
    per_trip = named.groupBy("service_date", "name", "trip_id").agg(
        F.sum(F.when(hour.isNotNull(), F.col("n_arrivals")).otherwise(F.lit(0))).alias("a"),
        F.min(hour).alias("lo"),
        F.max(hour).alias("hi"),
    )
    return per_trip.groupBy("service_date", "name").agg(
        F.sum("a").cast("bigint").alias("n_arrivals"),
        F.count(F.lit(1)).cast("bigint").alias("n_trips"),
        F.min("lo").cast("int").alias("first_hour"),
        F.max("hi").cast("int").alias("last_hour"),
    )


def daily_operator_profiles(dense: DataFrame) -> DataFrame:
    """Per (service_date, name): the day's grid hours ascending, matching arrivals, and total."""
    return dense.groupBy("service_date", "name").agg(
        ordered_list(F.col("arrival_hour").cast("int"), "arrival_hour").alias("hours"),
        ordered_list("n_arrivals", "arrival_hour").alias("arrivals"),
        F.sum("n_arrivals").cast("bigint").alias("total"),
    )
