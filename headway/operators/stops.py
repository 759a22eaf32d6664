"""Per-stop and per-route measures over the named stop times.

Like the arrival counts, each starts from a feed-level rollup of the stop-time table
(partial aggregation in every scan task) and joins names afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.calendar import day_type
from headway.operators.joins import join_null_safe
from headway.operators.naming import attach_names


def stop_arrivals(feed_stops: DataFrame, names: DataFrame) -> DataFrame:
    """(service_date, name, stop_id, n_arrivals) from a (service_date, feed_key, stop_id) rollup."""
    return (
        attach_names(feed_stops, names)
        .groupBy("service_date", "name", "stop_id")
        .agg(F.sum("n_arrivals").cast("bigint").alias("n_arrivals"))
    )


def busiest_stops(named_stops: DataFrame, k: int = 10) -> DataFrame:
    """Each operator's ``k`` stops with the most arrivals over the period (ties by stop_id).

    The window is partitioned by operator over (operator, stop) totals, so its size is
    the operator's number of stops, not its number of rows.
    """
    totals = named_stops.groupBy("name", "stop_id").agg(F.sum("n_arrivals").cast("bigint").alias("n_arrivals"))
    w = Window.partitionBy("name").orderBy(F.desc("n_arrivals"), "stop_id")
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("name", "rank", "stop_id", "n_arrivals")
    )


def stops_served_per_operator(per_day_stops: DataFrame) -> DataFrame:
    """Distinct stops and arrivals per (operator, day type)."""
    by_type = per_day_stops.withColumn("day_type", day_type("service_date"))
    per_stop = by_type.groupBy("name", "day_type", "stop_id").agg(F.sum("n_arrivals").alias("n"))
    return per_stop.groupBy("name", "day_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_stops"), F.sum("n").cast("bigint").alias("n_arrivals")
    )


def trip_routes(trips: DataFrame) -> DataFrame:
    """Distinct (service_date, feed_key, trip_id, route_id) of the trips snapshots."""
    return trips.select("service_date", "feed_key", "trip_id", "route_id").distinct()


def route_hourly_arrivals(trip_hours: DataFrame, routes: DataFrame, names: DataFrame) -> DataFrame:
    """Arrivals per (operator, route, day type, hour), each trip's route taken from trips.

    The trip-hour rollup (one row per trip and hour) is joined to the trip routes on
    (service_date, feed_key, trip_id); both sides are trip-sized, so this is a shuffle
    join whose keys spread even one large feed over many tasks.
    """
    timed = trip_hours.where(F.col("arrival_hour").isNotNull())
    with_route = join_null_safe(
        timed, routes, ["service_date", "feed_key", "trip_id"], "inner", null_safe=("feed_key",)
    )
    per_feed = with_route.groupBy("service_date", "feed_key", "route_id", "arrival_hour").agg(
        F.sum("n_arrivals").alias("n_arrivals")
    )
    named = attach_names(per_feed, names).withColumn("day_type", day_type("service_date"))
    return named.groupBy("name", "route_id", "day_type", "arrival_hour").agg(
        F.sum("n_arrivals").cast("bigint").alias("n_arrivals")
    ).select("name", "route_id", "day_type", F.col("arrival_hour").cast("int").alias("arrival_hour"), "n_arrivals")
