"""Compact rollups of the stop-time table.

The stop-time table is by far the largest input, so every job reads it once and
reduces it first to a small rollup keyed by feed-day, before operator names are
joined (names are per feed-day, so counting per feed first and per name after gives
the same totals). The aggregation runs partially in every scan task, so a feed that
holds a large share of all rows is reduced locally and never lands on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRIP_HOUR_KEYS = ["service_date", "feed_key", "trip_id", "arrival_hour"]
FEED_HOUR_KEYS = ["service_date", "feed_key", "arrival_hour"]
FEED_STOP_KEYS = ["service_date", "feed_key", "stop_id"]


def stop_time_rollup(stop_times: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``: ``n_arrivals`` (non-NULL stop_sequence) and ``n_rows``.

    NULL keys form groups of their own here; callers drop them where their rules say.
    Arrivals are non-NULL stop_sequence values, not rows: an all-NULL group counts 0.
    """
    return stop_times.groupBy(*keys).agg(
        F.count("stop_sequence").alias("n_arrivals"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def trip_hour_rollup(stop_times: DataFrame) -> DataFrame:
    """(service_date, feed_key, trip_id, arrival_hour) rollup: arrivals and trips both derive from it."""
    return stop_time_rollup(stop_times, TRIP_HOUR_KEYS)


def feed_hour_rollup(stop_times: DataFrame) -> DataFrame:
    """(service_date, feed_key, arrival_hour) rollup, when only arrival counts are needed."""
    return stop_time_rollup(stop_times, FEED_HOUR_KEYS)


def feed_stop_rollup(stop_times: DataFrame) -> DataFrame:
    """(service_date, feed_key, stop_id) rollup for per-stop measures."""
    return stop_time_rollup(stop_times, FEED_STOP_KEYS)
