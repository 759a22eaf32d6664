"""Republished feed-days: pick the latest revision and merge it into the stop times.

A revision replaces its whole feed-day (service_date, feed_key). The latest
``extracted_at`` of each feed-day is found with a grouped ``max`` (partial in every
task) and joined back through a broadcast of the feed-day list, which is bounded by
feeds x days; no window ever puts one large feed-day on a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.operators.joins import broadcast_if_small, join_null_safe
from headway.schemas import STOP_TIME_COLUMNS

FEED_DAY = ["service_date", "feed_key"]


def latest_revision_times(revisions: DataFrame) -> DataFrame:
    """Per revised feed-day: its latest extracted_at and number of distinct revisions."""
    return revisions.groupBy(*FEED_DAY).agg(
        F.max("extracted_at").alias("latest_extracted_at"),
        F.countDistinct("extracted_at").alias("n_revisions"),
    )


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Revision rows carrying their feed-day's latest extracted_at (ties keep all rows)."""
    latest = broadcast_if_small(latest_revision_times(revisions).select(*FEED_DAY, "latest_extracted_at"))
    cond = (
        (revisions["service_date"] == latest["service_date"])
        & revisions["feed_key"].eqNullSafe(latest["feed_key"])
        & (revisions["extracted_at"] == latest["latest_extracted_at"])
    )
    return revisions.join(latest, cond, "left_semi").select(*STOP_TIME_COLUMNS)


def revised_feed_days(revisions: DataFrame) -> DataFrame:
    return revisions.select(*FEED_DAY).distinct()


def apply_stop_time_revisions(stop_times: DataFrame, revisions: DataFrame) -> DataFrame:
    """Stop times with every revised feed-day replaced whole by its latest revision.

    Unrevised rows pass unchanged, repeats and NULL feed keys included; feed-days
    found only in the revisions are added.
    """
    days = broadcast_if_small(revised_feed_days(revisions))
    kept = join_null_safe(stop_times.select(*STOP_TIME_COLUMNS), days, FEED_DAY, "left_anti", null_safe=("feed_key",))
    return kept.unionByName(latest_revisions(revisions))


def feed_day_measures(rows: DataFrame, prefix: str) -> DataFrame:
    """Arrivals (non-NULL sequence and hour, repeats included) and distinct trips per feed-day."""
    per_trip = rows.groupBy(*FEED_DAY, "trip_id").agg(
        F.count(F.when(F.col("stop_sequence").isNotNull() & F.col("arrival_hour").isNotNull(), F.lit(1))).alias("a")
    )
    return per_trip.groupBy(*FEED_DAY).agg(
        F.sum("a").cast("bigint").alias(f"{prefix}_arrivals"),
        F.count("trip_id").cast("bigint").alias(f"{prefix}_trips"),
    )


def revision_impact(stop_times: DataFrame, revisions: DataFrame) -> DataFrame:
    """How each revised feed-day's arrivals and trips change against its first snapshot."""
    times = latest_revision_times(revisions)
    days = broadcast_if_small(times.select(*FEED_DAY))
    before_rows = join_null_safe(stop_times, days, FEED_DAY, "left_semi", null_safe=("feed_key",))
    before = feed_day_measures(before_rows, "before")
    after = feed_day_measures(latest_revisions(revisions), "after")
    joined = join_null_safe(
        join_null_safe(times, before, FEED_DAY, "left", null_safe=("feed_key",)),
        after,
        FEED_DAY,
        "left",
        null_safe=("feed_key",),
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "service_date",
        "feed_key",
        F.coalesce("before_arrivals", zero).alias("before_arrivals"),
        F.coalesce("after_arrivals", zero).alias("after_arrivals"),
        F.coalesce("before_trips", zero).alias("before_trips"),
        F.coalesce("after_trips", zero).alias("after_trips"),
        F.col("n_revisions").cast("bigint").alias("n_revisions"),
    )
