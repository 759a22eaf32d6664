"""Attach operator names to stop times, and the district crosswalk.

A stop-time row belongs to every name that the same day's trips snapshot lists for
its feed. The join key is (service_date, feed_key) with NULL matching NULL, so a feed
with two names duplicates its rows, and a feed without a name drops out; the
quarantine operators set those rows aside instead of losing them silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.joins import broadcast_if_small, join_null_safe

FEED_DAY = ["service_date", "feed_key"]


def feed_names(trips: DataFrame) -> DataFrame:
    """Distinct (service_date, feed_key, name) of the trips snapshots, NULL names dropped.

    One row per feed-day and name: small (feeds x days), whatever the size of trips.
    """
    return trips.where(F.col("name").isNotNull()).select("service_date", "feed_key", "name").distinct()


def feed_name_dimension(trips: DataFrame) -> DataFrame:
    """``feed_names`` ready to join to a fact table: broadcast when its size allows."""
    return broadcast_if_small(feed_names(trips))


def name_stop_times(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Named stop times: each stop-time row once per name of its feed-day.

    The name dimension is broadcast (its size is checked first), so the large table
    is never shuffled for this join.
    """
    return join_null_safe(stop_times, feed_name_dimension(trips), FEED_DAY, "inner", null_safe=("feed_key",))


def attach_names(facts: DataFrame, names: DataFrame) -> DataFrame:
    """Join any fact keyed by (service_date, feed_key) to a name dimension."""
    return join_null_safe(facts, names, FEED_DAY, "inner", null_safe=("feed_key",))


def unnamed_stop_times(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Stop-time rows whose feed no trips snapshot names that day (anti join)."""
    return join_null_safe(stop_times, feed_name_dimension(trips), FEED_DAY, "left_anti", null_safe=("feed_key",))


def last_known_names(trips: DataFrame) -> DataFrame:
    """Feed names with the dates on which each is the latest known.

    Returns feed_key, name, named_on and until: the feed's next date with a name, or NULL.
    """
    known = feed_names(trips)
    dates = known.select("feed_key", "service_date").distinct()
    until = F.lead("service_date").over(Window.partitionBy("feed_key").orderBy("service_date"))
    named = join_null_safe(known, dates.withColumn("until", until), FEED_DAY, null_safe=("feed_key",))
    return named.select("feed_key", "name", F.col("service_date").alias("named_on"), "until")


def name_by_last_known(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Stop times with the names of the latest trips snapshot that names their feed.

    Adds name and named_on; both are NULL where no snapshot up to the service day does. Each
    row meets exactly one range of dates, so the stop times are joined once, and not shuffled
    while the names are small.
    """
    s, n = stop_times.alias("s"), broadcast_if_small(last_known_names(trips)).alias("n")
    since = F.col("s.service_date") >= F.col("n.named_on")
    before = F.col("n.until").isNull() | (F.col("s.service_date") < F.col("n.until"))
    found = s.join(n, F.col("s.feed_key").eqNullSafe(F.col("n.feed_key")) & since & before, "left")
    return found.select("s.*", "n.name", "n.named_on")


def district_crosswalk(organizations: DataFrame) -> DataFrame:
    """Distinct (name, caltrans_district) pairs, values exactly as stored.

    A NULL district is a value of its own; an operator in two districts has two rows.
    """
    return organizations.select("name", "caltrans_district").distinct()
