"""The stop network: versions of its stops and the speed between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.joins import broadcast_if_small, join_null_safe
from headway.operators.movements import TRIP, great_circle_metres
from headway.operators.naming import attach_names

PLACE = ["stop_name", "stop_lat", "stop_lon"]


def stop_history(stops: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per version of an operator's stop, with the first and last date it was listed so.

    A version ends when name or place change, or when a snapshot of the operator lacks the
    stop. Days without any snapshot of the operator end none. A feed's stops belong to every
    name that ``trips`` gives it on any day.
    """
    names = broadcast_if_small(trips.where("name is not null").select("feed_key", "name").distinct())
    named = join_null_safe(stops, names, ["feed_key"], null_safe=("feed_key",))
    # Of differing rows the smallest counts, NULLs last.
    order = [c for p in ("feed_key", *PLACE) for c in (F.col(p).isNull().alias(f"no_{p}"), F.col(p).alias(p))]
    listed = named.groupBy("name", "stop_id", "service_date").agg(F.min(F.struct(*order)).alias("at"))
    number = F.row_number().over(Window.partitionBy("name").orderBy("service_date"))
    dates = broadcast_if_small(named.select("name", "service_date").distinct().withColumn("number", number))
    version = ["name", "stop_id", *PLACE]
    listed = listed.join(dates, ["name", "service_date"]).select("service_date", "number", "name", "stop_id", *(f"at.{p}" for p in PLACE))
    # Successive snapshots with equal values keep the same distance to their own count.
    run = F.col("number") - F.row_number().over(Window.partitionBy(*version).orderBy("number"))
    spans = listed.withColumn("run", run).groupBy(*version, "run")
    spans = spans.agg(F.min("service_date").alias("valid_from"), F.max("service_date").alias("valid_to"))
    return spans.select("name", "stop_id", "valid_from", "valid_to", *PLACE)


def segment_speeds(calls: DataFrame, names: DataFrame, stops: DataFrame) -> DataFrame:
    """Scheduled speed between successive stops, by the hour in which a vehicle leaves the first.

    Takes calls with arrival seconds. Runs back in time and stops without a valid place drop
    out. Runs are summed per feed-day before they meet places and names.
    """
    trip = Window.partitionBy(*TRIP).orderBy("stop_sequence")
    timed = calls.where("arrival_second is not null").select(
        *TRIP, "arrival_hour", F.col("stop_id").alias("from_stop"), F.lead("stop_id").over(trip).alias("to_stop"),
        (F.lead("arrival_second").over(trip) - F.col("arrival_second")).alias("seconds"),
    )
    segment = ["from_stop", "to_stop", "arrival_hour"]
    runs = timed.where("seconds >= 0").groupBy("service_date", "feed_key", *segment)
    runs = runs.agg(F.count("*").alias("n"), F.sum("seconds").alias("seconds"))

    valid = stops.where("stop_lat between -90 and 90 and stop_lon between -180 and 180")
    places = valid.groupBy("service_date", "feed_key", "stop_id").agg(F.min(F.struct("stop_lat", "stop_lon")).alias("at"))
    for end in ("from", "to"):
        at = places.select("service_date", "feed_key", F.col("stop_id").alias(f"{end}_stop"), F.col("at").alias(end))
        runs = join_null_safe(runs, at, ["service_date", "feed_key", f"{end}_stop"], null_safe=("feed_key",))
    away = great_circle_metres(*(F.col(c) for c in ("from.stop_lat", "from.stop_lon", "to.stop_lat", "to.stop_lon")))
    total = attach_names(runs.withColumn("metres", away * F.col("n")), names).groupBy("name", *segment)
    total = total.agg(*(F.sum(c).alias(c) for c in ("n", "seconds", "metres")))
    speed = F.when(F.col("seconds") > 0, F.col("metres") / F.col("seconds") * 3.6)
    return total.select("name", *segment, F.col("n").alias("n_runs"), (F.col("metres") / F.col("n")).alias("metres"), speed.alias("speed_kmh"))
