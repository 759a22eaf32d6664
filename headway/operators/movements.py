"""How trips and riders move: vehicles under way, breaks in service, stop patterns and transfers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.joins import join_null_safe
from headway.operators.naming import attach_names
from headway.operators.quality import latest_call_per_stop
from headway.operators.service import seconds_of
from headway.session import checkpoint_dir

EARTH_METRES = 6_371_000
# Stops of one grid cell that are compared in one task; more crowded cells are split.
CELL_STOPS = 500

TRIP = ["service_date", "feed_key", "trip_id"]


def vehicles_in_service(stop_times: DataFrame, names: DataFrame) -> DataFrame:
    """Per operator and day its trips, service hours, and the most trips under way at once.

    A trip is under way from its earliest time up to, but not including, its latest, so one
    that ends as another starts frees its vehicle. Trips start and end at whole seconds: the
    running sum over a day has at most a few rows for each of its seconds.
    """
    times = F.array(seconds_of("arrival_time"), seconds_of("departure_time"))
    first, last = F.min(F.array_min(times)).alias("first"), F.max(F.array_max(times)).alias("last")
    day = ["service_date", "name"]
    spans = attach_names(stop_times.groupBy(*TRIP).agg(first, last), names)
    spans = spans.groupBy(*day, "trip_id").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    moved = F.coalesce(F.col("last") > F.col("first"), F.lit(False))
    change, spent, none = moved.cast("bigint"), F.when(moved, F.col("last") - F.col("first")).otherwise(0), F.lit(0).cast("bigint")

    def event(at: str, change: Column, trips: Column, spent: Column) -> Column:
        second = F.when(moved, F.col(at)).alias("second")
        return F.struct(second, change.alias("change"), trips.alias("trips"), spent.cast("bigint").alias("spent"))

    start, end = event("first", change, none + 1, spent), event("last", -change, none, none)
    events = spans.select(*day, F.inline(F.array(start, end))).groupBy(*day, "second")
    events = events.agg(*(F.sum(c).alias(c) for c in ("change", "trips", "spent")))
    under_way = F.sum("change").over(Window.partitionBy(*day).orderBy("second"))
    # The largest pair is the earliest second with the most trips.
    peak = F.max(F.when(F.col("under_way") > 0, F.struct("under_way", (-F.col("second")).alias("back")))).alias("peak")
    found = events.withColumn("under_way", under_way).groupBy(*day)
    found = found.agg(F.sum("trips").alias("n_trips"), (F.sum("spent") / 3600).alias("service_hours"), peak)
    most = F.coalesce("peak.under_way", F.lit(0)).cast("bigint").alias("peak_trips")
    return found.select(*day, "n_trips", "service_hours", most, (-F.col("peak.back")).alias("peak_second"))


def service_breaks(stop_times: DataFrame, names: DataFrame, minutes: int = 60) -> DataFrame:
    """Times of more than ``minutes`` between successive arrivals of an operator, across midnight.

    Hours past 24 run into the next date. Arrivals are first reduced to distinct moments, at
    most one for each second of the period, however large the operator.
    """
    calls = stop_times.select("service_date", "feed_key", seconds_of("arrival_time").alias("at")).where("at is not null")
    midnight = F.unix_date("service_date").cast("bigint") * 86400
    moments = attach_names(calls.distinct(), names).select("name", (midnight + F.col("at")).alias("at")).distinct()
    before = F.lag("at").over(Window.partitionBy("name").orderBy("at"))
    gaps = moments.withColumn("before", before).where(F.col("at") - F.col("before") > 60 * minutes)
    return gaps.select(
        "name",
        F.timestamp_seconds("before").alias("break_start"),
        F.timestamp_seconds("at").alias("break_end"),
        ((F.col("at") - F.col("before")) / 60).alias("minutes"),
    )


def trip_stop_patterns(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Each route's distinct stop sequences, numbered from the most frequent.

    Trips with a call of unknown place drop out. A trip counts once each day, and for each
    route that lists it. Only one trip's calls are ever gathered.
    """
    order = F.array_sort(F.collect_list(F.struct("stop_sequence", "stop_id")))
    unsure = F.count_if(F.col("stop_sequence").isNull()).alias("unsure")
    served = latest_call_per_stop(stop_times).groupBy(*TRIP).agg(order["stop_id"].alias("stops"), unsure).where("unsure = 0")
    routes = trips.where("name is not null").select(*TRIP, "name", "route_id").distinct()
    route = ["name", "route_id"]
    counts = join_null_safe(served, routes, TRIP, null_safe=("feed_key",)).groupBy(*route, "stops").agg(F.count("*").alias("n_trips"))
    rank = F.row_number().over(Window.partitionBy(*route).orderBy(F.desc("n_trips"), "stops"))
    return counts.select(*route, rank.alias("pattern"), "stops", "n_trips")


def great_circle_metres(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance over a sphere between two places in degrees."""
    half_lat, half_lon = F.sin(F.radians(lat_b - lat_a) / 2), F.sin(F.radians(lon_b - lon_a) / 2)
    h = half_lat * half_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_lon * half_lon
    return 2 * EARTH_METRES * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def transfer_points(stops: DataFrame, metres: float = 200) -> DataFrame:
    """Pairs of stops of different operators at most ``metres`` apart.

    Takes name, stop_id, stop_lat and stop_lon; places off the map drop out. Places lie in a
    grid through the globe whose cells are as wide as the limit, so partners lie in the same
    or a neighbouring cell, at the poles and the date line too. Crowded cells are split.
    """
    cell = ["x", "y", "z"]
    lat, lon = F.radians("stop_lat"), F.radians("stop_lon")
    width = metres * 1.001 + 0.1  # a little more than the limit, for rounding
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    placed = stops.where("stop_lat between -90 and 90 and stop_lon between -180 and 180").select(
        "name", "stop_id", "stop_lat", "stop_lon",
        *(F.floor(a * EARTH_METRES / width).alias(c) for a, c in zip(axes, cell)),
    )
    checkpoint_dir(stops.sparkSession)
    placed = placed.checkpoint()
    parts = placed.groupBy(*cell).agg(F.ceil(F.count("*") / CELL_STOPS).alias("parts"))
    part = F.pmod(F.xxhash64("name", "stop_id"), "parts").alias("part")
    here = placed.join(parts, cell).select(*cell, part, F.struct("name", "stop_id", "stop_lat", "stop_lon").alias("b"))
    near = placed.select(F.struct("name", "stop_id", "stop_lat", "stop_lon").alias("a"), *cell)
    for c in cell:
        near = near.withColumn(c, F.explode(F.array(F.col(c) - 1, F.col(c), F.col(c) + 1)))
    near = near.join(parts, cell).withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    pairs = near.join(here, [*cell, "part"]).where("a.name < b.name")
    away = great_circle_metres(*(F.col(c) for c in ("a.stop_lat", "a.stop_lon", "b.stop_lat", "b.stop_lon")))
    return pairs.select(
        F.col("a.name").alias("name_a"), F.col("a.stop_id").alias("stop_a"),
        F.col("b.name").alias("name_b"), F.col("b.stop_id").alias("stop_b"), away.alias("distance_m"),
    ).where(F.col("distance_m") <= metres)
