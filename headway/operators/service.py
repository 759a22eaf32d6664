"""Service measures beyond hourly totals: trips per hour, headways, holidays, stop maps and untimed calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.calendar import WEEKEND, day_type
from headway.operators.joins import join_null_safe
from headway.operators.naming import attach_names
from headway.operators.quality import TIME_PATTERN
from headway.sources.tables import Period


def seconds_of(time: str) -> Column:
    """Seconds of an ``HH:MM:SS`` column from the start of the service day, NULL if malformed."""
    part = [F.split_part(F.col(time), F.lit(":"), F.lit(k)).try_cast("bigint") for k in (1, 2, 3)]
    return F.when(F.col(time).rlike(TIME_PATTERN), part[0] * 3600 + part[1] * 60 + part[2])


def operator_hour_trips(trip_hours: DataFrame, names: DataFrame) -> DataFrame:
    """Distinct trips in service and arrivals per operator, day type and hour.

    A trip counts once per day in every hour in which it calls.
    """
    named = attach_names(trip_hours.where("arrival_hour is not null"), names)
    per_trip = named.groupBy("service_date", "name", "trip_id", "arrival_hour").agg(F.sum("n_arrivals").alias("n"))
    hours = per_trip.groupBy("name", day_type("service_date").alias("day_type"), F.col("arrival_hour").cast("int").alias("arrival_hour"))
    counts = hours.agg(F.count("*").alias("n_trips"), F.sum("n").cast("bigint").alias("n_arrivals"))
    return counts.withColumn("arrivals_per_trip", F.col("n_arrivals") / F.col("n_trips"))


def route_headways(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Minutes between consecutive arrivals per route, direction, stop, day type and hour.

    Headways are taken within a feed-day; equal times are one arrival. The hour is that of
    the later arrival.
    """
    trip = ["service_date", "feed_key", "trip_id"]
    route = ["name", "route_id", "direction_id"]
    calls = stop_times.select(*trip, "stop_id", seconds_of("arrival_time").alias("at")).where("at is not null")
    routes = trips.where("name is not null").select(*trip, *route).distinct()
    line = ["service_date", "feed_key", *route, "stop_id"]
    arrivals = join_null_safe(calls, routes, trip, null_safe=("feed_key",)).select(*line, "at").distinct()
    before = F.lag("at").over(Window.partitionBy(*line).orderBy("at"))
    gaps = arrivals.withColumn("minutes", (F.col("at") - before) / 60).where("minutes is not null")
    hour = F.floor(F.col("at") / 3600).cast("int").alias("arrival_hour")
    return gaps.groupBy(*route, "stop_id", day_type("service_date").alias("day_type"), hour).agg(
        F.count("*").alias("n_headways"), F.median("minutes").alias("median_minutes"), F.max("minutes").alias("max_minutes")
    )


def compare_periods(before: DataFrame, after: DataFrame, first: Period, second: Period) -> DataFrame:
    """Day-type totals of two periods side by side, per day of the calendar, with the change."""
    key = ["name", "day_type", "arrival_hour"]
    joined = before.select(*key, F.col("n_arrivals").alias("n_before")).join(
        after.select(*key, F.col("n_arrivals").alias("n_after")), key, "full"
    )

    def per_day(count: str, period: Period) -> Column:
        days = F.when(F.col("day_type") == WEEKEND, period.n_weekend_days()).otherwise(period.n_weekdays())
        return F.try_divide(F.col(count), days)  # NULL without such days

    counts = joined.fillna(0, ["n_before", "n_after"])
    rates = counts.withColumns({"per_day_before": per_day("n_before", first), "per_day_after": per_day("n_after", second)})
    return rates.withColumn("change", F.col("per_day_after") - F.col("per_day_before"))


def holiday_aware_profiles(feed_hours: DataFrame, names: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Hourly arrivals per operator and day type, a feed's public holidays counted as weekend days.

    Every hour from 0 to 23 has a row, and so has each later hour with calls. ``per_day``
    divides by the dates on which the operator ran on that day type.
    """
    holidays = exceptions.where("exception_type = 'holiday' and feed_key is not null")
    holidays = holidays.select("service_date", "feed_key", F.lit(WEEKEND).alias("holiday")).distinct()
    typed = feed_hours.join(holidays, ["service_date", "feed_key"], "left")
    typed = typed.withColumn("day_type", F.coalesce("holiday", day_type("service_date")))
    named = attach_names(typed, names)
    operator = ["name", "day_type"]
    per_hour = named.groupBy(*operator, "arrival_hour").agg(F.sum("n_arrivals").cast("bigint").alias("n"))
    days = named.groupBy(*operator).agg(F.countDistinct("service_date").alias("n_days"))
    # An operator has few hours: the map stays small whatever the number of rows.
    known = F.when(F.col("arrival_hour").isNotNull(), F.struct(F.col("arrival_hour").cast("int"), "n"))
    found = per_hour.groupBy(*operator).agg(F.map_from_entries(F.collect_list(known)).alias("found")).join(days, operator)
    hours = F.array_union(F.sequence(F.lit(0), F.lit(23)), F.map_keys("found"))
    grid = found.select(*operator, "n_days", "found", F.explode(hours).alias("arrival_hour"))
    count = F.coalesce(F.col("found")[F.col("arrival_hour")], F.lit(0))
    return grid.select(*operator, "arrival_hour", count.alias("n_arrivals"), "n_days", (count / F.col("n_days")).alias("per_day"))


def stop_service_map(feed_stops: DataFrame, names: DataFrame, stops: DataFrame) -> DataFrame:
    """Every served stop of an operator with its name, place and arrivals per day type.

    Name and place come from the latest day on which the stop was both served and listed.
    """
    key = ["service_date", "feed_key", "stop_id"]
    parts = ("feed_key", "stop_name", "stop_lat", "stop_lon")
    # The smallest of these is the latest listing; ties fall to the smaller values, NULLs last.
    order = [F.negative(F.unix_date("service_date")).alias("day")]
    order += [c for p in parts for c in (F.col(p).isNull().alias(f"no_{p}"), F.col(p).alias(p))]
    listed = stops.groupBy(*key).agg(F.min(F.struct(*order)).alias("listing"))
    named = attach_names(feed_stops.join(listed, key, "left"), names)
    weekend = day_type("service_date") == WEEKEND
    served = named.groupBy("name", "stop_id").agg(
        F.min("listing").alias("at"),
        F.sum(F.when(weekend, 0).otherwise(F.col("n_arrivals"))).cast("bigint").alias("n_weekday"),
        F.sum(F.when(weekend, F.col("n_arrivals")).otherwise(0)).cast("bigint").alias("n_weekend"),
    )
    return served.select("name", "stop_id", "at.stop_name", "at.stop_lat", "at.stop_lon", "n_weekday", "n_weekend")


def fill_untimed_arrivals(calls: DataFrame) -> DataFrame:
    """Arrival seconds of every call; untimed ones lie evenly between their timed neighbours.

    Takes one row per call. A call without a timed one on both sides stays without a time.
    """
    trip = Window.partitionBy("service_date", "feed_key", "trip_id").orderBy("stop_sequence")
    placed = calls.where("stop_sequence is not null").select(
        "service_date", "feed_key", "trip_id", "stop_sequence", "stop_id",
        seconds_of("arrival_time").alias("at"), F.row_number().over(trip).alias("place"),
    )
    timed = F.when(F.col("at").isNotNull(), F.struct("at", "place"))
    around = placed.withColumns(
        {
            "p": F.last(timed, True).over(trip.rowsBetween(Window.unboundedPreceding, 0)),
            "q": F.first(timed, True).over(trip.rowsBetween(0, Window.unboundedFollowing)),
        }
    )
    step = (F.col("q.at") - F.col("p.at")) * (F.col("place") - F.col("p.place")) / (F.col("q.place") - F.col("p.place"))
    second = F.when(F.col("at").isNotNull(), F.col("at")).otherwise(F.col("p.at") + F.floor(step))
    filled = around.withColumn("arrival_second", second.cast("bigint"))
    return filled.select(
        "service_date", "feed_key", "trip_id", "stop_sequence", "stop_id", "arrival_second",
        F.floor(F.col("arrival_second") / 3600).cast("int").alias("arrival_hour"),
        (F.col("at").isNull() & F.col("arrival_second").isNotNull()).alias("estimated"),
    )
