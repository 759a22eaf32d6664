"""Summaries over operators: totals at every level, and days that stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.calendar import day_type
from headway.operators.naming import attach_names

# Makes a median deviation comparable with a standard deviation.
DEVIATION_SCALE = 1.4826


def arrival_totals_by_level(trip_hours: DataFrame, names: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Operators, trips and arrivals per operator, district and state, by day type and overall.

    The stop times are read once: all levels are grouping sets over one row for each operator,
    day type and district. An operator of several districts counts in each, but in the state
    once. ``level`` tells a district without a name from a total over districts.
    """
    timed = F.sum(F.when(F.col("arrival_hour").isNotNull(), F.col("n_arrivals")).otherwise(0)).alias("n")
    trips = attach_names(trip_hours, names).groupBy("service_date", "name", "trip_id").agg(timed)
    operators = trips.groupBy("name", day_type("service_date").alias("day_type"))
    operators = operators.agg(F.count("*").alias("trips"), F.sum("n").alias("arrivals"))
    place = F.row_number().over(Window.partitionBy("name").orderBy("caltrans_district")).alias("place")
    placed = operators.join(crosswalk.select("name", "caltrans_district", place), "name")
    district, name, kind = F.col("caltrans_district"), F.col("name"), F.col("day_type")
    sets = [[district, name, kind], [district, name], [district, kind], [district], [kind], []]
    level = F.when(F.grouping("caltrans_district") == 1, "state").when(F.grouping("name") == 1, "district").otherwise("operator")

    def total(column: str):
        once = F.sum(F.when(F.col("place") == 1, F.col(column)))
        return F.when(F.grouping("caltrans_district") == 1, once).otherwise(F.sum(column)).cast("bigint").alias(f"n_{column}")

    found = placed.withColumn("operator", F.col("name")).groupingSets(sets, district, name, kind).agg(
        level.alias("level"),
        F.grouping("day_type").alias("overall"),
        F.countDistinct("operator").alias("n_operators"),
        total("trips"),
        total("arrivals"),
    )
    days = F.when(F.col("overall") == 1, "all").otherwise(F.col("day_type")).alias("day_type")
    found = found.where("n_operators > 0")  # the set without columns has a row for an empty table too
    return found.select("level", "caltrans_district", "name", days, "n_operators", "n_trips", "n_arrivals")


def unusual_service_days(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each operator's days scored against the same weekday of other weeks.

    Takes service_date, name and n_arrivals, and a calendar with a row for each date; dates
    without service count 0. The usual number is the median, and the spread the median
    difference from it, so that a single odd day changes neither.
    """
    grid = daily.select("name").distinct().join(F.broadcast(calendar.select("service_date")))
    counts = grid.join(daily.select("service_date", "name", "n_arrivals"), ["service_date", "name"], "left")
    weekday = Window.partitionBy("name", F.dayofweek("service_date"))
    counts = counts.fillna(0, ["n_arrivals"]).withColumn("usual", F.median("n_arrivals").over(weekday))
    away = F.col("n_arrivals") - F.col("usual")
    counts = counts.withColumn("spread", F.median(F.abs(away)).over(weekday))
    scale = DEVIATION_SCALE * F.col("spread")
    unusual = (F.abs(away) > 3 * scale) & (F.abs(away) > 0.1 * F.col("usual"))
    return counts.select(
        "service_date", "name", "n_arrivals", "usual", "spread",
        F.when(F.col("spread") != 0, F.try_divide(away, scale)).alias("score"), unusual.alias("unusual"),
    )
