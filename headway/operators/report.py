"""Report operators over the long and wide results.

They produce every district's rows in one pass: ordering inside a district is a
window partitioned by district, never a driver loop over districts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.display import list_text, min_max_scaled, scale_colour, with_thousands

REPORT_TITLE = "Stop Arrivals by Hour - "


def district_report(profiles: DataFrame) -> DataFrame:
    """Display rows: title per district, position, operator, formatted trips and list text."""
    return profiles.select(
        F.concat(F.lit(REPORT_TITLE), F.col("caltrans_district")).alias("title"),
        "position",
        F.col("name").alias("operator"),
        with_thousands("n_trips").alias("weekly_trips"),
        list_text("weekday_arrivals").alias("weekday_arrivals"),
        list_text("weekend_arrivals").alias("weekend_arrivals"),
    )


def list_districts(profiles: DataFrame) -> DataFrame:
    """Distinct non-NULL districts with their 1-based position in code-point order.

    The district list is bounded by the fixed set of state districts, so numbering it
    in one sorted array is safe.
    """
    districts = profiles.where(F.col("caltrans_district").isNotNull()).select("caltrans_district").distinct()
    ordered = districts.agg(F.array_sort(F.collect_list("caltrans_district")).alias("d"))
    return ordered.select(F.posexplode("d").alias("p", "caltrans_district")).select(
        "caltrans_district", (F.col("p") + 1).cast("int").alias("position")
    )


def district_first_operator(profiles: DataFrame) -> DataFrame:
    """The operator heading each district's table: position 1 (fewest weekly trips)."""
    return profiles.where((F.col("position") == 1) & F.col("caltrans_district").isNotNull()).select(
        "caltrans_district", "name", "n_trips"
    )


def operator_name_search(long: DataFrame, pattern: str, day_type: str) -> DataFrame:
    """Long rows whose cleaned name contains a match of ``pattern`` (case-sensitive) for one day type."""
    return long.where(F.col("name").rlike(pattern) & (F.col("day_type") == F.lit(day_type)))


def district_drilldown(long: DataFrame, district: str, pattern: str, day_type: str) -> DataFrame:
    """One district's distinct long rows, narrowed to a name pattern and a day type.

    The district equality sits first in the plan so it is pushed into the scan of the
    stored long result (or, on a computed result, into the organizations scan).
    """
    one = long.where(F.col("caltrans_district") == F.lit(district))
    return operator_name_search(one, pattern, day_type).distinct()


def trip_volume_scale(profiles: DataFrame) -> DataFrame:
    """Weekly trips scaled 0-1 within the district, and the matching report colour."""
    w = Window.partitionBy("caltrans_district")
    scaled = min_max_scaled(F.col("n_trips"), F.min("n_trips").over(w), F.max("n_trips").over(w))
    return profiles.select("caltrans_district", "source_name", "n_trips", scaled.alias("scaled")).withColumn(
        "colour", scale_colour(F.col("scaled"))
    )


def list_total(col: str):
    return F.coalesce(F.aggregate(F.col(col), F.lit(0).cast("bigint"), lambda a, x: a + x), F.lit(0).cast("bigint"))


def operator_share_of_district(profiles: DataFrame) -> DataFrame:
    """Each operator's share of its district's weekly arrivals and weekly trips."""
    w = Window.partitionBy("caltrans_district")
    weekly = profiles.select(
        "caltrans_district",
        "source_name",
        "n_trips",
        (list_total("weekday_arrivals") + list_total("weekend_arrivals")).alias("weekly_arrivals"),
    )
    return weekly.select(
        "caltrans_district",
        "source_name",
        "weekly_arrivals",
        F.try_divide(F.col("weekly_arrivals").cast("double"), F.sum("weekly_arrivals").over(w).cast("double")).alias(
            "share_arrivals"
        ),
        F.try_divide(F.col("n_trips").cast("double"), F.sum("n_trips").over(w).cast("double")).alias("share_trips"),
    )


def top_operators_per_district(profiles: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` operators with the most weekly trips in each district (ties by name)."""
    w = Window.partitionBy("caltrans_district").orderBy(F.desc("n_trips"), "name", "source_name")
    return (
        profiles.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("caltrans_district", "rank", "source_name", "name", "n_trips")
    )


def profile_points(profiles: DataFrame) -> DataFrame:
    """Plot points: one row per list entry, scaled 0-1 within its own list."""
    lists = profiles.select(
        "source_name",
        "caltrans_district",
        F.inline(
            F.array(
                F.struct(F.lit("weekday").alias("day_type"), F.col("weekday_arrivals").alias("arr")),
                F.struct(F.lit("weekend").alias("day_type"), F.col("weekend_arrivals").alias("arr")),
            )
        ),
    ).where(F.col("arr").isNotNull())
    lo, hi = F.array_min("arr"), F.array_max("arr")
    points = lists.select(
        "source_name", "caltrans_district", "day_type", lo.alias("lo"), hi.alias("hi"), F.posexplode("arr").alias("p", "n")
    )
    return points.select(
        "source_name",
        "caltrans_district",
        "day_type",
        (F.col("p") + 1).cast("int").alias("pos"),
        "n",
        min_max_scaled(F.col("n"), F.col("lo"), F.col("hi")).alias("scaled"),
    )


def district_hourly_totals(long: DataFrame) -> DataFrame:
    """Arrivals per (district, day type, hour) over its operators; NULL district is a group."""
    return long.groupBy("caltrans_district", "day_type", "arrival_hour").agg(
        F.sum("n_arrivals").cast("bigint").alias("n_arrivals"),
        F.countDistinct("source_name").alias("n_operators"),
    )


def district_profiles(totals: DataFrame) -> DataFrame:
    """Each district's hour-ordered hours and arrivals lists per day type."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col("arrival_hour").cast("int").alias("h"), F.col("n_arrivals").alias("n"))))
    return (
        totals.where(F.col("caltrans_district").isNotNull())
        .groupBy("caltrans_district", "day_type")
        .agg(pairs.alias("p"))
        .select(
            "caltrans_district",
            "day_type",
            F.transform("p", lambda s: s["h"]).alias("hours"),
            F.transform("p", lambda s: s["n"]).alias("arrivals"),
        )
    )


def statewide_hourly_totals(day_type_totals: DataFrame) -> DataFrame:
    """Arrivals per (day type, hour) over every raw name, and names with arrivals there."""
    return day_type_totals.groupBy("day_type", "arrival_hour").agg(
        F.sum("n_arrivals").cast("bigint").alias("n_arrivals"),
        F.count(F.when(F.col("n_arrivals") > 0, F.lit(1))).alias("n_operators"),
    )


def cleaned_name_collisions(long: DataFrame) -> DataFrame:
    """(district, display name) groups holding two or more distinct raw names."""
    return (
        long.select("caltrans_district", "name", "source_name")
        .distinct()
        .groupBy("caltrans_district", "name")
        .agg(F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("source_name")).alias("source_names"))
        .where(F.col("n_names") >= 2)
    )


def operators_in_several_districts(crosswalk: DataFrame) -> DataFrame:
    """Names with two or more crosswalk rows, a NULL district counting as one."""
    return (
        crosswalk.groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("n_districts"),
            F.array_sort(F.collect_list("caltrans_district")).alias("districts"),
            F.max(F.col("caltrans_district").isNull()).alias("has_null"),
        )
        .where(F.col("n_districts") >= 2)
    )


def unmapped_operators(named_rows: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Names with named stop times that the results lose for want of a district.

    ``named_rows`` holds (name, n_rows). 'no_crosswalk': no crosswalk row at all;
    'null_district': only a NULL district, so absent from the wide result.
    """
    mapped = crosswalk.groupBy("name").agg(F.count("caltrans_district").alias("n_real"))
    joined = named_rows.join(mapped, "name", "left")
    reason = F.when(F.col("n_real").isNull(), F.lit("no_crosswalk")).when(F.col("n_real") == 0, F.lit("null_district"))
    return joined.select("name", reason.alias("reason"), "n_rows").where(F.col("reason").isNotNull())
