"""Data-quality operators over the stop-time and trips snapshots.

A feed-day is a (service_date, feed_key) pair; a NULL feed_key forms its own feed-day
(Spark groups NULL keys together, and joins on it use NULL-safe equality).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.joins import broadcast_if_small, join_null_safe
from headway.schemas import STOP_TIME_COLUMNS

FEED_DAY = ["service_date", "feed_key"]

# A well-formed GTFS time: hours (any number of digits, past 24 allowed), then minutes
# and seconds 00-59.
TIME_PATTERN = r"^[0-9]+:[0-5][0-9]:[0-5][0-9]\z"

CHECKS = ["time_format", "hour_mismatch", "hour_range", "departure_before_arrival", "null_feed", "null_sequence"]


# Stop-time rows that one task holds at once (about 150 MB per million), and the most it should.
TASK_ROWS, MOST_TASK_ROWS = 1_000_000, 3_000_000
# Up to so many tasks Spark shuffles rows straight to disk; for more, it collects them in memory first.
STREAMED_TASKS = 200


def dealt_by(stop_times: DataFrame, keys: list[str]) -> DataFrame:
    """The rows dealt out by ``keys``, to more tasks the more rows there are.

    Whatever sorts or groups the rows by these keys then holds a task's share of them. Spark
    would start on it before the shuffle, where a task holds a whole piece of a file, though
    stop times have few repeats to gain from that. Counting a whole table reads no column.
    """
    rows = stop_times.count()
    tasks = max(min(rows // TASK_ROWS + 1, STREAMED_TASKS), rows // MOST_TASK_ROWS + 1)
    return stop_times.repartition(max(tasks, stop_times.sparkSession.sparkContext.defaultParallelism), *keys)


def _count_if(cond: Column, weight: Column | None = None) -> Column:
    w = weight if weight is not None else F.lit(1)
    return F.coalesce(F.sum(F.when(cond, w).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def stop_times_quality(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Per feed-day: rows, repeats, NULL sequences and hours, after-midnight hours,
    whether trips names the feed that day, and whether it was extracted late.

    Repeats are counted exactly: rows are first grouped by all nine columns, then per
    feed-day.
    """
    rows = dealt_by(stop_times.select(*STOP_TIME_COLUMNS), STOP_TIME_COLUMNS).groupBy(*STOP_TIME_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    c = F.col("c")
    per_day = rows.groupBy(*FEED_DAY).agg(
        F.sum(c).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
        _count_if(F.col("stop_sequence").isNull(), c).alias("n_null_sequence"),
        _count_if(F.col("arrival_hour").isNull(), c).alias("n_null_hour"),
        _count_if(F.col("arrival_hour") >= 24, c).alias("n_after_midnight"),
        F.max("extracted_at").alias("latest"),
    )
    named_days = broadcast_if_small(
        trips.where(F.col("name").isNotNull()).select(*FEED_DAY).distinct().withColumn("named", F.lit(True))
    )
    joined = join_null_safe(per_day, named_days, FEED_DAY, "left", null_safe=("feed_key",))
    return joined.select(
        "service_date",
        "feed_key",
        "n_rows",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
        "n_null_sequence",
        "n_null_hour",
        "n_after_midnight",
        F.coalesce(F.col("named"), F.lit(False)).alias("named"),
        (F.to_date("latest") > F.col("service_date")).alias("late"),
    )


def late_snapshots(stop_times: DataFrame) -> DataFrame:
    """Feed-days first extracted on a calendar date after their service date."""
    first = stop_times.groupBy(*FEED_DAY).agg(
        F.min("extracted_at").alias("first_extracted_at"), F.count(F.lit(1)).alias("n_rows")
    )
    days = F.datediff(F.to_date("first_extracted_at"), F.col("service_date"))
    return first.where(days >= 1).select(
        "service_date", "feed_key", "first_extracted_at", days.cast("int").alias("days_late"), "n_rows"
    )


def missing_service_days(calendar: DataFrame, stop_times: DataFrame, trips: DataFrame, organizations: DataFrame) -> DataFrame:
    """For every calendar date: which tables have rows that day, and how many feeds ran."""
    st = (
        stop_times.select(*FEED_DAY)
        .distinct()
        .groupBy("service_date")
        .agg(F.count("feed_key").alias("n_feeds"))
        .withColumn("has_stop_times", F.lit(True))
    )
    tr = trips.select("service_date").distinct().withColumn("has_trips", F.lit(True))
    og = organizations.select("service_date").distinct().withColumn("has_organizations", F.lit(True))
    joined = calendar.select("service_date").join(st, "service_date", "left").join(tr, "service_date", "left").join(
        og, "service_date", "left"
    )
    return joined.select(
        "service_date",
        F.coalesce("has_stop_times", F.lit(False)).alias("has_stop_times"),
        F.coalesce("has_trips", F.lit(False)).alias("has_trips"),
        F.coalesce("has_organizations", F.lit(False)).alias("has_organizations"),
        F.coalesce("n_feeds", F.lit(0)).cast("bigint").alias("n_feeds"),
    )


def feeds_with_several_names(feed_names: DataFrame) -> DataFrame:
    """Feed-days that trips lists under two or more distinct names."""
    return (
        feed_names.groupBy(*FEED_DAY)
        .agg(F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("name")).alias("names"))
        .where(F.col("n_names") >= 2)
    )


def _hours(t: Column) -> Column:
    """Hour part of a time already matching TIME_PATTERN (NULL beyond the bigint range)."""
    return F.substring_index(t, ":", 1).try_cast("bigint")


def _earlier(a: Column, b: Column) -> Column:
    """Whether valid time ``a`` is earlier than valid time ``b``.

    Hours compare as numbers (they may run past 24 and have any number of digits);
    the fixed-width 'MM:SS' tails compare as text.
    """
    ha, hb = _hours(a), _hours(b)
    return (ha < hb) | ((ha == hb) & (F.right(a, F.lit(5)) < F.right(b, F.lit(5))))


def check_conditions() -> dict[str, Column]:
    """Each validation check as a boolean column, NULL counting as passed."""
    arr, dep, hour = F.col("arrival_time"), F.col("departure_time"), F.col("arrival_hour")
    arr_ok, dep_ok = arr.rlike(TIME_PATTERN), dep.rlike(TIME_PATTERN)
    # A valid time's hour is its digits before the first colon; other text goes
    # through the full pattern.
    hour_part = F.when(arr_ok, _hours(arr).try_cast("int")).otherwise(
        F.regexp_extract(arr, r"^([0-9]+):", 1).try_cast("int")
    )
    conds = {
        "time_format": (arr.isNotNull() & ~arr_ok) | (dep.isNotNull() & ~dep_ok),
        "hour_mismatch": (hour.isNull() != arr.isNull())
        | (hour.isNotNull() & arr.isNotNull() & ~hour_part.eqNullSafe(hour)),
        "hour_range": (hour < 0) | (hour > 127),
        "departure_before_arrival": arr_ok & dep_ok & _earlier(dep, arr),
        "null_feed": F.col("feed_key").isNull(),
        "null_sequence": F.col("stop_sequence").isNull(),
    }
    return {name: F.coalesce(conds[name], F.lit(False)) for name in CHECKS}


def failed_checks(conds: dict[str, Column]) -> Column:
    """The names of the checks a row fails, in check order, as an array."""
    return F.array_remove(F.array(*[F.when(conds[n], F.lit(n)).otherwise(F.lit("")) for n in CHECKS]), "")


def quarantine_invalid(stop_times: DataFrame) -> DataFrame:
    """Stop-time rows failing any check, with their failed checks.

    The row filter is a plain boolean expression inside generated code; the list of
    failed checks is built only for the few rows that fail.
    """
    conds = check_conditions()
    any_failed = reduce(lambda a, b: a | b, conds.values())
    return stop_times.where(any_failed).withColumn("failed_checks", failed_checks(conds))


def check_summary(quarantined: DataFrame) -> DataFrame:
    """Failing rows per check (repeats included), every check present, 0 when none."""
    spark = quarantined.sparkSession
    counts = quarantined.select(F.explode("failed_checks").alias("check")).groupBy("check").agg(
        F.count(F.lit(1)).alias("n")
    )
    checks = spark.createDataFrame([(c,) for c in CHECKS], "check string")
    return checks.join(counts, "check", "left").select(
        "check", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_failed")
    )


def dedup_stop_times(stop_times: DataFrame) -> DataFrame:
    """Each distinct stop-time row once (NULLs equal NULLs, strings compared exactly)."""
    return dealt_by(stop_times.select(*STOP_TIME_COLUMNS), STOP_TIME_COLUMNS).distinct()


TRIP_KEY = ["service_date", "feed_key", "trip_id"]
CALL_KEY = [*TRIP_KEY, "stop_sequence"]


def latest_call_per_stop(stop_times: DataFrame) -> DataFrame:
    """One row per scheduled call, the most recently extracted first.

    Order: extracted_at descending, then arrival_time, departure_time, stop_id and
    arrival_hour ascending, NULLs last. Plain rows are shuffled once, by trip, and ranked;
    work on whole trips can follow without another shuffle.
    """
    ties = [F.col(c).asc_nulls_last() for c in ("arrival_time", "departure_time", "stop_id", "arrival_hour")]
    latest_first = Window.partitionBy(*CALL_KEY).orderBy(F.col("extracted_at").desc_nulls_last(), *ties)
    rows = dealt_by(stop_times.select(*STOP_TIME_COLUMNS), TRIP_KEY)
    ranked = rows.select(*STOP_TIME_COLUMNS, F.row_number().over(latest_first).alias("_rank"))
    return ranked.where("_rank = 1").drop("_rank")


def feed_versions(trips: DataFrame) -> DataFrame:
    """Each (name, feed_key) with its first and last service date and days in use."""
    per = (
        trips.where(F.col("name").isNotNull() & F.col("feed_key").isNotNull())
        .select("name", "feed_key", "service_date")
        .distinct()
        .groupBy("name", "feed_key")
        .agg(
            F.min("service_date").alias("first_date"),
            F.max("service_date").alias("last_date"),
            F.count(F.lit(1)).alias("n_days"),
        )
    )
    return per.withColumn("n_feeds", F.count(F.lit(1)).over(Window.partitionBy("name")))
