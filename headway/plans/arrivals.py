"""Jobs for the core results: daily counts, trip totals, the long and the wide result.

Each job takes a session and the folder of a data set (``<base>/<table>.parquet``)
and returns a DataFrame. Periods are inclusive (start, end) ISO dates, and every date
must have stop times. The long result, the wide result and the district crosswalk are
stored as tables, in ``out`` or else a fresh folder, and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.names import clean_operator_name
from headway.operators import arrivals as A
from headway.operators.naming import district_crosswalk as crosswalk_of
from headway.operators.naming import feed_name_dimension
from headway.operators.rollups import feed_hour_rollup, stop_time_rollup, trip_hour_rollup
from headway.session import fresh_folder
from headway.sources.sinks import sink_nested, sink_table
from headway.sources.tables import (
    DEFAULT_WEEK,
    FULL_SPAN,
    Period,
    TransitTables,
    as_period,
    require_service_days,
)


class ArrivalPlan:
    """The shared pieces of the arrival jobs for one data set and period.

    ``stop_times`` may be replaced (for example by revised stop times). Arrival counts
    and trip totals each start from the narrowest rollup they need: (date, feed,
    hour) for arrivals and (date, feed, trip) for trips. Each of the two scans reads only
    its own columns, and each shuffle carries only its own rollup. A date of the period
    without stop times is an error, since totals over the rest would look complete.
    """

    def __init__(self, spark: SparkSession, base: str, period: Period, stop_times: DataFrame | None = None):
        self.spark = spark
        self.tables = TransitTables(spark, base)
        self.period = period
        if stop_times is None:
            stop_times = self.tables.stop_times(period)
            require_service_days(stop_times, period)
        self.stop_times = stop_times
        self.names = feed_name_dimension(self.tables.trips(period))
        self._rollup: DataFrame | None = None

    @property
    def rollup(self) -> DataFrame:
        if self._rollup is None:
            self._rollup = trip_hour_rollup(self.stop_times)
        return self._rollup

    def counts(self) -> DataFrame:
        return A.daily_arrival_counts(feed_hour_rollup(self.stop_times), self.names)

    def dense(self, full_day: bool = False) -> DataFrame:
        return A.daily_hourly_arrivals(self.counts(), full_day=full_day)

    def daily_trips(self) -> DataFrame:
        trips = stop_time_rollup(self.stop_times, ["service_date", "feed_key", "trip_id"])
        return A.distinct_daily_trips(trips, self.names)

    def trip_totals(self) -> DataFrame:
        return A.operator_trip_totals(self.daily_trips())

    def crosswalk(self) -> DataFrame:
        return crosswalk_of(self.tables.organizations(self.period))

    def long(self, full_day: bool = False) -> DataFrame:
        totals = A.weekday_weekend_arrivals(self.dense(full_day=full_day))
        return A.long_result(totals, self.trip_totals(), self.crosswalk())

    def wide(self) -> DataFrame:
        return A.wide_result(self.long())


def _plan(spark: SparkSession, base: str, period, default=DEFAULT_WEEK) -> ArrivalPlan:
    return ArrivalPlan(spark, base, as_period(period, default))


def daily_arrival_counts(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Arrivals per service day, operator and hour as observed (no zero filling)."""
    p = _plan(spark, base, period)
    counts = A.daily_arrival_counts(feed_hour_rollup(p.stop_times), p.names)
    return counts.select("service_date", "name", F.col("arrival_hour").cast("int"), "n_arrivals")


def daily_hourly_arrivals(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Dense daily counts: each day's names x that day's observed hours, absent cells 0."""
    p = _plan(spark, base, period)
    return A.daily_hourly_arrivals(A.daily_arrival_counts(feed_hour_rollup(p.stop_times), p.names))


def hourly_arrivals_full_day(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Dense daily counts on the fixed 0-23 domain plus any other hour seen that day."""
    p = _plan(spark, base, period)
    counts = A.daily_arrival_counts(feed_hour_rollup(p.stop_times), p.names)
    return A.daily_hourly_arrivals(counts, full_day=True)


def weekday_weekend_arrivals(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Weekday and weekend totals per raw name and hour, before trips and districts."""
    p = _plan(spark, base, period)
    dense = A.daily_hourly_arrivals(A.daily_arrival_counts(feed_hour_rollup(p.stop_times), p.names))
    return A.weekday_weekend_arrivals(dense).select("name", "arrival_hour", "day_type", "n_arrivals")


def distinct_daily_trips(spark: SparkSession, base: str, period=None) -> DataFrame:
    """The distinct trips each operator runs on each service day."""
    p = _plan(spark, base, period)
    rollup = stop_time_rollup(p.stop_times, ["service_date", "feed_key", "trip_id"])
    return A.distinct_daily_trips(rollup, p.names)


def operator_trip_totals(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Trip-days per operator over the period."""
    p = _plan(spark, base, period)
    rollup = stop_time_rollup(p.stop_times, ["service_date", "feed_key", "trip_id"])
    return A.operator_trip_totals(A.distinct_daily_trips(rollup, p.names))


def district_crosswalk(spark: SparkSession, base: str, period=None, out: str | None = None) -> DataFrame:
    """Distinct (name, caltrans_district) pairs of the period's organization snapshots."""
    target = out or fresh_folder(spark, "district_crosswalk")
    sink_table(crosswalk_of(TransitTables(spark, base).organizations(as_period(period))), target)
    return spark.read.parquet(target)


def arrivals_per_hour(spark: SparkSession, base: str, period=None, out: str | None = None) -> DataFrame:
    """The long result: weekday/weekend arrivals per operator and hour, with trips and district."""
    target = out or fresh_folder(spark, "arrivals_per_hour")
    sink_table(_plan(spark, base, period).long(), target)
    return spark.read.parquet(target)


def arrivals_per_hour_full_day(spark: SparkSession, base: str, period=None) -> DataFrame:
    """The long result on the fixed 0-23 hour domain."""
    return _plan(spark, base, period).long(full_day=True)


def operator_profiles(spark: SparkSession, base: str, period=None, out: str | None = None) -> DataFrame:
    """The wide result: each operator's hour-ordered weekday and weekend lists, in report order."""
    target = out or fresh_folder(spark, "operator_profiles")
    sink_nested(_plan(spark, base, period).wide(), target)
    return spark.read.parquet(target)


def operator_profiles_four_weeks(spark: SparkSession, base: str, period=None, out: str | None = None) -> DataFrame:
    """The wide result over the whole four-week span."""
    return operator_profiles(spark, base, as_period(period, FULL_SPAN), out)


def clean_operator_names(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct raw operator name of the trips snapshots with its display name."""
    trips = TransitTables(spark, base).trips()
    names = trips.where(F.col("name").isNotNull()).select(F.col("name").alias("source_name")).distinct()
    return names.select("source_name", clean_operator_name("source_name").alias("name"))
