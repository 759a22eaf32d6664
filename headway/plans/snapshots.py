"""Jobs over the raw snapshots: ingest, quality checks, revisions, stops and estimates.

Jobs that store tables take an ``out`` folder; without one they write to a fresh
folder under the session's checkpoint folder (``spark.checkpoint.dir``) and return
what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.functions.calendar import service_calendar
from headway.operators import arrivals as A
from headway.operators import estimates as E
from headway.operators import quality as Q
from headway.operators import revisions as RV
from headway.operators import stops as S
from headway.operators.naming import (
    attach_names,
    district_crosswalk,
    feed_names,
    name_by_last_known,
    name_stop_times,
    unnamed_stop_times,
)
from headway.operators.rollups import feed_stop_rollup, trip_hour_rollup
from headway.plans.arrivals import ArrivalPlan, _plan
from headway.schemas import STOP_TIME_COLUMNS, STOP_TIMES, check_columns
from headway.session import fresh_folder
from headway.sources.sinks import sink_daily_partitions, sink_days, sink_table
from headway.sources.tables import (
    FULL_SPAN,
    Period,
    TransitTables,
    as_period,
    require_service_days,
    scan_daily_files,
    with_plain_timestamps,
)

# Spark's readers skip names that start with an underscore.
COMPLETE = "_complete"
NAMED_COLUMNS = [*STOP_TIME_COLUMNS, "name"]
NAMED_SCHEMA = T.StructType([*STOP_TIMES.fields, T.StructField("name", T.StringType())])


def read_stored_stop_times(spark: SparkSession, path: str, named: bool = False) -> DataFrame:
    """Read stop times stored partitioned by service_date (and feed_key), types from the schema.

    The schema is given explicitly so partition values (hex feed keys) are never
    re-typed by inference.
    """
    schema = NAMED_SCHEMA if named else STOP_TIMES
    return spark.read.schema(schema).parquet(path).select(*(NAMED_COLUMNS if named else STOP_TIME_COLUMNS))


def ingest_period(spark: SparkSession, base: str, period=None, out: str | None = None) -> DataFrame:
    """Name a period's stop times, store them by service day, and store the crosswalk.

    Fails on a backwards period or a period day without stop times. A rerun into the
    same ``out`` replaces only the period's days. Returns the stored named stop times.
    """
    p = as_period(period)
    t = TransitTables(spark, base)
    return store_named_period(t.stop_times(p), t.trips(p), t.organizations(p), p, out)


def ingest_daily_files(spark: SparkSession, template: str, period=None, out: str | None = None) -> DataFrame:
    """``ingest_period`` for a period delivered as one date-stamped file per day and table.

    ``template`` holds ``{table}`` and ``{date}``, for example
    ``s3://bucket/{table}_{date}.parquet``. Service dates come from the file names, only
    the period's files are read, and a missing one is an error.
    """
    p = as_period(period)
    days = {
        table: with_plain_timestamps(
            check_columns(scan_daily_files(spark, template.replace("{table}", table), p), table)
        )
        for table in ("stop_times", "trips", "organizations")
    }
    return store_named_period(*days.values(), p, out)


def store_named_period(
    stop_times: DataFrame, trips: DataFrame, organizations: DataFrame, period: Period, out: str | None
) -> DataFrame:
    """Store a period's named stop times by service day, and its district crosswalk."""
    require_service_days(stop_times, period)
    spark = stop_times.sparkSession
    target = out or fresh_folder(spark, "ingest_period")
    sink_days(name_stop_times(stop_times, trips).select(*NAMED_COLUMNS), f"{target}/named_stop_times", period)
    sink_table(district_crosswalk(organizations), f"{target}/district_crosswalk")
    stored = read_stored_stop_times(spark, f"{target}/named_stop_times", named=True)
    return stored.where(period.contains())


def quarantine_unnamed_stop_times(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Store the stop-time rows no trips snapshot names apart from the named ones.

    The name join would drop them. Both tables are replaced: a row whose feed has been named
    since moves to ``named_stop_times``. Returns the rows set aside.
    """
    t = TransitTables(spark, base)
    target = out or fresh_folder(spark, "unnamed_stop_times")
    stop_times, trips = t.stop_times(), t.trips()
    sink_table(name_stop_times(stop_times, trips).select(*NAMED_COLUMNS), f"{target}/named_stop_times")
    sink_table(unnamed_stop_times(stop_times, trips).select(*STOP_TIME_COLUMNS), f"{target}/unnamed_stop_times")
    return spark.read.parquet(f"{target}/unnamed_stop_times")


def ingest_with_last_known_names(
    spark: SparkSession, base: str, period=None, trips: DataFrame | None = None, out: str | None = None
) -> DataFrame:
    """``ingest_period`` that bridges gaps in the trips snapshots with a feed's last known names.

    ``trips`` may replace the data set's. Named rows are stored by service day with the date
    their name is from, rows without any known name in ``unnamed_stop_times``.
    """
    p = as_period(period)
    t = TransitTables(spark, base)
    target = out or fresh_folder(spark, "ingest_with_last_known_names")
    known = (t.trips() if trips is None else trips).where(F.col("service_date") <= F.lit(p.end))
    rows = name_by_last_known(t.stop_times(p).select(*STOP_TIME_COLUMNS), known)
    named = rows.where("named_on is not null")
    sink_days(named, f"{target}/named_stop_times", p)
    sink_days(rows.where("named_on is null").select(*STOP_TIME_COLUMNS), f"{target}/unnamed_stop_times", p)
    stored = spark.read.schema(named.schema).parquet(f"{target}/named_stop_times")
    return stored.where(p.contains()).select(*named.columns)


def stop_times_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per feed-day profile of the stop-time snapshots."""
    t = TransitTables(spark, base)
    return Q.stop_times_quality(t.stop_times(), t.trips())


def late_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Feed-days first extracted after their service day, and by how many days."""
    return Q.late_snapshots(TransitTables(spark, base).stop_times())


def missing_service_days(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Which dates of the period lack stop times, trips or organization rows."""
    p = as_period(period, FULL_SPAN)
    t = TransitTables(spark, base)
    return Q.missing_service_days(service_calendar(spark, p), t.stop_times(p), t.trips(p), t.organizations(p))


def feeds_with_several_names(spark: SparkSession, base: str) -> DataFrame:
    """Feed-days listed under two or more operator names."""
    return Q.feeds_with_several_names(feed_names(TransitTables(spark, base).trips()))


def validate_stop_times(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Store rows failing a schema check with their failed checks; return failures per check.

    The stop-time table is read once: the per-check counts come from the (small)
    stored quarantine table.
    """
    target = out or fresh_folder(spark, "stop_time_quarantine")
    quarantined = Q.quarantine_invalid(TransitTables(spark, base).stop_times())
    sink_table(quarantined, f"{target}/invalid_stop_times")
    return Q.check_summary(spark.read.parquet(f"{target}/invalid_stop_times"))


def dedup_stop_times(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct stop-time row once."""
    return Q.dedup_stop_times(TransitTables(spark, base).stop_times())


def latest_call_per_stop(spark: SparkSession, base: str) -> DataFrame:
    """One row per scheduled call, the most recently extracted."""
    return Q.latest_call_per_stop(TransitTables(spark, base).stop_times())


def feed_versions(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Each operator's feed versions and the days each was in use."""
    p = as_period(period, FULL_SPAN)
    return Q.feed_versions(TransitTables(spark, base).trips(p))


def daily_operator_totals(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Daily arrivals, trips and first/last hour per operator over the span."""
    p = _plan(spark, base, period, default=FULL_SPAN)
    return A.daily_operator_totals(p.rollup, p.names)


def daily_operator_profiles(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Each operator's hourly list for every service day of the span."""
    p = _plan(spark, base, period, default=FULL_SPAN)
    return A.daily_operator_profiles(p.dense())


# Revisions ---------------------------------------------------------------------------


def apply_stop_time_revisions(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Stored stop times with each revised feed-day replaced whole by its latest revision.

    The store is partitioned by (service_date, feed_key), so a revision rewrites exactly
    its feed-day's folder and nothing else; applying the same revisions again rewrites
    the same folders with the same rows. Only a store that was never written in full is
    filled from the stop times first.
    """
    t = TransitTables(spark, base)
    target = store or fresh_folder(spark, "stop_time_store")
    if not has_stop_time_store(spark, target):
        write_stop_time_store(t.stop_times(), target)
    apply_revisions_to_store(t.stop_time_revisions(), target)
    return read_stored_stop_times(spark, target)


def write_stop_time_store(stop_times: DataFrame, store: str) -> None:
    """Store stop times partitioned by feed-day, the unit a revision replaces.

    A marker beside the partitions, written last, tells that the store is complete.
    """
    sink_daily_partitions(stop_times.select(*STOP_TIME_COLUMNS), store, by=("service_date", "feed_key"))
    sink_table(stop_times.sparkSession.range(1), f"{store}/{COMPLETE}")


def has_stop_time_store(spark: SparkSession, store: str) -> bool:
    """Whether ``store`` was once written in full."""
    try:
        return not spark.read.parquet(f"{store}/{COMPLETE}").isEmpty()
    except AnalysisException:
        return False


def apply_revisions_to_store(revisions: DataFrame, store: str) -> None:
    """Replace every revised feed-day's folder in ``store`` by its latest revision rows."""
    sink_daily_partitions(RV.latest_revisions(revisions), store, by=("service_date", "feed_key"))


def revision_impact(spark: SparkSession, base: str) -> DataFrame:
    """How each republished feed-day changes arrivals and trips."""
    t = TransitTables(spark, base)
    return RV.revision_impact(t.stop_times(), t.stop_time_revisions())


def store_daily_tables(plan: ArrivalPlan, target: str, days: list[dt.date]) -> None:
    """Replace ``days`` in the stored daily counts and daily trips, also those left without rows."""
    sink_days(plan.dense(), f"{target}/daily_counts", days)
    sink_days(plan.daily_trips(), f"{target}/daily_trips", days)


def days_in_both(spark: SparkSession, target: str, period: Period) -> set:
    """Days that both daily tables hold; an interrupted run may have written only the first."""
    return stored_days(spark, f"{target}/daily_counts", period) & stored_days(spark, f"{target}/daily_trips", period)


def long_from_daily_tables(spark: SparkSession, target: str, period: Period, organizations: DataFrame) -> DataFrame:
    """The long result rebuilt from stored daily tables (partition-pruned to the period)."""
    dense = spark.read.parquet(f"{target}/daily_counts").where(period.contains())
    trips = spark.read.parquet(f"{target}/daily_trips").where(period.contains())
    totals = A.weekday_weekend_arrivals(
        dense.select("service_date", "name", F.col("arrival_hour").cast("tinyint").alias("arrival_hour"), "n_arrivals")
    )
    return A.long_result(totals, A.operator_trip_totals(trips), district_crosswalk(organizations))


def stored_days(spark: SparkSession, path: str, period: Period) -> set:
    """Service days of ``period`` already present in the day-partitioned table at ``path``."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        return set()
    return {r[0] for r in stored.where(period.contains()).select("service_date").distinct().collect()}


def refresh_after_revisions(spark: SparkSession, base: str, period=None, out: str | None = None) -> DataFrame:
    """Keep a stored long result current after feed-days were republished.

    The daily tables (dense counts and daily trips) are stored per service day in
    ``out``. Days touched by revisions are recomputed from their revised stop times
    and replaced; days of the period the store lacks are computed from the stop
    times as they are; every other stored day is left as it is. The long result is
    then rebuilt from the daily tables and rewritten. Each day is computed once per
    run, and a rerun with the same revisions leaves the same tables.
    """
    p = as_period(period)
    t = TransitTables(spark, base)
    target = out or fresh_folder(spark, "refresh_after_revisions")

    revisions = t.stop_time_revisions(p)
    # Bounded by the days of the period.
    touched = sorted(r[0] for r in revisions.select("service_date").distinct().collect())
    have = days_in_both(spark, target, p)
    missing = [d for d in p.dates() if d not in have and d not in touched]
    if missing:
        fresh = t.stop_times(p).where(F.col("service_date").isin(missing))
        store_daily_tables(ArrivalPlan(spark, base, p, stop_times=fresh), target, missing)
    if touched:
        day_filter = F.col("service_date").isin(touched)
        revised = RV.apply_stop_time_revisions(t.stop_times(p).where(day_filter), revisions.where(day_filter))
        store_daily_tables(ArrivalPlan(spark, base, p, stop_times=revised), target, touched)

    long = long_from_daily_tables(spark, target, p, t.organizations(p))
    sink_table(long, f"{target}/arrivals_per_hour")
    return spark.read.parquet(f"{target}/arrivals_per_hour")


# Stops and routes --------------------------------------------------------------------


def _stop_arrivals(p: ArrivalPlan) -> DataFrame:
    return S.stop_arrivals(feed_stop_rollup(p.stop_times), p.names)


def busiest_stops(spark: SparkSession, base: str, period=None, k: int = 10) -> DataFrame:
    """Each operator's busiest stops over the period."""
    p = _plan(spark, base, period)
    return S.busiest_stops(attach_names(feed_stop_rollup(p.stop_times), p.names), k)


def stops_served_per_operator(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Distinct stops and arrivals per operator and day type."""
    return S.stops_served_per_operator(_stop_arrivals(_plan(spark, base, period)))


def route_hourly_arrivals(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Arrivals per operator, route, day type and hour."""
    p = _plan(spark, base, period)
    return S.route_hourly_arrivals(trip_hour_rollup(p.stop_times), S.trip_routes(p.tables.trips(p.period)), p.names)


# Estimates ---------------------------------------------------------------------------


def approx_distinct_stops(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Estimated distinct stops per operator (sketches, no exact distinct)."""
    p = _plan(spark, base, period)
    return E.approx_distinct_stops(p.stop_times, p.names)


def approx_trip_days(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Estimated trip-days per operator (sketches, no exact distinct)."""
    p = _plan(spark, base, period)
    return E.approx_trip_days(p.stop_times, p.names)


def approx_hourly_quantiles(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Approximate median and 90th percentile of hourly arrivals per district and day type."""
    return E.approx_hourly_quantiles(_plan(spark, base, period).long())


def frequent_stops(spark: SparkSession, base: str, period=None, share: float = 0.001) -> DataFrame:
    """(operator, stop) pairs carrying at least ``share`` of all arrivals."""
    p = _plan(spark, base, period)
    return E.frequent_stops(p.stop_times, p.names, share)


def sampled_arrival_estimate(
    spark: SparkSession, base: str, period=None, fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """Weekly arrivals per operator, hour and day type estimated from a row sample."""
    p = _plan(spark, base, period)
    return E.sampled_arrival_estimate(p.stop_times, p.names, fraction, seed)

