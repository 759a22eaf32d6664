"""Jobs for service measures beyond hourly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.functions.calendar import service_calendar
from headway.operators import arrivals as A
from headway.operators import movements as M
from headway.operators import network as N
from headway.operators import service as S
from headway.operators import summary as U
from headway.operators.quality import latest_call_per_stop
from headway.operators.rollups import feed_hour_rollup, feed_stop_rollup
from headway.plans.arrivals import _plan
from headway.sources.tables import DEFAULT_WEEK, FULL_SPAN, TransitTables, as_period

WEEK_BEFORE = ("2024-04-08", "2024-04-14")


def operator_hour_trips(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Trips in service next to arrivals, per operator and hour."""
    p = _plan(spark, base, period)
    return S.operator_hour_trips(p.rollup, p.names)


def route_headways(spark: SparkSession, base: str, period=None) -> DataFrame:
    """The service frequency riders see at each stop of a route."""
    p = _plan(spark, base, period)
    return S.route_headways(p.stop_times, p.tables.trips(p.period))


def period_over_period_profiles(spark: SparkSession, base: str, before=WEEK_BEFORE, after=DEFAULT_WEEK) -> DataFrame:
    """Each operator's hour profiles of two periods side by side."""
    plans = [_plan(spark, base, period) for period in (before, after)]
    totals = [A.weekday_weekend_arrivals(p.dense()) for p in plans]
    return S.compare_periods(*totals, *(p.period for p in plans))


def holiday_aware_profiles(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Hour profiles in which a public holiday doesn't distort the weekdays."""
    p = _plan(spark, base, period)
    return S.holiday_aware_profiles(feed_hour_rollup(p.stop_times), p.names, p.tables.calendar_exceptions(p.period))


def stop_service_map(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Named and located stops with their arrivals, ready for a map."""
    p = _plan(spark, base, period)
    return S.stop_service_map(feed_stop_rollup(p.stop_times), p.names, p.tables.stops().where(p.period.contains()))


def fill_untimed_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Estimated times for the calls that hourly counts would lose."""
    return S.fill_untimed_arrivals(latest_call_per_stop(TransitTables(spark, base).stop_times()))


def vehicles_in_service(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Each operator's need of vehicles and staff per day."""
    p = _plan(spark, base, period)
    return M.vehicles_in_service(p.stop_times, p.names)


def service_breaks(spark: SparkSession, base: str, period=None, minutes: int = 60) -> DataFrame:
    """Each operator's breaks in service, nights and weekends included."""
    p = _plan(spark, base, period)
    return M.service_breaks(p.stop_times, p.names, minutes)


def trip_stop_patterns(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Each route's main stop pattern, variants and short turns."""
    p = _plan(spark, base, period)
    return M.trip_stop_patterns(p.stop_times, p.tables.trips(p.period))


def transfer_points(spark: SparkSession, base: str, period=None, metres: float = 200) -> DataFrame:
    """Where riders can change between operators on foot."""
    return M.transfer_points(stop_service_map(spark, base, period), metres)


def arrival_totals_by_level(spark: SparkSession, base: str, period=None) -> DataFrame:
    """The report's summary: totals per operator, district and state."""
    p = _plan(spark, base, period)
    return U.arrival_totals_by_level(p.rollup, p.names, p.crosswalk())


def unusual_service_days(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Days with far more or fewer arrivals than usual, such as cuts or broken snapshots."""
    p = _plan(spark, base, period, default=FULL_SPAN)
    return U.unusual_service_days(A.daily_operator_totals(p.rollup, p.names), service_calendar(spark, p.period))


def stop_history(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Renamed, moved and removed stops over the period's snapshots."""
    t, p = TransitTables(spark, base), as_period(period, FULL_SPAN)
    return N.stop_history(t.stops().where(p.contains()), t.trips(p))


def segment_speeds(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Slow corridors and timetable errors: scheduled speeds between successive stops."""
    p = _plan(spark, base, period)
    calls = S.fill_untimed_arrivals(latest_call_per_stop(p.stop_times))
    return N.segment_speeds(calls, p.names, p.tables.stops().where(p.period.contains()))
