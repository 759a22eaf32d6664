"""Jobs for the report tables and the service measures derived from the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import arrivals as A
from headway.operators import patterns as PT
from headway.operators import report as R
from headway.operators.naming import attach_names
from headway.operators.naming import district_crosswalk as crosswalk_of
from headway.operators.rollups import feed_hour_rollup, stop_time_rollup
from headway.plans.arrivals import ArrivalPlan, _plan, arrivals_per_hour
from headway.session import fresh_folder
from headway.sources.sinks import read_back
from headway.sources.tables import FULL_SPAN, TransitTables, as_period

DEFAULT_DISTRICT = "07 - Westhaven"
DEFAULT_PATTERN = "Metro"
DEFAULT_DAY_TYPE = "weekday"


def district_report(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Display-ready report rows for every district, in report order."""
    return R.district_report(_plan(spark, base, period).wide())


def export_district_reports(spark: SparkSession, base: str, period=None, out: str | None = None) -> DataFrame:
    """Write each district's report rows to a folder of its own and return what was written.

    Folders are named ``caltrans_district=<district>``; a rerun into the same ``out``
    replaces exactly the folders it writes (dynamic partition overwrite).
    """
    wide = _plan(spark, base, period).wide()
    rows = R.district_report(wide).withColumn(
        "caltrans_district", F.expr(f"substring(title, {len(R.REPORT_TITLE) + 1})")
    )
    target = out or fresh_folder(spark, "district_reports")
    (
        rows.repartition("caltrans_district")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("caltrans_district")
        .parquet(target)
    )
    cols = ["caltrans_district", "title", "position", "operator", "weekly_trips", "weekday_arrivals", "weekend_arrivals"]
    return read_back(spark, target, cols)


def district_drilldown(
    spark: SparkSession,
    base: str,
    period=None,
    district: str = DEFAULT_DISTRICT,
    pattern: str = DEFAULT_PATTERN,
    day_type: str = DEFAULT_DAY_TYPE,
    stored: str | None = None,
) -> DataFrame:
    """One district's distinct long rows for a name pattern and a day type.

    Reads the long result stored at ``stored``; without one it is stored first.
    """
    if stored is None:
        stored = fresh_folder(spark, "arrivals_per_hour")
        arrivals_per_hour(spark, base, period, stored)
    return R.district_drilldown(read_long_result(spark, stored, district), district, pattern, day_type)


def read_long_result(spark: SparkSession, path: str, district: str | None = None) -> DataFrame:
    """Read a stored long result, with the district filter pushed into the Parquet scan."""
    df = spark.read.parquet(path)
    return df.where(F.col("caltrans_district") == F.lit(district)) if district is not None else df


def operator_name_search(
    spark: SparkSession, base: str, period=None, pattern: str = DEFAULT_PATTERN, day_type: str = DEFAULT_DAY_TYPE
) -> DataFrame:
    """Long rows of operators matching a name pattern, for one day type, in all districts."""
    return R.operator_name_search(_plan(spark, base, period).long(), pattern, day_type)


def list_districts(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Districts with operator profiles, numbered in sorted order."""
    return R.list_districts(_plan(spark, base, period).wide())


def district_first_operator(spark: SparkSession, base: str, period=None) -> DataFrame:
    """The operator heading each district's table (fewest weekly trips)."""
    return R.district_first_operator(_plan(spark, base, period).wide())


def trip_volume_scale(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Weekly trips scaled within the district, with the report colour."""
    return R.trip_volume_scale(_plan(spark, base, period).wide())


def operator_share_of_district(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Each operator's share of its district's weekly arrivals and trips."""
    return R.operator_share_of_district(_plan(spark, base, period).wide())


def top_operators_per_district(spark: SparkSession, base: str, period=None, k: int = 3) -> DataFrame:
    """The k operators with the most weekly trips in each district."""
    return R.top_operators_per_district(_plan(spark, base, period).wide(), k)


def profile_points(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Plot-ready points of every profile list, scaled within the list."""
    return R.profile_points(_plan(spark, base, period).wide())


def district_hourly_totals(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Arrivals per district, day type and hour."""
    return R.district_hourly_totals(_plan(spark, base, period).long())


def district_profiles(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Each district's hour-ordered arrival lists per day type."""
    return R.district_profiles(R.district_hourly_totals(_plan(spark, base, period).long()))


def statewide_hourly_totals(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Arrivals per day type and hour over every named operator, each counted once."""
    p = _plan(spark, base, period)
    dense = A.daily_hourly_arrivals(A.daily_arrival_counts(feed_hour_rollup(p.stop_times), p.names))
    return R.statewide_hourly_totals(A.weekday_weekend_arrivals(dense))


def cleaned_name_collisions(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Raw names that clean to the same display name within a district."""
    return R.cleaned_name_collisions(_plan(spark, base, period).long())


def operators_in_several_districts(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Operator names the crosswalk places in more than one district."""
    p = as_period(period)
    return R.operators_in_several_districts(crosswalk_of(TransitTables(spark, base).organizations(p)))


def unmapped_operators(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Operators with named stop times that the results lose for want of a district."""
    p = _plan(spark, base, period)
    per_feed = stop_time_rollup(p.stop_times, ["service_date", "feed_key"])
    rows = attach_names(per_feed, p.names).groupBy("name").agg(F.sum("n_rows").cast("bigint").alias("n_rows"))
    return R.unmapped_operators(rows, p.crosswalk())


def _profiles(p: ArrivalPlan) -> DataFrame:
    return PT.hour_profiles(p.long())


def profile_summary(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Mean, minimum and maximum hourly arrivals per operator and day type."""
    return PT.profile_summary(_plan(spark, base, period).long())


def trough_to_peak_ratio(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Quietest hour as a share of the busiest, per operator and day type."""
    return PT.trough_to_peak_ratio(_profiles(_plan(spark, base, period)))


def service_span(spark: SparkSession, base: str, period=None) -> DataFrame:
    """First and last served hour and number of served hours."""
    return PT.service_span(_profiles(_plan(spark, base, period)))


def service_gaps(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Runs of consecutive hours without service."""
    return PT.service_gaps(_profiles(_plan(spark, base, period)))


def time_of_day_totals(spark: SparkSession, base: str, period=None, bands=PT.DEFAULT_BANDS) -> DataFrame:
    """Arrivals and share of the day per time band."""
    return PT.time_of_day_totals(_profiles(_plan(spark, base, period)), bands)


def service_pattern(spark: SparkSession, base: str, period=None, rules: PT.PatternRules = PT.PatternRules()) -> DataFrame:
    """A service-pattern label for every operator from its weekday profile."""
    return PT.service_pattern(_profiles(_plan(spark, base, period)), rules)


def weekday_weekend_comparison(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Arrivals per weekday and weekend day, their ratio, and the weekend start delay."""
    p = _plan(spark, base, period)
    return PT.weekday_weekend_comparison(_profiles(p), p.period)


def after_midnight_service(spark: SparkSession, base: str, period=None) -> DataFrame:
    """How much of each operator's service runs at hours 24 and above."""
    return PT.after_midnight_service(_plan(spark, base, period).long())


def week_over_week_change(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Weekly arrivals per operator across the span, week against week."""
    p = _plan(spark, base, period, default=FULL_SPAN)
    counts = A.daily_arrival_counts(feed_hour_rollup(p.stop_times), p.names)
    return PT.week_over_week_change(counts, p.period)


def pattern_label_agreement(spark: SparkSession, base: str, period=None) -> DataFrame:
    """(hand label, rule pattern) pair counts, to calibrate the rule thresholds."""
    p = _plan(spark, base, period)
    return PT.pattern_label_agreement(PT.service_pattern(_profiles(p)), p.tables.pattern_labels())


def pattern_counts_by_district(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Operators of each service pattern per district, with their names."""
    long = arrivals_per_hour(spark, base, period)  # stored, so both uses read the result
    return PT.pattern_counts_by_district(PT.service_pattern(PT.hour_profiles(long)), A.wide_result(long))
