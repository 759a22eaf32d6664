"""Service measures over hour profiles: spans, gaps, bands, ratios and pattern labels.

An hour profile is one operator's day type as a 24-entry list (index = hour 0-23):
the long result reduced to one row per (source_name, day_type, arrival_hour), so an
operator in two districts counts once, with hours folded modulo 24 and unserved hours
filled with 0. Every measure is then an array expression on that one row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions import profile as P
from headway.functions.calendar import WEEKDAY, WEEKEND, week_number
from headway.sources.tables import Period

# Default time bands of the day, inclusive hours.
DEFAULT_BANDS = [
    ("owl", 0, 3),
    ("early", 4, 5),
    ("am_peak", 6, 9),
    ("midday", 10, 14),
    ("pm_peak", 15, 18),
    ("evening", 19, 23),
]

PATTERNS = ["traveler", "steady_24h", "commuter", "midday", "peak_with_midday", "other"]


@dataclass(frozen=True)
class PatternRules:
    """Thresholds of the service-pattern rules."""

    am_peak: tuple[int, int] = (6, 9)
    midday: tuple[int, int] = (10, 14)
    pm_peak: tuple[int, int] = (15, 18)
    midday_window: tuple[int, int] = (9, 16)
    min_served_hours: int = 22
    mean_to_peak: float = 0.6


def _served(x: Column) -> Column:
    return x > 0


def reduce_to_operator_hours(long: DataFrame) -> DataFrame:
    """One row per (source_name, name, day_type, arrival_hour), whatever the districts.

    The hourly counts of an operator are the same in each of its districts, so one
    copy is kept.
    """
    return long.groupBy("source_name", "name", "day_type", "arrival_hour").agg(
        F.max("n_arrivals").alias("n_arrivals")
    )


def hour_profiles(long: DataFrame) -> DataFrame:
    """(source_name, name, day_type, profile): folded, zero-filled 24-hour profiles."""
    per_hour = reduce_to_operator_hours(long)
    folded = per_hour.groupBy(
        "source_name", "name", "day_type", F.pmod(F.col("arrival_hour").cast("int"), F.lit(24)).alias("h")
    ).agg(F.sum("n_arrivals").cast("bigint").alias("n"))
    by_hour = folded.groupBy("source_name", "name", "day_type").agg(
        F.map_from_entries(F.collect_list(F.struct("h", "n"))).alias("m")
    )
    return by_hour.select(
        "source_name",
        "name",
        "day_type",
        F.transform(P.hours_range(), lambda h: F.coalesce(F.col("m")[h], F.lit(0).cast("bigint"))).alias("profile"),
    )


def profile_summary(long: DataFrame) -> DataFrame:
    """Mean, minimum and maximum hourly arrivals per operator and day type (hours as given)."""
    per_hour = reduce_to_operator_hours(long)
    return per_hour.groupBy("source_name", "name", "day_type").agg(
        F.avg("n_arrivals").alias("mean_n"),
        F.min("n_arrivals").cast("bigint").alias("min_n"),
        F.max("n_arrivals").cast("bigint").alias("max_n"),
    )


def trough_to_peak_ratio(profiles: DataFrame) -> DataFrame:
    """Quietest hour as a share of the busiest; earliest hour wins ties."""
    p = F.col("profile")
    return profiles.select(
        "source_name",
        "day_type",
        P.peak_hour(p).alias("peak_hour"),
        F.array_max(p).alias("peak_n"),
        P.trough_hour(p).alias("trough_hour"),
        F.array_min(p).alias("trough_n"),
    ).withColumn("ratio", F.try_divide(F.col("trough_n").cast("double"), F.col("peak_n").cast("double")))


def service_span(profiles: DataFrame) -> DataFrame:
    """First and last served hour and the number of served hours."""
    p = F.col("profile")
    return profiles.select(
        "source_name",
        "day_type",
        P.first_hour_where(p, _served).alias("first_hour"),
        P.last_hour_where(p, _served).alias("last_hour"),
        P.count_where(p, _served).alias("active_hours"),
    )


def service_gaps(profiles: DataFrame) -> DataFrame:
    """Maximal runs of consecutive unserved hours, half-open, not wrapping past midnight."""
    runs = profiles.select("source_name", "day_type", F.explode(P.zero_runs(F.col("profile"))).alias("g"))
    return runs.select(
        "source_name",
        "day_type",
        F.col("g.gap_start").cast("int").alias("gap_start"),
        F.col("g.gap_end").cast("int").alias("gap_end"),
        (F.col("g.gap_end") - F.col("g.gap_start")).cast("int").alias("n_hours"),
    )


def time_of_day_totals(profiles: DataFrame, bands: list[tuple[str, int, int]] = DEFAULT_BANDS) -> DataFrame:
    """Arrivals per time band and the band's share of the day type's total."""
    p = F.col("profile")
    per_band = F.array(
        *[F.struct(F.lit(b).alias("band"), P.band_sum(p, lo, hi).alias("n")) for b, lo, hi in bands]
    )
    return profiles.select("source_name", "day_type", P.total(p).alias("t"), F.inline(per_band)).select(
        "source_name",
        "day_type",
        "band",
        "n",
        F.try_divide(F.col("n").cast("double"), F.col("t").cast("double")).alias("share"),
    )


def operator_day_types(profiles: DataFrame) -> DataFrame:
    """One row per source_name with its weekday and weekend profiles (NULL when absent)."""
    return profiles.groupBy("source_name", "name").agg(
        F.max(F.when(F.col("day_type") == WEEKDAY, F.col("profile"))).alias("weekday"),
        F.max(F.when(F.col("day_type") == WEEKEND, F.col("profile"))).alias("weekend"),
    )


def _zeros() -> Column:
    return F.array_repeat(F.lit(0).cast("bigint"), P.HOURS)


def pattern_label(w: Column, weekend_total: Column, rules: PatternRules = PatternRules()) -> Column:
    """The first matching service-pattern rule for weekday profile ``w``."""
    total = P.total(w)
    am = P.band_sum(w, *rules.am_peak)
    mid = P.band_sum(w, *rules.midday)
    pm = P.band_sum(w, *rules.pm_peak)
    window = P.band_sum(w, *rules.midday_window)
    served = P.count_where(w, lambda x: x > 0)
    busiest = F.array_max(w)
    mid_hours = rules.midday[1] - rules.midday[0] + 1
    mid_mean = mid.cast("double") / F.lit(float(mid_hours))
    return (
        F.when(total == 0, F.lit("other"))
        .when((am > 0) & (pm > 0) & (mid == 0) & (weekend_total == 0), F.lit("commuter"))
        .when(window == total, F.lit("midday"))
        .when(
            (served >= rules.min_served_hours)
            & (total.cast("double") / F.lit(24.0) >= F.lit(rules.mean_to_peak) * busiest.cast("double")),
            F.lit("traveler"),
        )
        .when(served >= rules.min_served_hours, F.lit("steady_24h"))
        .when(
            (mid > 0)
            & (P.band_max(w, *rules.am_peak).cast("double") > mid_mean)
            & (P.band_max(w, *rules.pm_peak).cast("double") > mid_mean),
            F.lit("peak_with_midday"),
        )
        .otherwise(F.lit("other"))
    )


def service_pattern(profiles: DataFrame, rules: PatternRules = PatternRules()) -> DataFrame:
    """Label every operator with a pattern from its weekday profile (zeros if absent)."""
    both = operator_day_types(profiles)
    w = F.coalesce(F.col("weekday"), _zeros())
    weekend_total = F.coalesce(P.total(F.col("weekend")), F.lit(0).cast("bigint"))
    return both.select("source_name", "name", pattern_label(w, weekend_total, rules).alias("pattern"))


def weekday_weekend_comparison(profiles: DataFrame, period: Period) -> DataFrame:
    """Arrivals per weekday and per weekend day, their ratio, and the weekend start delay."""
    both = operator_day_types(profiles)
    n_wd, n_we = period.n_weekdays(), period.n_weekend_days()

    def avg(col: str, n: int) -> Column:
        t = F.coalesce(P.total(F.col(col)), F.lit(0).cast("bigint")).cast("double")
        return t / F.lit(float(n)) if n else F.lit(None).cast("double")

    first_wd = P.first_hour_where(F.col("weekday"), _served)
    first_we = P.first_hour_where(F.col("weekend"), _served)
    out = both.select(
        "source_name",
        avg("weekday", n_wd).alias("weekday_avg"),
        avg("weekend", n_we).alias("weekend_avg"),
        (first_we - first_wd).cast("int").alias("start_shift"),
    )
    ratio = F.when(F.col("weekday_avg") != 0, F.try_divide(F.col("weekend_avg"), F.col("weekday_avg")))
    return out.select("source_name", "weekday_avg", "weekend_avg", ratio.alias("ratio"), "start_shift")


def after_midnight_service(long: DataFrame) -> DataFrame:
    """Arrivals scheduled at hours 24 and above, per operator and day type."""
    per_hour = reduce_to_operator_hours(long)
    late = F.col("arrival_hour") >= 24
    agg = per_hour.groupBy("source_name", "day_type").agg(
        F.sum(F.when(late, F.col("n_arrivals")).otherwise(F.lit(0))).cast("bigint").alias("n_after_midnight"),
        F.max(F.when(late & (F.col("n_arrivals") > 0), F.col("arrival_hour").cast("int"))).alias("max_hour"),
        F.sum("n_arrivals").alias("t"),
    )
    return agg.where(F.col("n_after_midnight") > 0).select(
        "source_name",
        "day_type",
        "n_after_midnight",
        "max_hour",
        F.try_divide(F.col("n_after_midnight").cast("double"), F.col("t").cast("double")).alias("share"),
    )


def latest_labels(labels: DataFrame) -> DataFrame:
    """Each name's label from its latest ``labelled_on``; smallest pattern text on ties."""
    best = labels.groupBy("name").agg(
        F.min(F.struct(F.negative(F.unix_date("labelled_on")).alias("d"), F.col("pattern").alias("p"))).alias("b")
    )
    return best.select("name", F.col("b.p").alias("label"))


def pattern_label_agreement(patterns: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of (hand label, rule pattern) pairs, matching cleaned names exactly."""
    lab = latest_labels(labels)
    pairs = lab.join(
        patterns.select(F.col("name").alias("name"), F.col("pattern").alias("rule_pattern")), "name", "left"
    )
    return pairs.groupBy("label", "rule_pattern").agg(F.count(F.lit(1)).alias("n_operators"))


def pattern_counts_by_district(patterns: DataFrame, profiles: DataFrame) -> DataFrame:
    """Operators per (district, pattern) and their cleaned names, sorted, duplicates kept."""
    districts = profiles.where(F.col("caltrans_district").isNotNull()).select("source_name", "caltrans_district")
    paired = patterns.join(districts, "source_name", "inner")
    return paired.groupBy("caltrans_district", "pattern").agg(
        F.count(F.lit(1)).alias("n_operators"), F.array_sort(F.collect_list("name")).alias("names")
    )


def week_over_week_change(counts: DataFrame, period: Period) -> DataFrame:
    """Weekly arrivals per name for every week of the period, against the week before."""
    first = F.lit(period.start)
    n_weeks = ((period.end - period.start).days + period.start.weekday()) // 7 + 1
    weekly = counts.groupBy("name", week_number("service_date", first).alias("week")).agg(
        F.sum("n_arrivals").cast("bigint").alias("n")
    )
    names = counts.select("name").distinct()
    grid = names.select("name", F.explode(F.sequence(F.lit(1), F.lit(n_weeks))).alias("week"))
    full = grid.join(weekly, ["name", "week"], "left").select(
        "name", "week", F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("n_arrivals")
    )
    w = Window.partitionBy("name").orderBy("week")
    prev = F.lag("n_arrivals").over(w)
    return full.select(
        "name",
        F.col("week").cast("int").alias("week"),
        "n_arrivals",
        (F.col("n_arrivals") - prev).alias("change"),
        F.when(prev != 0, (F.col("n_arrivals") - prev).cast("double") / prev.cast("double")).alias("pct_change"),
    )
