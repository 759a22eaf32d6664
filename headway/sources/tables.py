"""Readers for the transit tables.

A data set is a folder holding one Parquet table per name (``<base>/<name>.parquet``,
a file or a folder of part files, local or on any store Spark can open). Reads are
lazy: selecting columns and filtering on ``service_date`` or ``caltrans_district``
later in the plan reaches the Parquet scan as ``ReadSchema`` and ``PushedFilters``.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.schemas import check_columns

DEFAULT_WEEK = ("2024-04-15", "2024-04-21")
FULL_SPAN = ("2024-04-01", "2024-04-28")


@dataclass(frozen=True)
class Period:
    """An inclusive range of service dates."""

    start: dt.date
    end: dt.date

    @classmethod
    def of(cls, start: str | dt.date, end: str | dt.date) -> "Period":
        s = dt.date.fromisoformat(start) if isinstance(start, str) else start
        e = dt.date.fromisoformat(end) if isinstance(end, str) else end
        if s > e:
            raise ValueError(f"period runs backwards: {s} is after {e}")
        return cls(s, e)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def dates(self) -> list[dt.date]:
        return [self.start + dt.timedelta(days=i) for i in range(self.days)]

    def n_weekdays(self) -> int:
        return sum(1 for d in self.dates() if d.weekday() < 5)

    def n_weekend_days(self) -> int:
        return self.days - self.n_weekdays()

    def contains(self, col: str | Column = "service_date") -> Column:
        c = F.col(col) if isinstance(col, str) else col
        return c.between(F.lit(self.start), F.lit(self.end))


def as_period(period: Period | tuple[str, str] | None, default: tuple[str, str] = DEFAULT_WEEK) -> Period:
    if period is None:
        return Period.of(*default)
    if isinstance(period, Period):
        return period
    return Period.of(*period)


class MissingServiceDay(ValueError):
    """A date of the period has no stop-time rows."""


def require_service_days(stop_times: DataFrame, period: Period) -> None:
    """Fail when a date of the period has no stop-time rows.

    Reads one column; only the distinct dates (at most the period's length) reach the driver.
    """
    present = {r[0] for r in stop_times.where(period.contains()).select("service_date").distinct().collect()}
    missing = [d for d in period.dates() if d not in present]
    if missing:
        raise MissingServiceDay(f"no stop times for {', '.join(d.isoformat() for d in missing)}")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole Parquet table from a local path or object-store URI."""
    return spark.read.parquet(path)


def scan_projected(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read only ``columns``; Spark prunes the rest at the scan."""
    return spark.read.parquet(path).select(*columns)


def scan_filtered(spark: SparkSession, path: str, condition: Column) -> DataFrame:
    """Read only rows matching ``condition``; the predicate is pushed to Parquet."""
    return spark.read.parquet(path).where(condition)


def scan_daily_files(spark: SparkSession, template: str, period: Period) -> DataFrame:
    """Read one date-stamped file (or folder) per date of ``period`` in a single scan.

    ``template`` holds ``{date}`` where the ISO date stands, for example
    ``s3://bucket/stop_times_{date}.parquet``. All paths go to one reader, so Spark
    plans one scan over every day; a missing day's path is an error, as every day of
    the period must be present. ``service_date`` is taken from each row's file path
    (the part ``{date}`` matched), replacing any stored column of that name.
    """
    if "{date}" not in template:
        raise ValueError("template must contain {date}")
    paths = [template.format(date=d.isoformat()) for d in period.dates()]
    before, after = template.split("{date}", 1)
    stem = before.rsplit("/", 1)[-1]
    tail = after.split("/", 1)[0]
    pattern = re.escape(stem) + r"([0-9]{4}-[0-9]{2}-[0-9]{2})" + re.escape(tail)
    df = spark.read.parquet(*paths)
    day = F.to_date(F.regexp_extract(F.col("_metadata.file_path"), pattern, 1))
    return df.withColumn("service_date", day)


def with_plain_timestamps(df: DataFrame) -> DataFrame:
    """Timestamps stored without a time zone hold UTC; jobs return plain timestamps."""
    local = {c: F.col(c).cast("timestamp") for c, kind in df.dtypes if kind == "timestamp_ntz"}
    return df.withColumns(local) if local else df


class TransitTables:
    """The transit tables of one data set, read lazily and schema-checked."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def read(self, name: str) -> DataFrame:
        return with_plain_timestamps(check_columns(scan_parquet(self.spark, table_path(self.base, name)), name))

    def stop_times(self, period: Period | None = None) -> DataFrame:
        df = self.read("stop_times")
        return df.where(period.contains()) if period else df

    def stop_time_revisions(self, period: Period | None = None) -> DataFrame:
        df = self.read("stop_time_revisions")
        return df.where(period.contains()) if period else df

    def trips(self, period: Period | None = None) -> DataFrame:
        df = self.read("trips")
        return df.where(period.contains()) if period else df

    def organizations(self, period: Period | None = None) -> DataFrame:
        df = self.read("organizations")
        return df.where(period.contains()) if period else df

    def districts(self) -> DataFrame:
        return self.read("districts")

    def pattern_labels(self) -> DataFrame:
        return self.read("pattern_labels")

    def stops(self) -> DataFrame:
        return self.read("stops")

    def calendar_exceptions(self, period: Period | None = None) -> DataFrame:
        df = self.read("calendar_exceptions")
        return df.where(period.contains()) if period else df
