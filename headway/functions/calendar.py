"""Service calendar: date ranges, day names and day types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.sources.tables import Period

WEEKDAY = "weekday"
WEEKEND = "weekend"


def service_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """One row per date of the period (inclusive), with its ISO text.

    ``Period`` rejects a backwards range, since Spark's ``sequence`` would count down.
    """
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(period.start), F.lit(period.end))).alias("service_date")
    ).withColumn("service_day", F.date_format("service_date", "yyyy-MM-dd"))


def day_name(col: str | Column) -> Column:
    """Full English day name ('Monday'); Spark's ``dayname`` gives only 'Mon'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(F.to_date(c), "EEEE")


def day_type(col: str | Column = "service_date") -> Column:
    """'weekday' for Monday to Friday, 'weekend' for Saturday and Sunday, NULL for NULL."""
    c = F.col(col) if isinstance(col, str) else col
    wd = F.weekday(c)  # Monday is 0
    return F.when(wd < 5, F.lit(WEEKDAY)).when(wd >= 5, F.lit(WEEKEND))


def week_number(col: str | Column, first: Column) -> Column:
    """Monday-to-Sunday week of ``col``, numbered 1 from the week holding ``first``."""
    c = F.col(col) if isinstance(col, str) else col
    monday = F.date_trunc("week", c).cast("date")
    first_monday = F.date_trunc("week", first).cast("date")
    return (F.datediff(monday, first_monday) / 7).cast("int") + 1
