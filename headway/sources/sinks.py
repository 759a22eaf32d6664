"""Writers: daily partitions, flat tables and tables with list columns.

All writers are idempotent: rerunning one with the same input leaves the same files.
Partitioned writes use dynamic partition overwrite, so only the partitions present in
the written DataFrame are replaced and every other partition is left intact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from headway.sources.tables import Period


def sink_days(df: DataFrame, path: str, days: Period | Iterable[dt.date]) -> None:
    """Write ``df`` by service day, replacing every one of ``days``.

    A day that has no rows any more is replaced by an empty one. Which days those are
    comes from counts taken while the rows are written, so nothing is read twice.
    """
    seen = Observation()
    dates = {d.isoformat(): d for d in (days.dates() if isinstance(days, Period) else days)}
    counts = [F.count_if(F.col("service_date") == F.lit(d)).alias(iso) for iso, d in dates.items()]
    sink_daily_partitions(df.observe(seen, *counts), path)
    empty = df.drop("service_date").limit(0)
    for iso in (iso for iso in dates if not seen.get[iso]):
        empty.write.mode("overwrite").parquet(f"{path}/service_date={iso}")


def sink_daily_partitions(df: DataFrame, path: str, by: tuple[str, ...] = ("service_date",)) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions it contains.

    Rows are rebalanced on the partition columns first (Spark's ``rebalance`` hint):
    adaptive execution then merges small write partitions, so each folder gets few
    files, and splits an oversized one (a hot feed-day) over several tasks, so no
    single task writes it alone.
    """
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def sink_table(df: DataFrame, path: str) -> None:
    """Save a flat table, replacing what was at ``path``."""
    df.write.mode("overwrite").parquet(path)


def sink_nested(df: DataFrame, path: str) -> None:
    """Save a table with (nullable) list columns; Parquet keeps NULL lists apart from empty ones."""
    df.write.mode("overwrite").parquet(path)


def read_back(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a written table and return its columns in the given order."""
    return spark.read.parquet(path).select(*columns)
