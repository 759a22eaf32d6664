"""Streaming ingest of stop-time snapshots and a live long result.

Snapshots arrive as Parquet files in a landing folder. Spark's file source tracks
which files it has read in the checkpoint, and:

* ``start_snapshot_ingest`` names each micro-batch's rows and stores them by
  service_date under the batch's id. Rows whose feed has no name yet are set aside and
  tried again with every later batch. A batch replayed after a failure overwrites its own
  folders, so a job that stops and restarts neither loses nor doubles rows.
* ``start_live_arrivals`` keeps the long result current with ``foreachBatch``: each
  batch's compact trip-hour rollup is stored under its batch id (a replayed batch
  overwrites its own folder, so it cannot count twice), the service days it touches
  are recomputed from all stored rollups of those days, and the long result is
  rebuilt from the stored daily tables. A late snapshot thus corrects its own day, and so
  do names that arrive after the day's stop times.

Trips and organizations are given as functions that read them, called for every batch, so a
long-running job sees the tables as they are then.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headway.operators import arrivals as A
from headway.operators.joins import join_null_safe
from headway.operators.naming import FEED_DAY, attach_names, district_crosswalk, feed_name_dimension
from headway.operators.rollups import TRIP_HOUR_KEYS, trip_hour_rollup
from headway.schemas import STOP_TIME_COLUMNS, STOP_TIMES
from headway.sources.sinks import sink_daily_partitions, sink_days, sink_table
from headway.sources.tables import Period

NAMED_COLUMNS = [*STOP_TIME_COLUMNS, "name"]


# Files taken into one micro-batch. Large enough that a day's snapshot (many part
# files at full scale) lands in a few batches rather than hundreds, small enough that
# a backlog after a long stop is worked off in bounded batches.
MAX_FILES_PER_TRIGGER = 1000


def read_snapshot_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Stop-time snapshot files of ``landing`` as a stream, oldest files first."""
    return (
        spark.readStream.schema(STOP_TIMES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .parquet(landing)
        .select(*STOP_TIME_COLUMNS)
    )


class SnapshotIngest:
    """The ``foreachBatch`` handler that names and stores stop times."""

    def __init__(self, trips: Callable[[], DataFrame], out: str, unnamed: str):
        self.trips = trips
        self.out = out
        self.unnamed = unnamed

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*STOP_TIME_COLUMNS)
        if batch_id:
            rows = rows.unionByName(batch.sparkSession.read.schema(STOP_TIMES).parquet(f"{self.unnamed}/{batch_id - 1}"))
        rows = rows.persist()
        try:
            names = feed_name_dimension(self.trips())
            named = attach_names(rows, names).select(*NAMED_COLUMNS, F.lit(batch_id).alias("batch_id"))
            sink_daily_partitions(named, self.out, by=("service_date", "batch_id"))
            sink_table(join_null_safe(rows, names, FEED_DAY, "left_anti", null_safe=("feed_key",)), f"{self.unnamed}/{batch_id}")
        finally:
            rows.unpersist()


def start_snapshot_ingest(
    spark: SparkSession,
    landing: str,
    trips: Callable[[], DataFrame],
    out: str,
    checkpoint: str,
    available_now: bool = True,
    unnamed: str | None = None,
) -> StreamingQuery:
    """Name streamed stop times and store them by service_date, exactly once.

    Rows still without a name are in ``<unnamed>/<last batch>``, by default beside ``out``.
    """
    handler = SnapshotIngest(trips, out, unnamed or f"{out.rstrip('/')}_unnamed")
    writer = read_snapshot_stream(spark, landing).writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


class LiveArrivals:
    """The ``foreachBatch`` handler that keeps a stored long result current."""

    def __init__(
        self,
        spark: SparkSession,
        trips: Callable[[], DataFrame],
        organizations: Callable[[], DataFrame],
        period: Period,
        store: str,
    ):
        self.spark = spark
        self.period = period
        self.store = store
        self.trips = trips
        self.organizations = organizations

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self.update(batch, batch_id)
        finally:
            batch.unpersist()

    def update(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(self.period.contains())
        rollup = trip_hour_rollup(rows).withColumn("batch_id", F.lit(batch_id))
        sink_daily_partitions(rollup, f"{self.store}/rollups", by=("service_date", "batch_id"))
        stored = self.spark.read.schema(rollup.schema).parquet(f"{self.store}/rollups")
        names = feed_name_dimension(self.trips().where(self.period.contains()))
        changed = rows.select("service_date")
        if batch_id:  # feed-days that had no name until now
            unnamed = self.spark.read.parquet(f"{self.store}/unnamed/{batch_id - 1}")
            changed = changed.union(attach_names(unnamed, names).select("service_date"))
        days = sorted(r[0] for r in changed.distinct().collect())
        if days:
            self.refresh_days(stored.where(F.col("service_date").isin(days)), names, days)
            self.rebuild_long()
        feed_days = stored.select(*FEED_DAY).distinct()
        sink_table(join_null_safe(feed_days, names, FEED_DAY, "left_anti", null_safe=("feed_key",)), f"{self.store}/unnamed/{batch_id}")

    def refresh_days(self, stored: DataFrame, names: DataFrame, days: list[dt.date]) -> None:
        """Recompute the daily tables of ``days`` from their stored rollups."""
        merged = stored.groupBy(*TRIP_HOUR_KEYS).agg(
            F.sum("n_arrivals").alias("n_arrivals"), F.sum("n_rows").alias("n_rows")
        )
        dense = A.daily_hourly_arrivals(A.daily_arrival_counts(merged, names))
        sink_days(dense, f"{self.store}/daily_counts", days)
        sink_days(A.distinct_daily_trips(merged, names), f"{self.store}/daily_trips", days)

    def rebuild_long(self) -> None:
        dense = self.spark.read.parquet(f"{self.store}/daily_counts").where(self.period.contains())
        trips = self.spark.read.parquet(f"{self.store}/daily_trips").where(self.period.contains())
        totals = A.weekday_weekend_arrivals(
            dense.select("service_date", "name", F.col("arrival_hour").cast("tinyint").alias("arrival_hour"), "n_arrivals")
        )
        crosswalk = district_crosswalk(self.organizations().where(self.period.contains()))
        long = A.long_result(totals, A.operator_trip_totals(trips), crosswalk)
        sink_table(long, f"{self.store}/arrivals_per_hour")


def start_live_arrivals(
    spark: SparkSession,
    landing: str,
    trips: Callable[[], DataFrame],
    organizations: Callable[[], DataFrame],
    period: Period,
    store: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream snapshots into the stored long result (``<store>/arrivals_per_hour``)."""
    handler = LiveArrivals(spark, trips, organizations, period, store)
    writer = read_snapshot_stream(spark, landing).writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
