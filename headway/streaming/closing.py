"""Hourly arrivals that are published once per feed-day, at a deadline.

Snapshots arrive in the order of their extraction. A feed-day takes rows extracted before its
deadline, a number of days after the service day began. Once a row of any feed-day reaches
the deadline, its counts are published and never change. Later rows are set aside.

Each micro-batch is reduced to counts before it meets those of the open feed-days, so what
is carried along is small and no feed-day's rows gather in one task. A batch reads what the
one before it left and writes folders of its own; replayed after a failure, it leaves the
same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headway.schemas import STOP_TIME_COLUMNS
from headway.sources.sinks import read_back, sink_table
from headway.streaming.snapshots import read_snapshot_stream

FEED_HOUR = ["service_date", "feed_key", "arrival_hour"]


class FeedDayClosing:
    """The ``foreachBatch`` handler that counts, publishes and sets aside.

    Below ``store``: ``published`` and ``late`` (a folder per batch), ``open`` (counts of the
    feed-days still open after each batch) and ``clock`` (the latest extraction until then).
    """

    def __init__(self, store: str, days: int):
        self.store = store
        self.days = days

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self.update(batch, batch_id)
        finally:
            batch.unpersist()

    def update(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        deadline = F.date_add("service_date", self.days).cast("timestamp")
        late = F.col("extracted_at") >= deadline
        clock = batch.agg(F.unix_micros(F.max("extracted_at"))).first()[0]
        if batch_id:
            before = spark.read.parquet(f"{self.store}/clock/{batch_id - 1}").first()[0]
            if before is not None:  # rows out of order don't reopen a feed-day
                late |= deadline <= F.timestamp_micros(F.lit(before))
                clock = max(before, clock or before)
        late = F.coalesce(late, F.lit(True))

        counts = batch.where(~late & F.col("arrival_hour").isNotNull()).groupBy(*FEED_HOUR)
        counts = counts.agg(F.count("stop_sequence").alias("n_arrivals"))
        if batch_id:
            still_open = spark.read.parquet(f"{self.store}/open/{batch_id - 1}")
            counts = counts.unionByName(still_open).groupBy(*FEED_HOUR).agg(F.sum("n_arrivals").alias("n_arrivals"))
        closed = F.lit(False) if clock is None else deadline <= F.timestamp_micros(F.lit(clock))
        sink_table(counts.where(closed), f"{self.store}/published/batch_id={batch_id}")
        sink_table(counts.where(~closed), f"{self.store}/open/{batch_id}")
        sink_table(batch.where(late), f"{self.store}/late/batch_id={batch_id}")
        sink_table(spark.range(1).select(F.lit(clock).cast("bigint").alias("latest")), f"{self.store}/clock/{batch_id}")


def published_arrivals(spark: SparkSession, store: str) -> DataFrame:
    """Arrivals per hour of all closed feed-days."""
    return read_back(spark, f"{store}/published", [*FEED_HOUR, "n_arrivals"])


def late_stop_times(spark: SparkSession, store: str) -> DataFrame:
    """Stop times that came too late to count, unchanged."""
    return read_back(spark, f"{store}/late", STOP_TIME_COLUMNS)


def start_feed_day_closing(
    spark: SparkSession, landing: str, store: str, checkpoint: str, days: int = 3, available_now: bool = True
) -> StreamingQuery:
    """Stream snapshots from ``landing``; publish each feed-day ``days`` days after it began."""
    writer = read_snapshot_stream(spark, landing).writeStream.foreachBatch(FeedDayClosing(store, days))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
