"""Streaming merge of republished feed-days into the stored stop times.

The store is partitioned by (service_date, feed_key), the unit a revision replaces.
Each micro-batch (``foreachBatch``):

1. appends its revision rows to a revision log under its own batch id, partitioned
   by feed-day (a replayed batch overwrites its own folders, so nothing doubles);
2. for every feed-day it touches, finds the latest ``extracted_at`` over the whole
   log (partition-pruned to those feed-days) and keeps the feed-days whose newest
   revision came in this batch; an older revision arriving late is ignored;
3. overwrites exactly those feed-day folders of the store with every logged row of
   that newest revision (rows of one revision split over batches stay together).

Every step is idempotent, so a batch replayed after a failure leaves the same store,
and the final store equals the batch merge whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from headway.operators.joins import broadcast_if_small, join_null_safe
from headway.operators.revisions import FEED_DAY
from headway.schemas import STOP_TIME_COLUMNS, STOP_TIMES
from headway.sources.sinks import sink_daily_partitions
from headway.streaming.snapshots import MAX_FILES_PER_TRIGGER

# The revision log: revision rows with the micro-batch that brought them.
LOG_SCHEMA = T.StructType([*STOP_TIMES.fields, T.StructField("batch_id", T.LongType())])


def read_revision_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    return (
        spark.readStream.schema(STOP_TIMES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
        .select(*STOP_TIME_COLUMNS)
    )


class RevisionMerge:
    """The ``foreachBatch`` handler applying streamed revisions to the store."""

    def __init__(self, spark: SparkSession, store: str, log: str):
        self.spark = spark
        self.store = store
        self.log = log

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self.merge(batch, batch_id)
        finally:
            batch.unpersist()

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        dates = [r[0] for r in batch.select("service_date").distinct().collect()]
        if not dates:
            return
        newest_in_batch = broadcast_if_small(batch.groupBy(*FEED_DAY).agg(F.max("extracted_at").alias("batch_latest")))
        sink_daily_partitions(
            batch.withColumn("batch_id", F.lit(batch_id)), self.log, by=("service_date", "feed_key", "batch_id")
        )
        # The days prune the log's folders; the join leaves the feed-days that the batch touches.
        logged = self.spark.read.schema(LOG_SCHEMA).parquet(self.log).where(F.col("service_date").isin(dates))
        logged = join_null_safe(logged, newest_in_batch, FEED_DAY, "left_semi", null_safe=("feed_key",))
        latest = logged.groupBy(*FEED_DAY).agg(F.max("extracted_at").alias("latest"))
        newer = join_null_safe(latest, newest_in_batch, FEED_DAY, null_safe=("feed_key",))
        apply = broadcast_if_small(newer.where(F.col("batch_latest") >= F.col("latest")).select(*FEED_DAY, "latest"))
        rows = join_null_safe(logged, apply, FEED_DAY, null_safe=("feed_key",)).where(
            F.col("extracted_at") == F.col("latest")
        )
        sink_daily_partitions(rows.select(*STOP_TIME_COLUMNS), self.store, by=("service_date", "feed_key"))


def start_revision_merge(
    spark: SparkSession, landing: str, store: str, log: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Stream revision files from ``landing`` into the feed-day partitioned ``store``."""
    writer = (
        read_revision_stream(spark, landing)
        .writeStream.foreachBatch(RevisionMerge(spark, store, log))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
