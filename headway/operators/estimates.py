"""Cheap estimates for full-scale data: sketches, approximate quantiles and sampling.

* Distinct counts use HyperLogLog sketches: each task builds a sketch of fixed size per
  feed-day, names are joined to the sketches, and those of a name are merged. No task
  ever holds a group's distinct values.
* Quantiles use Spark's Greenwald-Khanna based ``percentile_approx``.
* Frequent (operator, stop) pairs come from mergeable sketches of bounded size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from headway.functions.calendar import day_type
from headway.operators.naming import FEED_DAY, attach_names

# Sketches of 2**14 registers: a relative standard deviation of 0.8 %.
SKETCH_SIZE = 14
# Tasks that merge the sketches of all others before the last merge.
FIRST_MERGES = 128


def _distinct_per_name(stop_times: DataFrame, names: DataFrame, value: Column) -> DataFrame:
    """Per name: the estimated number of distinct ``value``s among its stop times."""
    per_feed = stop_times.groupBy("service_date", "feed_key").agg(F.hll_sketch_agg(value, SKETCH_SIZE).alias("sketch"))
    merged = attach_names(per_feed, names).groupBy("name").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("name", F.hll_sketch_estimate("sketch").cast("double").alias("estimate"))


def approx_distinct_stops(stop_times: DataFrame, names: DataFrame) -> DataFrame:
    """Estimated distinct stop_id values per operator."""
    return _distinct_per_name(stop_times, names, F.col("stop_id")).withColumnRenamed("estimate", "est_stops")


def approx_trip_days(stop_times: DataFrame, names: DataFrame) -> DataFrame:
    """Estimated distinct (service_date, trip_id) pairs per operator."""
    trip_day = F.concat_ws(" ", F.col("service_date").cast("string"), "trip_id")
    return _distinct_per_name(stop_times, names, trip_day).withColumnRenamed("estimate", "est_trips")


def approx_hourly_quantiles(long: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of n_arrivals per (district, day type).

    ``accuracy`` bounds the rank error to 1/accuracy of the group size.
    """
    q = F.percentile_approx("n_arrivals", [0.5, 0.9], accuracy)
    agg = long.groupBy("caltrans_district", "day_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "caltrans_district",
        "day_type",
        "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
    )


def frequent_items(rows: DataFrame, item: str, most: int, counters: int, *totals: Column) -> Row | None:
    """The most frequent values of a string column with their estimated counts, in one pass.

    Returns a row with ``top`` (item and count) and the given aggregates ``totals``, or None
    without rows. Each task fills a sketch of at most ``counters`` counters. Sketches are
    merged in two steps, so that no task reads those of all others. Counts are at most about
    ``4 / counters`` of all rows too high, and never too low.
    """
    names = [f"t{k}" for k in range(len(totals))]
    marked = rows.withColumn("_merge", F.spark_partition_id() % FIRST_MERGES)
    sketch = F.expr(f"approx_top_k_accumulate(`{item}`, {counters})").alias("_s")
    first = marked.groupBy("_merge").agg(sketch, *(t.alias(n) for t, n in zip(totals, names)))
    merged = first.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(_s, {counters})").alias("_s"), *(F.sum(n).alias(n) for n in names))
    return merged.select(F.expr(f"approx_top_k_estimate(_s, {most})").alias("top"), *names).first()


def frequent_stops(stop_times: DataFrame, names: DataFrame, share: float = 0.001) -> DataFrame:
    """(operator, stop) pairs with at least ``share`` of all arrivals, in one pass of bounded memory.

    Every such pair is returned, and none with less than nine tenths of that share. ``est_n``
    is at most a tenth of it off.
    """
    spark = stop_times.sparkSession
    arrivals = attach_names(stop_times.where("stop_sequence is not null").select(*FEED_DAY, "stop_id"), names)
    # Operator and stop in one string; the length of the name tells where it ends.
    pair = F.concat(F.length("name").cast("string"), F.lit(":"), "name", "stop_id").alias("pair")
    counters = min(1_000_000, max(1024, math.ceil(100 / share)))
    found = frequent_items(arrivals.select(pair), "pair", math.ceil(1.2 / share), counters, F.count("*"))
    top = [(r["item"], float(r["count"])) for r in found["top"] if r["count"] >= 0.95 * share * found["t0"]] if found else []
    at, size = F.instr("pair", ":"), F.split_part("pair", F.lit(":"), F.lit(1)).cast("int")
    name, stop = F.substr("pair", at + 1, size), F.substr("pair", at + 1 + size)
    return spark.createDataFrame(top, "pair string, est_n double").select(name.alias("name"), stop.alias("stop_id"), "est_n")


def sampled_arrival_estimate(
    stop_times: DataFrame, names: DataFrame, fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """Weekly arrivals per (operator, hour, day type) estimated from a Bernoulli row sample.

    Each stop-time row is kept with probability ``fraction``; counts are scaled by
    1/fraction (Horvitz-Thompson). ``std_error`` is the binomial standard error of the
    scaled count, sqrt(n_sampled * (1 - f)) / f.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    sample = stop_times.where(F.col("arrival_hour").isNotNull()).sample(fraction=fraction, seed=seed)
    per_feed = sample.groupBy("service_date", "feed_key", "arrival_hour").agg(
        F.count("stop_sequence").alias("n_arrivals")
    )
    named = attach_names(per_feed, names).withColumn("day_type", day_type("service_date"))
    counts = named.groupBy("name", "arrival_hour", "day_type").agg(F.sum("n_arrivals").cast("bigint").alias("n_sampled"))
    f = float(fraction)
    return counts.select(
        "name",
        F.col("arrival_hour").cast("int").alias("arrival_hour"),
        "day_type",
        "n_sampled",
        (F.col("n_sampled") / F.lit(f)).alias("est_arrivals"),
        (F.sqrt(F.col("n_sampled") * F.lit(1 - f)) / F.lit(f)).alias("std_error"),
        F.lit(f).alias("fraction"),
    )

