"""Generic reshaping: key grids, zero filling, keep-first, ordered lists and pivots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def key_grid(df: DataFrame, keys: list[str], within: list[str]) -> DataFrame:
    """Every combination of the observed values of ``keys``, separately per ``within`` group.

    Each key's distinct values are taken per group and the lists are equi-joined on the
    group columns, so the grid of one group never mixes with another's. The grid is the
    result of densifying, so its size is the output size: names x hours per day.
    """
    if not within:
        raise ValueError("key_grid needs at least one group column to bound the grid")
    parts = [df.select(*within, k).distinct() for k in keys]
    return reduce(lambda a, b: a.join(b, within, "inner"), parts)


def densify_zero_fill(
    df: DataFrame,
    keys: list[str],
    values: list[str],
    within: list[str],
    grid: DataFrame | None = None,
    fill: int = 0,
) -> DataFrame:
    """Left-join ``df`` onto its key grid; absent combinations get ``fill`` in ``values``."""
    g = grid if grid is not None else key_grid(df, keys, within)
    joined = g.join(df.select(*within, *keys, *values), [*within, *keys], "left")
    return joined.select(*within, *keys, *[F.coalesce(F.col(v), F.lit(fill)).alias(v) for v in values])


def dedup_keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key under an explicit order (not physical row order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def ordered_list(value: str | Column, order: str | Column, where: Column | None = None) -> Column:
    """Aggregate: the ``value`` entries of the group in ascending ``order``.

    Built from a sorted list of (order, value) structs, so equal orders keep a
    deterministic sequence. ``where`` keeps only matching rows; a group with none gives
    NULL rather than an empty list.
    """
    v = F.col(value) if isinstance(value, str) else value
    o = F.col(order) if isinstance(order, str) else order
    pair = F.struct(o.alias("o"), v.alias("v"))
    items = F.collect_list(F.when(where, pair) if where is not None else pair)
    lst = F.transform(F.array_sort(items), lambda s: s["v"])
    return F.when(F.size(items) > 0, lst)


def pivot_lists(df: DataFrame, keys: list[str], pivot: str, value: str, order: str, levels: list[str]) -> DataFrame:
    """One ordered list column per pivot level (``<level>_<value>``), always present.

    A level without rows gives NULL. One aggregation, with no pivot-stage shuffle.
    """
    aggs = [
        ordered_list(value, order, F.col(pivot) == F.lit(level)).alias(f"{level}_{value}")
        for level in levels
    ]
    return df.groupBy(*keys).agg(*aggs)
