"""Join helpers: null-safe key conditions and size-checked broadcasts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension shipped to every task instead of shuffled, in estimated bytes of
# column data. The feed and name dimensions hold one row per feed-day and name, a few
# thousand rows even for a whole state's month of schedules, far below this bound;
# stray long names are counted at their real length.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> Column:
    """Aggregate expression: the summed byte size of ``df``'s column values.

    Strings count their UTF-8 length, other columns 8 bytes a value, and each row
    16 bytes of overhead.
    """
    sizes = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) if f.dataType.typeName() == "string" else F.lit(8)
        for f in df.schema.fields
    ]
    per_row = reduce(lambda a, b: a + b, sizes, F.lit(16))
    return F.coalesce(F.sum(per_row.cast("bigint")), F.lit(0))


def broadcast_if_small(dim: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Return ``dim`` marked for broadcast if its data measures at most ``max_bytes``.

    The size is measured by a job of its own, and nothing is cached: a cached dimension
    would outlive the call and serve old rows after its table was replaced. Above the
    bound the dimension is returned unmarked and the join falls back to a shuffle join
    (which adaptive execution may still turn into a broadcast from the runtime size).
    """
    size = dim.agg(estimated_bytes(dim).alias("b")).first()["b"]
    return F.broadcast(dim) if size <= max_bytes else dim


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str = "inner",
    null_safe: tuple[str, ...] = (),
) -> DataFrame:
    """Join on ``keys`` and keep one copy of each key column (the left one).

    Both sides are aliased first, so a side derived from the other (a self-join)
    resolves without ambiguity.
    """
    l, r = left.alias("_l"), right.alias("_r")
    conds = [
        F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) if k in null_safe else F.col(f"_l.{k}") == F.col(f"_r.{k}")
        for k in keys
    ]
    joined = l.join(r, reduce(lambda a, b: a & b, conds), how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    keep = [F.col(f"_l.`{c}`") for c in left.columns] + [F.col(f"_r.`{c}`") for c in right.columns if c not in keys]
    return joined.select(*keep)
