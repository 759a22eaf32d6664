"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.session import checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """The lowest node of each node's component, from edges (a, b) of long nodes.

    Returns node and root for every node but the roots. Alternates two steps until
    nothing changes: every node links its larger neighbours to its lowest one, then its
    smaller neighbours. Edges never grow in number, a hot node's rows are spread by
    partial aggregation and split joins, and each round's edges are checkpointed.
    """
    checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root")
    pairs, before = pairs.distinct().checkpoint(), None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return pairs
        before = now
        both = pairs.union(pairs.select("root", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), "node").alias("low"))
        large = both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.distinct().checkpoint()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        pairs = small.union(lowest).distinct().checkpoint()
