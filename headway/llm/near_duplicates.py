"""Near-duplicate documents by weighted MinHash over word shingles.

A document is a multiset of five-word shingles. Its signature follows BagMinHash: each
shingle draws points from Poisson processes, one for each dyadic range of its count, and
every component keeps the earliest point it is given. Two documents agree in a component
with probability equal to their weighted Jaccard similarity. Points come in time order,
so a shingle stops drawing once all components hold earlier ones.

Signatures are cut into bands. Documents that share a band are linked to the lowest of
them, which joins every pair of candidates into one group without listing the pairs.
Within a group, texts are then compared by the exact overlap of their multisets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.batches import map_text, read_columns, texts
from headway.llm.graph import components
from headway.llm.words import mixed, shingles, words_of
from headway.session import checkpoint_dir

SIMILARITY = 0.8
SHINGLE_WORDS = 5
# At a similarity of 0.8 a pair shares no band once in 17,000 times.
BANDS, BAND_ROWS = 32, 6
# Texts compared in one task. Larger groups are dealt into blocks, and pairs of blocks compared.
BLOCK_TEXTS = 2000


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """One signature of ``size`` 64-bit components for each bag of (distinct hashes, counts)."""
    times = np.full(len(bags) * size, np.inf)
    winners = np.zeros(len(bags) * size, np.uint64)
    doc = np.repeat(np.arange(len(bags)), [len(h) for h, _ in bags])
    shingle = np.concatenate([h for h, _ in bags]) if bags else np.empty(0, np.uint64)
    count = np.concatenate([c for _, c in bags]).astype(np.int64) if bags else np.empty(0, np.int64)
    # Range k > 0 covers counts above 2**(k-1) up to 2**k, range 0 the first; each is a process of its own.
    ranges = np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64) + 1
    row = np.repeat(np.arange(len(doc)), ranges)
    level = np.arange(len(row)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    doc, count, seed = doc[row], count[row], mixed(shingle[row] + level.astype(np.uint64), 7)
    time, drawn, block = np.zeros(len(doc)), 0, 1
    while len(doc):
        step = np.arange(drawn, drawn + block, dtype=np.uint64)
        point = mixed(seed[:, None] + step[None] * np.uint64(0x9E3779B97F4A7C15), 1)
        other = mixed(point, 2)
        gaps = -np.log(((point >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / width[:, None]
        at = time[:, None] + np.cumsum(gaps, axis=1)
        place = doc[:, None] * size + ((other >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
        depth = low[:, None] + width[:, None] * (other & np.uint64(0xFFFFFFFF)).astype(float) * 2.0**-32
        used = depth < count[:, None]
        flat, when, who = place[used], at[used], point[used]
        np.minimum.at(times, flat, when)
        first = times[flat] == when
        winners[flat[first]] = who[first]
        time = at[:, -1]
        live = time < times.reshape(-1, size).max(axis=1)[doc]
        doc, count, seed, time, low, width = (x[live] for x in (doc, count, seed, time, low, width))
        drawn += block
        block = min(2 * block, 64) if drawn > 2 else 1
    return winners.reshape(-1, size)


def text_key(text: bytes) -> int:
    """A signed 64-bit key of a normalised text with single spaces."""
    return xxhash.xxh3_64_intdigest(text) - 2**63


def band_hashes(docs: DataFrame, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """doc_id, version, the key of the normalised text, and a hash for each band (null without words)."""

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            words = [b" ".join(words_of(t)) for t in texts(batch, "text")]
            keys = [text_key(w) if w else None for w in words]
            # Repeated texts of a slice are signed once.
            own = {k: w for k, w in zip(keys, words) if w}
            signed = signatures([np.unique(shingles(w, SHINGLE_WORDS), return_counts=True) for w in own.values()], bands * rows)
            hashes = np.zeros((len(own), bands), np.uint64)
            for r in range(rows):
                hashes = mixed(hashes * np.uint64(3) + signed[:, r::rows], r)
            hashes = mixed(hashes + np.arange(bands, dtype=np.uint64), 99).view(np.int64)
            rows_of = dict(zip(own, hashes))
            return pa.record_batch(
                [batch.column("doc_id"), batch.column("version"), pa.array(keys, pa.int64()), pa.array([rows_of.get(k) for k in keys], pa.list_(pa.int64()))],
                ["doc_id", "version", "key", "bands"],
            )

        return step

    return map_text(docs, "text", make, "doc_id long, version long, key long, bands array<long>")


def linked(bags: list[tuple[np.ndarray, np.ndarray]], similarity: float = SIMILARITY) -> list[int]:
    """For each bag the lowest bag that a chain of pairs of at least ``similarity`` leads to."""
    root = np.arange(len(bags))
    sizes = np.array([c.sum() for _, c in bags])
    ids, held = np.unique(np.concatenate([h for h, _ in bags]), return_inverse=True)
    counts = np.concatenate([c for _, c in bags])
    starts = np.r_[0, np.cumsum([len(h) for h, _ in bags])]
    # A pair shares at least this part of either bag, so bags with fewer shared shingles have no partner.
    shared = np.add.reduceat(counts * (np.bincount(held)[held] > 1), starts[:-1])
    open_ = shared >= similarity * sizes
    mine = np.zeros(len(ids), counts.dtype)
    # Those closest to the rest come first, as they join most of a group at once.
    for a in sorted(np.flatnonzero(open_), key=lambda k: (-shared[k] / sizes[k], k)):
        if (root[open_] == root[a]).all():
            break
        span = slice(starts[a], starts[a + 1])
        mine[held[span]] = counts[span]
        both = np.add.reduceat(np.minimum(mine[held], counts), starts[:-1])
        mine[held[span]] = 0
        near = open_ & (both >= similarity * (sizes + sizes[a] - both) - 1e-9)
        joined = np.unique(root[near])
        root[np.isin(root, joined)] = joined.min()
    return root.tolist()


def _members(docs: DataFrame, similarity: float) -> DataFrame:
    """For each row its doc_id, version (a hash of its text) and root: the key of its class, null without words."""
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("version"))
    signed = band_hashes(docs).checkpoint()
    distinct = signed.where("key is not null").groupBy("key").agg(F.first("bands").alias("bands"))
    buckets = distinct.select("key", F.explode("bands").alias("bucket"))
    leads = buckets.groupBy("bucket").agg(F.min("key").alias("lead"), F.max("key").alias("last")).where("lead < last")
    edges = buckets.join(leads, "bucket").where("key > lead").select(F.col("key").alias("a"), F.col("lead").alias("b"))
    groups = components(edges)
    groups = groups.union(groups.select("root", "root")).distinct()
    root = components(_verified(docs, groups, similarity))
    members = signed.select("doc_id", "version", "key").join(root.withColumnRenamed("node", "key"), "key", "left")
    return members.select("doc_id", "version", F.coalesce("root", "key").alias("root"))


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id and class_id: the smallest doc_id that a chain of near-duplicates leads to.

    Near-duplicates have a weighted Jaccard similarity of at least ``similarity`` over
    five-word shingles of normalised words; a text of one to four words is one shingle.
    Texts without words, null ones included, are alone in their class. Repeated doc_ids
    keep a row each; a null one stays, and its class is null if it has no other id.
    """
    members = _members(docs, similarity)
    lowest = members.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return members.join(lowest, "root", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def keep_first(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of ``docs`` for each class of near-duplicates: that with the smallest doc_id.

    Texts without words all stay. Of rows that repeat both id and text one stays. Rows
    without an id stay where their class has no other.
    """
    members = _members(docs, similarity)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "version")).alias("first")
    kept = members.where("root is not null").groupBy("root").agg(first).select("first.doc_id", "first.version")
    kept = kept.union(members.where("root is null").select("doc_id", "version")).alias("kept")
    own = docs.withColumn("_version", F.xxhash64("text")).alias("own")
    same = F.col("own._version").eqNullSafe(F.col("kept.version")) & F.col("own.doc_id").eqNullSafe(F.col("kept.doc_id"))
    return own.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_version"]).drop("_version")


def _verified(docs: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Edges (a, b) between keys of texts that are near enough, chains cut short to their lowest."""

    def keyed():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            normal = [b" ".join(words_of(t)) for t in texts(batch, "text")]
            own = {text_key(w): w for w in normal if w}
            return pa.record_batch([pa.array(own.keys(), pa.int64()), pa.array(own.values(), pa.binary())], ["node", "words"])

        return step

    def compare(group: pa.Table) -> pa.Table:
        keys = sorted(zip(group["node"].to_pylist(), group["words"].to_pylist()))
        bags = [np.unique(shingles(w, SHINGLE_WORDS), return_counts=True) for _, w in keys]
        pairs = [(keys[k][0], keys[r][0]) for k, r in enumerate(linked(bags, similarity)) if r != k]
        return pa.table([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    placed = groups.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    words = map_text(docs.select("text"), "text", keyed, "node long, words binary")
    found = words.join(placed, "node").dropDuplicates(["node"])
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = found.select("node", "words", "root", "block", other)
    task = ["root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    return dealt.select("node", "words", *task).groupBy("root", "low", "high").applyInArrow(compare, "a long, b long")


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(read_columns(spark, base, "documents", "doc_id", "text"))
