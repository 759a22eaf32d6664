"""Best-fit packing of tokenized documents into sequences of a fixed capacity.

Which piece shares a sequence with which depends on lengths alone, and there are at most
``capacity`` lengths. So the plan is made from the histogram of lengths, whose size
doesn't grow with the corpus, and says for each range of ranks within a length where
those pieces go. Ranks are counted in salted buckets; no task holds all of one length.

Pieces longer than a third of the capacity are matched greedily first, at most two to a
sequence. Shorter ones then go into the tightest gap that holds them.
"""

from __future__ import annotations

import bisect
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.batches import map_text, read_columns, texts, tokenizer_file
from headway.llm.tokens import word_ids
from headway.session import checkpoint_dir

CAPACITY = 2048
# Buckets in which the pieces of one length are ranked.
RANK_BUCKETS = 256
SLOTS = "length long, first long, until long, each long, sequence long, place long"


def tokenize_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Each document's ids followed by ``end_id``, cut into pieces of ``capacity`` ids.

    Returns doc_id, piece (from 0), start (ids before it), length and token_ids (binary,
    little-endian 32-bit). A null or empty text is one piece holding ``end_id`` alone.
    Null and repeated doc_ids are kept; only doc_id and text are read.
    """

    def make():
        encoder, end = word_ids(tokenizer), end_id.to_bytes(4, "little")

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows: list[tuple] = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.texts(texts(batch, "text"))):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, k, at // 4, len(part) // 4, part))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            names = ["doc_id", "piece", "start", "length", "token_ids"]
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        return step

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_text(docs.select(F.col("doc_id").cast("long"), "text"), "text", make, schema)


def plan_slots(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Where the pieces of each length go, from the number of pieces of each length.

    A slot (length, first, until, each, sequence, place) sends the pieces of that length
    with ranks from ``first`` up to ``until`` to sequences from ``sequence`` on, ``each``
    to a sequence side by side, from offset ``place``.
    """
    left = {n: c for n, c in histogram.items() if c > 0}
    used: dict[int, int] = defaultdict(int)
    slots: list[tuple[int, ...]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, number)
    sequences = 0

    def put(length: int, each: int, sequence: int, count: int, place: int) -> None:
        slots.append((length, used[length], used[length] + each * count, each, sequence, place))
        used[length] += each * count
        left[length] -= each * count

    def opened(count: int) -> int:
        nonlocal sequences
        sequences += count
        return sequences - count

    large = sorted(n for n in left if 3 * n > capacity)
    for n in reversed(large):
        while left[n]:
            at = bisect.bisect_right(large, min(n, capacity - n))
            mate = next((m for m in reversed(large[:at]) if left[m] > (m == n)), None)
            count = left[n] if mate is None else left[n] // 2 if mate == n else min(left[n], left[mate])
            new = opened(count)
            put(n, 1, new, count, 0)
            if mate is not None:
                put(mate, 1, new, count, n)
            gaps[capacity - n - (mate or 0)].append((new, count))

    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        for gap in sorted(g for g in gaps if g >= n):
            each = gap // n
            while gaps[gap] and left[n]:
                new, count = gaps[gap].pop()
                full = min(count, left[n] // each)
                if full:
                    put(n, each, new, full, capacity - gap)
                    gaps[gap - each * n].append((new, full))
                if full < count and left[n]:  # the last few share one more sequence
                    rest = left[n]
                    put(n, rest, new + full, 1, capacity - gap)
                    gaps[gap - rest * n].append((new + full, 1))
                    full += 1
                if full < count:
                    gaps[gap].append((new + full, count - full))
            if not left[n]:
                break
        each = capacity // n
        for per, count in ((each, left[n] // each), (left[n] % each, 1)):
            if per and count:
                new = opened(count)
                put(n, per, new, count, 0)
                gaps[capacity - per * n].append((new, count))
    return slots


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have doc_id, piece and length.

    Offsets within a sequence run from 0 without gaps. Repeated rows are packed once
    each. Lengths must be from 1 to ``capacity``. Other columns pass through.
    """
    spark = pieces.sparkSession
    checkpoint_dir(spark)
    keep = pieces.columns
    order = [c for c in keep if c != "length"]
    pieces = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(RANK_BUCKETS))).checkpoint()
    counts = pieces.groupBy("length", "_bucket").agg(F.count("*").alias("_n")).checkpoint()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    if any(n < 1 or n > capacity for n in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    slots = spark.createDataFrame(plan_slots(histogram, capacity), SLOTS).withColumnRenamed("length", "_length")

    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_bucket").orderBy(*order)
    ranked = pieces.withColumn("_row", F.row_number().over(within)).join(first, ["length", "_bucket"])
    ranked = ranked.withColumn("_rank", F.col("_before") + F.col("_row") - 1)
    inside = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first")) & (F.col("_rank") < F.col("until"))
    k = F.col("_rank") - F.col("first")
    return ranked.join(F.broadcast(slots), inside).select(
        *keep,
        (F.col("sequence") + F.floor(k / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("place") + (k % F.col("each")) * F.col("length")).cast("long").alias("offset"),
    )


def packed_documents(spark: SparkSession, base: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Every document's pieces with their checksum and place in the packed sequences."""
    return pack_texts(read_columns(spark, base, "documents", "doc_id", "text"), tokenizer_file(tokenizer))


def pack_texts(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize and pack ``docs``; ids are reduced to their CRC-32 before any shuffle."""
    pieces = tokenize_pieces(docs, tokenizer, capacity).withColumn("ids_crc32", F.crc32("token_ids"))
    return pack(pieces.drop("token_ids"), capacity)
