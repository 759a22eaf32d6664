"""Token counts of whole texts by a two-tier lookup on the map side.

The first tier is a compact table of the corpus's frequent words and their token
lengths, broadcast to every task. Words outside it are encoded once by a worker and kept
in its cache. No word is shuffled: the frequent words come from a bounded sketch over the
whole corpus, of which only the summaries travel.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.batches import map_text, read_columns, texts, tokenizer_file
from headway.llm.tokens import word_ids
from headway.operators.estimates import frequent_items

# Entries of the broadcast table (under 2 MB) and counters of the sketch behind it.
FREQUENT_WORDS = 20_000
SKETCH_ITEMS = 65_536
# Longer words never enter the broadcast table, which bounds its size.
FREQUENT_WORD_CHARS = 48


def frequent_words(docs: DataFrame, text: str = "text", most: int = FREQUENT_WORDS) -> list[str]:
    """The ``most`` most frequent white-space separated words of all texts, roughly.

    One pass over the corpus. Each task keeps a sketch of fixed size, and the sketches are
    merged in two steps; errors in them only change which words the second tier has to encode.
    """
    words = docs.select(F.explode(F.split(text, r"[ \t\n\r]+")).alias("w"))
    words = words.where((F.length("w") > 0) & (F.length("w") <= FREQUENT_WORD_CHARS))
    found = frequent_items(words, "w", most, SKETCH_ITEMS)
    return [x["item"] for x in found["top"]] if found else []


def count_tokens(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text: str = "text", frequent: list[str] | None = None
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    A null or empty text has 0 bytes and 0 tokens. Rows with a null or repeated id are
    counted like any other; other columns are not read. An empty table gives no rows.
    """
    words = frequent_words(docs, text) if frequent is None else frequent
    ids = word_ids(tokenizer).encode_words(w.encode() for w in words)
    table = docs.sparkSession.sparkContext.broadcast((b"\n".join(ids), bytes(min(len(i) // 4, 255) for i in ids.values())))

    def make():
        packed, lengths = table.value
        # A length of 255 may be cut short, so such words are left to the second tier.
        first = {w: n for w, n in zip(packed.split(b"\n"), lengths) if n < 255}
        second = word_ids(tokenizer)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            many = [t.encode() for t in texts(batch, text)]
            words = [raw.split() for raw in many]
            found = [list(map(first.get, ws)) for ws in words]
            missed = {w for ws, ns in zip(words, found) if None in ns for w, n in zip(ws, ns) if n is None}
            ids = {w: second.words[w] for w in missed if w in second.words}
            ids |= second.encode_words(w for w in missed if w not in ids)
            rest = {w: len(i) // 4 for w, i in ids.items()}
            sizes = [len(raw) for raw in many]
            counts = [sum([rest[w] if n is None else n for w, n in zip(ws, ns)]) for ws, ns in zip(words, found)]
            return pa.record_batch(
                [batch.column(id_col), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                [id_col, "n_bytes", "n_tokens"],
            )

        return step

    kind = docs.schema[id_col].dataType.simpleString()
    return map_text(docs.select(id_col, text), text, make, f"`{id_col}` {kind}, n_bytes long, n_tokens long")


def document_token_counts(
    spark: SparkSession, base: str, limit: int = 2048, tokenizer: str = "word_bpe_49k.json"
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = read_columns(spark, base, "documents", "doc_id", "text")
    return count_tokens(docs, tokenizer_file(tokenizer)).withColumn("over_limit", F.col("n_tokens") > limit)
