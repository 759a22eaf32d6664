"""Benchmark decontamination with one Aho-Corasick automaton.

Every run of ten consecutive words of a test question or answer is a pattern (an item of
fewer words is one pattern). Words are normalised and written in codes of equal length, so the
automaton scans a text once, a few steps for each word, and its matches are word positions
that map back to the text's own offsets.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.batches import map_text, read_columns, schema_of, texts
from headway.llm.words import word_spans, words_of

WINDOW = 10
# Most UTF-8 bytes of distinct benchmark texts in one automaton (it needs about forty
# times as much memory). Larger benchmarks are scanned for in parts.
BENCHMARK_BYTES = 4 << 20
# Each word is written with a few of these many letters. A node of the automaton is searched
# child by child, so few letters make fast steps.
LETTERS = 16

FOUND = "struct<n_words:bigint,n_hit:bigint,items:array<bigint>,spans:array<struct<start:int,end:int>>>"
SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
FOUND_ARROW = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())), ("spans", pa.list_(SPAN))]
)


def _coded(k: int, width: int) -> str:
    """Word number ``k`` in ``width`` letters; each place has its own, so words stay aligned."""
    return "".join(chr(1 + LETTERS * p + k // LETTERS**p % LETTERS) for p in range(width))


class Automaton:
    """Finds windows of benchmark words in lists of normalised words."""

    def __init__(self, items: list[tuple[int | None, str]], window: int = WINDOW):
        import ahocorasick

        items = [(item, words_of(text)) for item, text in items]
        known = list(dict.fromkeys(w for _, words in items for w in words))
        self.width = max(1, math.ceil(math.log(max(2, len(known)), LETTERS) + 1e-9))
        self.codes = {w: _coded(k, self.width) for k, w in enumerate(known)}
        self.unknown = "\0" * self.width
        owners: dict[str, set] = {}
        for item, words in items:
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(self._code(words[at : at + window]), set()).add(item)
        self.patterns = ahocorasick.Automaton()
        for pattern, of in owners.items():
            self.patterns.add_word(pattern, (len(pattern) // self.width, of))
        self.patterns.make_automaton()

    def _code(self, words: list[bytes]) -> str:
        return "".join(map(self.codes.get, words, itertools.repeat(self.unknown)))

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words lie in an occurrence of a window, and the items of those windows."""
        edges, items = np.zeros(len(words) + 1, np.int32), set()
        for last, (size, of) in self.patterns.iter(self._code(words)) if self.codes and words else ():
            end = last // self.width + 1
            edges[end - size] += 1
            edges[end] -= 1
            items |= of
        return np.cumsum(edges[:-1]) > 0, items


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with a struct ``found``: n_words, n_hit, items and spans.

    ``items`` are the sorted item_ids that share a window with the text, ``spans`` the
    runs of such words as code points of the original text. A null text has no words. An
    item without words is never found; items with a null id mark words but aren't listed.
    Repeated items count once. An empty benchmark finds nothing. All columns of ``docs``,
    or those in ``keep``, pass through; one already named ``found`` is replaced.
    """
    spark = docs.sparkSession
    rows = benchmark.where(F.length("text") > 0).select(F.col("item_id").cast("long"), "text").distinct()
    size = F.sum(F.octet_length("text")).alias("b")
    parts = 1 + (rows.agg(size).first()["b"] or 0) // BENCHMARK_BYTES
    docs = docs.drop("found")
    keep = keep or docs.columns
    for part in range(parts):
        mine = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        items = spark.sparkContext.broadcast([(r["item_id"], r["text"]) for r in mine.toLocalIterator()])
        docs = _scan_for(docs, items, window, keep if part == parts - 1 else docs.drop("found").columns)
    return docs


def _scan_for(docs: DataFrame, items: Broadcast, window: int, names: list[str]) -> DataFrame:
    """Add ``found`` for one automaton, or extend what earlier ones have found."""
    earlier = "found" in docs.columns

    def make():
        automaton = Automaton(items.value, window)

        def look(text: str, before: dict | None) -> dict:
            words = words_of(text)
            hit, owners = automaton.scan(words)
            spans = []
            if before and before["n_hit"]:
                owners |= set(before["items"])
                starts = np.array([a for a, _ in word_spans(text)])
                for s in before["spans"]:
                    hit |= (starts >= s["start"]) & (starts < s["end"])
            if hit.any():
                places = word_spans(text)
                cuts = np.flatnonzero(np.diff(np.r_[False, hit, False].astype(np.int8)))
                spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(cuts[::2], cuts[1::2])]
            return {"n_words": len(words), "n_hit": int(hit.sum()), "items": sorted(owners - {None}), "spans": spans}

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            before = batch.column("found").to_pylist() if earlier else [None] * batch.num_rows
            found = [look(t, b) for t, b in zip(texts(batch, "text"), before)]
            return pa.record_batch([*map(batch.column, names), pa.array(found, FOUND_ARROW)], [*names, "found"])

        return step

    return map_text(docs, "text", make, schema_of(docs.select(*names), f"found {FOUND}"))


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document is benchmark text, and from how many items."""
    docs = read_columns(spark, base, "documents", "doc_id", "text")
    found = find_benchmark(docs, read_columns(spark, base, "benchmark", "item_id", "text"), keep=["doc_id"])
    ids = F.array_sort(F.transform("found.items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )
