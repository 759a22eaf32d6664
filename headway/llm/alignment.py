"""Alignment of two tokenizers' tokens over the same bytes.

Tokens of both are points on one line. Each points to the farthest-right token that it
overlaps, and successors are doubled until none changes. Every token then points to the last
one of its group, the shortest stretch that both tokenizers cover with whole tokens.

Neither tokenizer merges across the space before a word, so words are aligned once and kept
in a worker's cache, and all words that a slice of texts adds are aligned together.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.batches import read_columns, schema_of, slices, texts, tokenizer_file
from headway.session import fresh_folder

# Words that a worker keeps between slices of texts and between tasks, and text handed to it at once.
CACHE_WORDS = 250000
SLICE_TEXT = 2 << 20
# Words that are joined for one call of a tokenizer.
JOINED_WORDS = 1000
# Id pairs whose counts every task holds (17 bytes each). Links of all others are joined.
FREQUENT_PAIRS = 1 << 20

INNER_SPACE = re.compile(r"(?<=\S) (?!\Z)")
WIDE_SPACE = re.compile(r"\A |\s | \Z")
TOTALS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def words_of(text: str) -> list[str]:
    """Cut a text at each space between a non-space and more text; the words keep all other characters."""
    return INNER_SPACE.split(text) if WIDE_SPACE.search(text) else text.split(" ")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def farthest_overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For each token of A, then of B, the last token of its group.

    Both arrays hold the rising byte offsets at which tokens end, up to the same last one.
    Tokens of B are numbered after those of A.
    """
    starts_a, starts_b = np.r_[0, ends_a[:-1]], np.r_[0, ends_b[:-1]]
    last_b = np.searchsorted(starts_b, ends_a) - 1
    last_a = np.searchsorted(starts_a, ends_b) - 1
    # A token of B that ends with one of A closes the group and points to itself.
    own = np.arange(len(ends_a), len(ends_a) + len(ends_b))
    to = np.concatenate([last_b + len(ends_a), np.where(ends_a[last_a] > ends_b, last_a, own)])
    while True:
        further = to[to]
        if np.array_equal(further, to):
            return to
        to = further


class Vocabularies:
    """Both tokenizers, with each token's bytes."""

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_file=path_b)
        letters = byte_letters()
        size = 1 + max(self.a.get_vocab().values())
        named = [self.a.id_to_token(k) or "" for k in range(size)]
        self.bytes_a = [bytes(letters[c] for c in t) if letters.keys() >= set(t) else t.encode() for t in named]
        pieces = [(k, self.b.id_to_piece(k)) for k in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in pieces
        ]
        self.sizes_a = np.array([len(t) for t in self.bytes_a])
        self.sizes_b = np.array([len(t) for t in self.bytes_b])

    def encode(self, many: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of the joined texts by A and B, or None if the tokens' bytes differ from the text's."""
        text = " ".join(many)
        raw = b" " + text.encode()
        a = self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        b = self.b.encode(text)
        if b"".join(map(self.bytes_a.__getitem__, a)) != raw or b"".join(map(self.bytes_b.__getitem__, b)) != raw:
            return None
        return np.array(a, np.int64), np.array(b, np.int64)


class Aligner:
    """Aligned words of a worker: their totals, their links and their groups as text.

    ``counts`` gives sorted link keys with how often each occurs in the corpus, and whether
    that is the most of its B token; without it only links are gathered.
    """

    def __init__(self, vocabularies: Vocabularies, counts: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None):
        self.v, self.counts = vocabularies, counts
        self.width = len(vocabularies.bytes_b)
        numbers = [str(k) for k in range(max(len(vocabularies.bytes_a), self.width))]
        # How a token is written: first of a group, after one of the same tokenizer, first of B.
        self.written = [sign + n for sign in ";,|" for n in numbers] if counts else []
        self.written_size = np.array([len(w) for w in self.written])
        self.clear()

    def clear(self) -> None:
        self.at: dict[str, int] = {}
        self.groups: list[str] = []
        self.links: list[np.ndarray] = []  # of each batch of words, by word
        self.sizes: list[np.ndarray] = []  # links of each word
        self.totals: list[np.ndarray] = []  # one row for each word; n_a is -1 where bytes differ
        self.uses = np.empty(0, np.int64)  # of each word; older uses count less

    def _forget(self) -> None:
        """Keep the words used most, at most half as many as the cache holds."""
        totals, links, starts = self.tables()
        keep = np.sort(np.argsort(-self.uses, kind="stable")[: CACHE_WORDS // 2])
        words = list(self.at)  # in turn of their places
        self.at = {words[k]: place for place, k in enumerate(keep.tolist())}
        if self.counts:
            self.groups = [self.groups[k] for k in keep.tolist()]
        self.links = [_links_of(keep, links, starts)[0]]
        self.sizes = [np.diff(starts)[keep]]
        self.totals = [totals[keep]]
        self.uses = self.uses[keep] // 2

    def look_up(self, many: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's place in the cache over all texts, the words of each text, and whether its bytes are kept."""
        if len(self.at) > CACHE_WORDS:
            self._forget()
        words = [words_of(t) if t else [] for t in many]
        flat = [w for ws in words for w in ws]
        new = list(set(flat).difference(self.at))
        # A text's last word may end in white space, which would merge with the next word's space.
        inner = [w for w in new if not w[-1].isspace()]
        for k in range(0, len(inner), JOINED_WORDS):
            self._add(inner[k : k + JOINED_WORDS])
        if len(inner) < len(new):
            for w in new:
                if w[-1].isspace():
                    self._add([w])
        places = np.fromiter(map(self.at.__getitem__, flat), np.int64, len(flat))
        self.uses = np.r_[self.uses, np.zeros(len(new), np.int64)] + np.bincount(places, minlength=len(self.at))
        sizes = np.array([len(w) for w in words])
        return places, sizes, _sums((self.tables()[0][places, 0] < 0).astype(np.int64), sizes) == 0

    def _add(self, words: list[str]) -> None:
        ids = self.v.encode(words)
        if ids is None and len(words) > 1:
            for half in (words[: len(words) // 2], words[len(words) // 2 :]):
                self._add(half)
            return
        self.at.update(zip(words, range(len(self.at), len(self.at) + len(words))))
        if ids is None:
            self.groups.append("")
            self.links.append(np.empty(0, np.int64))
            self.sizes.append(np.zeros(1, np.int64))
            self.totals.append(np.array([[-1, 0, 0, 0, 0, 0]]))
            return
        a, b = ids
        ends_a, ends_b = np.cumsum(self.v.sizes_a[a]), np.cumsum(self.v.sizes_b[b])
        last = farthest_overlaps(ends_a, ends_b)
        ends = np.cumsum([1 + len(w.encode()) for w in words])
        word_a, word_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)

        first = np.searchsorted(ends_b, np.r_[0, ends_a[:-1]], "right")
        each = np.searchsorted(np.r_[0, ends_b[:-1]], ends_a) - first
        from_a = np.repeat(np.arange(len(a)), each)
        to_b = np.arange(len(from_a)) - np.repeat(np.cumsum(each) - each, each) + np.repeat(first, each)
        links = a[from_a] * self.width + b[to_b]
        closes = last[len(a) :] == np.arange(len(a), len(last))
        link_word = word_a[from_a]

        def by_word(word: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
            if weights is None:
                return np.bincount(word, minlength=len(words))
            sums = np.r_[0, np.cumsum(weights)]
            cuts = np.searchsorted(word, np.arange(len(words) + 1))
            return sums[cuts[1:]] - sums[cuts[:-1]]

        n_links = by_word(link_word)
        best = total = np.zeros(len(words), np.int64)
        if self.counts:
            keys, counts, top = self.counts
            place = np.searchsorted(keys, links)
            place[place == len(keys)] = 0
            known = keys[place] == links if len(keys) else np.zeros(len(links), bool)
            best = by_word(link_word, np.where(known, top[place], 0) if len(keys) else known)
            total = by_word(link_word, np.where(known, counts[place], 0) if len(keys) else known)
            links, link_word = links[~known], link_word[~known]
            self._write(a, b, last, np.r_[word_a, word_b], len(words))
        self.links.append(links)
        self.sizes.append(by_word(link_word))
        self.totals.append(
            np.stack([by_word(word_a), by_word(word_b), by_word(word_b[closes]), n_links, best, total], axis=1)
        )

    def _write(self, a: np.ndarray, b: np.ndarray, last: np.ndarray, word: np.ndarray, words: int) -> None:
        """Add each word's groups as text, each led by a sign."""
        side = np.r_[np.zeros(len(a), np.int64), np.ones(len(b), np.int64)]
        order = np.lexsort((side, last))  # stable, so tokens stay in turn
        group, side = last[order], side[order]
        new_group = np.r_[True, group[1:] != group[:-1]]
        new_side = np.r_[True, side[1:] != side[:-1]]
        sign = np.where(new_group, 0, np.where(new_side, 2, 1))
        codes = sign * (len(self.written) // 3) + np.r_[a, b][order]
        text = "".join(map(self.written.__getitem__, codes.tolist()))
        size = np.bincount(word[order], self.written_size[codes], words).astype(np.int64)
        cuts = np.r_[0, np.cumsum(size)].tolist()
        self.groups += [text[i:j] for i, j in zip(cuts, cuts[1:])]

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Totals of all kept words, their links, and where each word's links begin."""
        for part in (self.totals, self.links, self.sizes):
            if len(part) > 1:
                part[:] = [np.concatenate(part)]
        if not self.at:
            return np.zeros((0, len(TOTALS)), np.int64), np.empty(0, np.int64), np.zeros(1, np.int64)
        return self.totals[0], self.links[0], np.r_[0, np.cumsum(self.sizes[0])]


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of successive runs of rows."""
    sums = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])
    ends = np.cumsum(sizes)
    return sums[ends] - sums[ends - sizes]


def _links_of(words: np.ndarray, links: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All links of the given words, and which of the words each belongs to."""
    each = starts[words + 1] - starts[words]
    owner = np.repeat(np.arange(len(words)), each)
    return links[np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each) + starts[words][owner]], owner


def link_counts(docs: DataFrame, path_a: str, path_b: str, text: str = "text") -> DataFrame:
    """How many overlaps link each pair of ids over all texts.

    Returns link (A's id times B's vocabulary size, plus B's id), n, and best: whether no
    other id of A is linked to that id of B more often. Overlaps are summed within slices of
    texts before the shuffle.
    """
    width = len(_vocabularies(path_a, path_b).bytes_b)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(path_a, path_b)
        for batch in batches:
            for part in slices(batch, text, SLICE_TEXT):
                words, sizes, valid = aligner.look_up(texts(part, text))
                _, links, starts = aligner.tables()
                used, times = np.unique(words[np.repeat(valid, sizes)], return_counts=True)
                found, owner = _links_of(used, links, starts)
                keys, inverse = np.unique(found, return_inverse=True)
                n = np.bincount(inverse, times[owner], len(keys)).astype(np.int64)
                yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(n, pa.int64())], ["link", "n"])

    counts = docs.select(text).mapInArrow(run, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).checkpoint()
    most = counts.groupBy((F.col("link") % width).alias("b")).agg(F.max("n").alias("most"))
    return counts.join(most, F.col("link") % width == F.col("b")).select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def _frequent(counts: DataFrame, most: int) -> DataFrame:
    """Rows of at most ``most`` links that are more frequent than all others."""
    level = F.floor(F.log2("n") * 4)
    sizes = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    held, least = 0, None
    for r in sizes:
        held += r["count"]
        if held > most:
            break
        least = r["level"]
    return counts.where(level >= least if least is not None else F.lit(False))


_loaded: dict[tuple[str, str], Vocabularies] = {}


def _vocabularies(path_a: str, path_b: str) -> Vocabularies:
    if (path_a, path_b) not in _loaded:
        _loaded[path_a, path_b] = Vocabularies(path_a, path_b)
    return _loaded[path_a, path_b]


_kept: list[Aligner] = []


def _aligner(path_a: str, path_b: str, counts: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None) -> Aligner:
    """This worker's aligner; the words it keeps outlast a task."""
    vocabularies = _vocabularies(path_a, path_b)
    if not _kept or _kept[0].v is not vocabularies or _kept[0].counts is not counts:
        _kept[:] = [Aligner(vocabularies, counts)]
    return _kept[0]


def align_tokens(
    docs: DataFrame, path_a: str, path_b: str, text: str = "text", frequent: int = FREQUENT_PAIRS
) -> DataFrame:
    """``docs`` with ``text`` replaced by what links its tokens by two tokenizers.

    A is a byte-level BPE file, B a sentencepiece model; both encode the text after one
    space. Added columns: n_a and n_b (tokens), n_groups, n_links (overlapping pairs), n_best
    (links of ids that are linked most often for their B id over all of ``docs``), count_sum
    (how often each link's ids are linked, summed) and groups, such as ``11,12|7;13|8,9``.
    A null or empty text, or one whose bytes a tokenizer changes, has zeros and an empty
    ``groups``, and its links count nowhere. Columns of ``docs`` named so are replaced;
    repeated rows count each.

    Every task holds the counts of the ``frequent`` most frequent links. If there are more,
    a further pass joins the links beyond them with the full table of counts.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "token-alignment")
    link_counts(docs, path_a, path_b, text).write.parquet(f"{folder}/links")
    counts = spark.read.parquet(f"{folder}/links")
    top = _frequent(counts, frequent).toArrow().sort_by("link")
    held = spark.sparkContext.broadcast(tuple(top[c].to_numpy() for c in ("link", "n", "best")))
    docs = docs.drop("groups", *TOTALS)
    if counts.count() > top.num_rows:
        rest = _rare_links(docs, held, path_a, path_b, text).join(counts, "link").groupBy("_key")
        rest = rest.agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("_best"), F.sum(F.col("times") * F.col("n")).alias("_sum"))
        docs = docs.withColumn("_key", F.xxhash64(text)).join(rest, "_key", "left").drop("_key")
    names = [c for c in docs.columns if c != text]
    schema = schema_of(docs.select(*names), *(f"{t} long" for t in TOTALS), "groups string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(path_a, path_b, held.value)
        for batch in batches:
            for part in slices(batch, text, SLICE_TEXT):
                words, sizes, valid = aligner.look_up(texts(part, text))
                sums = _sums(aligner.tables()[0][words], sizes) * valid[:, None]
                cuts, parts = np.r_[0, np.cumsum(sizes)].tolist(), words.tolist()
                written = [
                    "".join(map(aligner.groups.__getitem__, parts[i:j]))[1:] if ok else ""
                    for i, j, ok in zip(cuts, cuts[1:], valid.tolist())
                ]
                more = [pa.array(sums[:, k], pa.int64()) for k in range(len(TOTALS))]
                yield pa.record_batch(
                    [*map(part.column, names), *more, pa.array(written, pa.string())], [*names, *TOTALS, "groups"]
                )

    found = docs.select(*names, text).mapInArrow(run, schema)
    if "_best" not in names:
        return found
    for total, more in (("n_best", "_best"), ("count_sum", "_sum")):
        found = found.withColumn(total, F.col(total) + F.coalesce(more, F.lit(0)))
    return found.drop("_best", "_sum")


def _rare_links(docs: DataFrame, held: Broadcast, path_a: str, path_b: str, text: str) -> DataFrame:
    """How many times each distinct text holds each link that ``held`` lacks: _key, link, times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(path_a, path_b, held.value)
        for batch in batches:
            for part in slices(batch, text, SLICE_TEXT):
                words, sizes, valid = aligner.look_up(texts(part, text))
                _, links, starts = aligner.tables()
                rest, owner = _links_of(words, links, starts)
                row = np.repeat(np.arange(len(sizes)), sizes)[owner]
                rest, row = rest[valid[row]], row[valid[row]]
                span = len(aligner.v.bytes_a) * aligner.width
                each, times = np.unique(row * span + rest, return_counts=True)
                keys = part.column("_key").to_numpy()[each // span]
                yield pa.record_batch([keys, each % span, times], ["_key", "link", "times"])

    keyed = docs.select(F.xxhash64(text).alias("_key"), text)
    each = keyed.mapInArrow(run, "_key long, link long, times long")
    return each.groupBy("_key", "link").agg(F.max("times").alias("times"))


def document_alignment(
    spark: SparkSession, base: str, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model"
) -> DataFrame:
    """How the tokens of two tokenizers align in every document."""
    docs = read_columns(spark, base, "documents", "doc_id", "text")
    found = align_tokens(docs, tokenizer_file(a), tokenizer_file(b))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", *TOTALS, digest.alias("groups_sha256"))
