"""Language identification by rank order of n-grams.

A language's profile ranks its most frequent letter n-grams. A document is ranked the
same way and compared by the out-of-place measure: how far each of its n-grams stands
from its place in the profile, or the most possible if the profile lacks it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.batches import map_text, read_columns, schema_of, texts

# N-grams in a language's profile.
PROFILE_SIZE = 300
LONGEST = 3
UNKNOWN_LANGUAGE = "und"
# An n-gram of up to three letters in one integer; 0 stands for a word's edge.
LETTER_BITS = 21

# Text whose n-grams are held at once, at about a hundred bytes a letter.
BLOCK_LETTERS = 1 << 18
SPACE = re.compile(r"\s")

_letters: list[np.ndarray] = []


def letters_of(text: str) -> np.ndarray:
    """Lower-case letters as code points, with one 0 before, between and after words."""
    if not _letters:
        every = np.array([chr(c).isalpha() for c in range(0x110000)])
        _letters.append(every)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.r_[np.uint32(0), np.where(_letters[0][codes], codes, np.uint32(0)), np.uint32(0)]
    return codes[(codes > 0) | np.r_[True, codes[:-1] > 0]].astype(np.int64)


def ngrams(text: str) -> np.ndarray:
    """Codes of all runs of one to three letters, word edges included (never alone)."""
    one = letters_of(text)
    two = (one[:-1] << LETTER_BITS) | one[1:]
    three = (two[:-1] << LETTER_BITS) | one[2:]
    return np.concatenate([one[one > 0], two, three[one[1:-1] > 0]])


def ngram_blocks(text: str, most: int = BLOCK_LETTERS) -> Iterator[np.ndarray]:
    """:func:`ngrams` of a text in blocks of about ``most`` characters, cut at white space."""
    at = 0
    while at < len(text):
        cut = SPACE.search(text, at + most)
        end = cut.end() if cut else len(text)
        yield ngrams(text[at:end])
        at = end


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each non-null ``lang``, over all rows.

    Null texts hold no n-grams. Ties go to the smaller code. N-grams are summed within
    each batch before the shuffle; only the profiles reach the driver.
    """

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            by_lang: dict[str, list[str]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), texts(batch, "text")):
                by_lang.setdefault(lang, []).append(text)
            parts = [
                (lang, *np.unique(grams, return_counts=True))
                for lang, t in by_lang.items()
                for grams in ngram_blocks("\n".join(t))
            ]
            langs = [lang for lang, codes, _ in parts for _ in range(len(codes))]
            codes, counts = (np.concatenate([np.empty(0, np.int64), *(p[k] for p in parts)]) for k in (1, 2))
            return pa.record_batch([pa.array(langs, pa.string()), codes, counts], ["lang", "gram", "n"])

        return step

    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counts = map_text(labelled, "text", make, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= size)
    profiles: dict[str, list[int]] = {}
    for r in top.orderBy("lang", "place").collect():
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return profiles


class Ranker:
    """Compares texts with the profiles by rank order."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.langs = sorted(profiles)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.most = max(map(len, profiles.values()), default=0)
        self.places = np.full((len(self.langs), len(self.grams)), -1)
        for k, lang in enumerate(self.langs):
            self.places[k, np.searchsorted(self.grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def predict(self, text: str) -> tuple[str, float]:
        """The nearest language and how much nearer it is than the farthest possible, 0 to 1."""
        counts, any_letter = np.zeros(len(self.grams), np.int64), False
        for found in ngram_blocks(text) if self.langs else ():
            any_letter |= len(found) > 0
            at = np.searchsorted(self.grams, found)
            at[at == len(self.grams)] = 0
            counts += np.bincount(at[self.grams[at] == found], minlength=len(self.grams))
        if not any_letter:
            return UNKNOWN_LANGUAGE, 0.0
        ranked = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)][: self.most]
        if not len(ranked):
            return self.langs[0], 0.0
        places = self.places[:, ranked]
        away = np.where(places < 0, self.most, np.abs(places - np.arange(len(ranked)))).sum(axis=1)
        best = int(np.argmin(away))
        return self.langs[best], float(1 - away[best] / (self.most * len(ranked)))


def identify(docs: DataFrame, profiles: dict[str, list[int]], keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from whole texts alone.

    A text that is null or has no letter is ``und`` with score 0. A text with letters but
    no n-gram of any profile gets the first language with score 0; ties go to the first
    in alphabetic order. Columns already named so are replaced, all others, or those in
    ``keep``, pass through.
    """
    docs = docs.drop("lang_pred", "score")
    names = keep or docs.columns

    def make():
        ranker = Ranker(profiles)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [ranker.predict(t) for t in texts(batch, "text")]
            more = [pa.array([x[k] for x in found], kind) for k, kind in enumerate((pa.string(), pa.float64()))]
            return pa.record_batch([*map(batch.column, names), *more], [*names, "lang_pred", "score"])

        return step

    return map_text(docs, "text", make, schema_of(docs.select(*names), "lang_pred string", "score double"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents that profiles are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document, with profiles learnt from the other folds."""
    docs = read_columns(spark, base, "documents", "doc_id", "text", "lang")
    profiles = learn_profiles(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text"), profiles, keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
