"""Divergence between sources against counting term by term. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from headway.llm import divergence

DOCS = "text string, lang string, source string, value long"
RESULT = ["lang", "source", "part", "item", "value", "rank"]


def plain_divergence(rows, least_docs, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in (tuple(x or "" for x in r[:3]) for r in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        sources = sorted(s for own, s in counts if own == lang)
        groups = {s: counts[lang, s] for s in sources}
        groups[None] = sum(groups.values(), Counter())
        share = {}
        for s, own in groups.items():
            total = sum(own[t] for t in kept)
            share[s] = {t: 1 + 10**9 * (own[t] + 5) // (total + 5 * len(kept)) for t in kept}
        for s in sources:
            pairs = [(o, sum(abs(share[s][t] - share[o][t]) for t in kept)) for o in sources if o != s]
            above = [(t, share[s][t] - share[None][t]) for t in kept if groups[s][t] and share[s][t] > share[None][t]]
            for part, found, most in (("pair", pairs, None), ("term", above, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(found[:most])]
    return sorted(out)


def made_up_rows():
    rng = random.Random(5)
    words = ["The", "of", "été", "日本", "Ärger", "Zoo", "zoo", *(f"{a}{b}" for a in "abcdefgh" for b in "xyzuvw")]
    weights = [1 / (k + 1) for k in range(len(words))]
    rows = [(" ".join(rng.choices(words, weights, k=rng.randrange(40))), lang, source, 1) for lang in ("en", "fr", None) for source in ("a", "b", "é", None, "hot", "hot", "hot") for _ in range(12)]
    rows += [(None, "en", "silent", 1), ("", "de", "empty", 1), ("12 3!", "de", "signs", 1), ("rare", "de", None, 1)]
    return rows + [("the " * 50_000, "en", "long", 1)] + [("of the copies", "fr", "b", 1)] * 40


@pytest.mark.parametrize("sizes", [None, (7, 2)])
def test_divergence_equals_plain_counting(spark, monkeypatch, sizes):
    if sizes:  # many small blocks
        for name, size in zip(("TERM_BLOCK", "SOURCE_BLOCK"), sizes):
            monkeypatch.setattr(divergence, name, size)
    rows = made_up_rows()
    found = divergence.source_divergence(spark.createDataFrame(rows, DOCS).repartition(5), least_docs=6, top=9)
    assert found.columns == RESULT
    assert sorted(map(tuple, found.collect())) == plain_divergence(rows, 6, 9)


@pytest.mark.parametrize("columns", [divergence.MOST_COLUMNS, 40])
def test_blocks_of_products_are_exact(monkeypatch, columns):
    monkeypatch.setattr(divergence, "MOST_COLUMNS", columns)
    prices = np.random.default_rng(1).integers(1, 10**9 + 1, (300, 5)) // 10**7 + 1
    want = np.abs(prices[:, :3, None] - prices[:, None, 3:]).sum(axis=0)
    assert (divergence.distances(prices[:, :3], prices[:, 3:]) == want).all()


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).count() == 0


def test_whole_table(spark, data_root):
    base = str(data_root / "odd")
    rows = spark.read.parquet(f"{base}/documents.parquet").select("text", "lang", "source").collect()
    got = divergence.document_divergence(spark, base).collect()
    assert sorted(map(tuple, got)) == plain_divergence(rows, 30, 50)
