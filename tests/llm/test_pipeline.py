"""The corpus pipeline, stage by stage, on odd rows and on empty tables. All texts and addresses are made up."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the river and a small house with old windows near that quiet road where people walk every morning".split(),
    "de": "der fluss und ein kleines haus mit alten fenstern nahe dieser ruhigen strasse wo leute jeden morgen gehen".split(),
}
ITEM = "which of these seven planets has the longest day and the shortest year of all"


def made_up(lang: str, seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) for _ in range(words))


def documents() -> list[tuple]:
    """Rows of ``documents``: 1 to 12 plain, then odd ones."""
    rows = [(k, made_up(lang, k), lang, "web", 1) for k, lang in enumerate(["en", "de"] * 6, 1)]
    copied = made_up("en", 50, 200)
    return rows + [
        (20, None, "en", None, None),
        (21, "", None, "web", 0),
        (22, "12345 67890 ...", "en", "web", 15),
        (23, copied, "en", "web", 1),
        (24, copied, None, None, None),
        (25, copied + " road", "en", "web", 1),
        (26, made_up("en", 60) + " " + ITEM.upper() + " " + made_up("en", 61), "en", "web", 1),
        (27, made_up("de", 62) + " schreib an jemand@example.org bitte", None, "web", 1),
        (28, made_up("en", 63, 30_000), "en", "web", 1),
        (29, made_up("en", 64), "en", "web", 1),
        (29, made_up("en", 64), "en", "web", 1),  # repeated row
    ]


@pytest.fixture
def folder(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")

    def write(docs: list[tuple], items: list[tuple]) -> str:
        spark.createDataFrame(docs, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write


def test_each_stage_decides_on_odd_rows(spark, folder, tmp_path):
    base = folder(documents(), [(1, ITEM), (2, None), (None, "")])
    docs, left = spark.read.parquet(f"{base}/documents.parquet"), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, base).write.parquet(f"{tmp_path}/stage/{k}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/stage/{k}")
        if k < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == before.columns
            left.append({r.doc_id: r for r in docs.collect()})
    labelled, distinct, clean, redacted = left
    plain = set(range(1, 13))
    assert set(labelled) == plain | {23, 24, 25, 26, 27, 28, 29}
    assert all(labelled[k].lang == lang for k, lang in [(1, "en"), (2, "de"), (24, "en"), (27, "de")])
    assert set(distinct) == plain | {23, 26, 27, 28, 29}
    assert set(clean) == set(distinct) - {26}
    assert set(redacted) == set(clean)
    assert "example.org" not in redacted[27].text and redacted[27].n_chars == len(redacted[27].text)
    assert all(redacted[k].text == clean[k].text for k in set(clean) - {27})

    places = sorted((r.sequence_id, r.offset, r.length, r.doc_id) for r in docs.collect())
    assert {p[3] for p in places} == set(redacted)
    ends: dict[int, int] = {}
    for sequence, offset, length, _ in places:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 2048


def test_empty_tables(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [])).count() == 0
