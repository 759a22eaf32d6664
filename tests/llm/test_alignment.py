"""Token alignment against a plain walk over both tokenizers' tokens. All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from headway.llm import alignment

TEXTS = [
    None,
    "",
    " ",
    "a",
    "two  spaces and  a tail ",
    " \t\nwhite\n  lines\n\nof text  here",
    "Größe café 日本語のテキスト 😀 it's 3.5% <|endoftext|> <s>",
    "a b",
    "a b",
    "the sign ▁ becomes a space",
    "x" * 5000,
    "the same unbelievable words " * 2000,
]


@pytest.fixture(scope="module")
def files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts, files):
    """n_a, n_b, n_groups, n_links, n_best, count_sum and groups of each text, token by token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    letters, found = alignment.byte_letters(), []
    for text in texts:
        sides = []
        code = a.encode(" " + (text or ""), add_special_tokens=False)
        ids = b.encode(text or "")
        pieces = [b.id_to_piece(i) for i in ids]
        as_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, pieces)]
        for side_ids, parts in ((code.ids, [bytes(letters[c] for c in t) for t in code.tokens]), (ids, as_bytes)):
            ends = np.cumsum([len(p) for p in parts]).tolist()
            sides.append((b"".join(parts), list(zip([0, *ends], ends, side_ids))))
        if not text or any(joined != b" " + text.encode() for joined, _ in sides):
            found.append(None)
            continue
        (_, of_a), (_, of_b) = sides
        links, first = [], 0
        for start, end, i in of_a:
            while of_b[first][1] <= start:
                first += 1
            k = first
            while k < len(of_b) and of_b[k][0] < end:
                links.append((i, of_b[k][2]))
                k += 1
        groups, left = [], 0
        for cut in sorted({e for _, e, _ in of_a} & {e for _, e, _ in of_b}):
            groups.append("|".join(",".join(str(i) for s, e, i in side if left <= s < cut) for side in (of_a, of_b)) if len(of_a) < 100 else "")
            left = cut
        found.append((len(of_a), len(of_b), groups, links))
    counts = Counter(link for f in found if f for link in f[3])
    most: dict[int, int] = {}
    for (_, j), n in counts.items():
        most[j] = max(most.get(j, 0), n)
    return [
        (len_a, len_b, len(g), len(ls), sum(counts[x] == most[x[1]] for x in ls), sum(counts[x] for x in ls), ";".join(g))
        for len_a, len_b, g, ls in (f or (0, 0, [], []) for f in found)
    ]


@pytest.mark.parametrize("frequent", [alignment.FREQUENT_PAIRS, 8, 0])
def test_alignment_equals_a_plain_walk(spark, files, frequent):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice(["th", " ", "  ", "\n", "é", "的", "7", "-", "ing"]) for _ in range(30)) for _ in range(60)]
    docs = spark.createDataFrame([(k or None, t, k) for k, t in enumerate(texts)], "doc_id long, text string, n_a long")
    docs = docs.withColumn("at", docs.n_a).repartition(3)
    found = alignment.align_tokens(docs, *files, frequent=frequent)
    assert found.columns == ["doc_id", "at", *alignment.TOTALS, "groups"]
    got = {r["at"]: tuple(r)[2:] for r in found.collect()}
    for k, want in enumerate(plain_alignment(texts, files)):
        assert got[k][:6] == want[:6], texts[k]
        if want[0] < 100:
            assert got[k][6] == want[6], texts[k]


def test_empty_table_and_repeated_rows(spark, files):
    docs = spark.createDataFrame([(1, "one text"), (1, "one text"), (None, "one text")], "doc_id long, text string")
    assert alignment.align_tokens(docs.limit(0), *files).count() == 0
    rows = [tuple(r)[1:] for r in alignment.align_tokens(docs, *files).collect()]
    assert len(rows) == 3 and len(set(rows)) == 1 and rows[0][5] == 3 * rows[0][3]


def test_successors_converge_to_the_last_token_of_each_group():
    # A ends at 2, 5, 6, 9 and B at 3, 4, 6, 9: one group up to 6, another up to 9.
    last = alignment.farthest_overlaps(np.array([2, 5, 6, 9]), np.array([3, 4, 6, 9]))
    assert last.tolist() == [6, 6, 6, 7, 6, 6, 6, 7]


def test_whole_table(spark, data_root, files):
    base = str(data_root / "sf0.001")
    found = alignment.document_alignment(spark, base)
    assert found.columns == ["doc_id", *alignment.TOTALS, "groups_sha256"]
    assert found.count() == spark.read.parquet(f"{base}/documents.parquet").count()


def test_a_full_cache_keeps_frequent_words_and_aligns_others_again(files, monkeypatch):
    rng = random.Random(5)
    slices = [[" ".join(f"{rng.choice('abc')}{rng.randrange(40)} often" for _ in range(30))] for _ in range(12)]
    vocabularies = alignment.Vocabularies(*files)
    counts = (np.array([7]), np.array([1]), np.array([True]))

    def aligned(words):
        monkeypatch.setattr(alignment, "CACHE_WORDS", words)
        aligner, found = alignment.Aligner(vocabularies, counts), []
        for many in slices:
            places, _, _ = aligner.look_up(many)
            totals, links, starts = aligner.tables()
            own = alignment._links_of(places, links, starts)
            found.append((totals[places].tolist(), own[0].tolist(), [aligner.groups[k] for k in places]))
        return found, aligner

    found, small = aligned(20)
    assert found == aligned(10_000)[0]
    assert "often" in small.at and len(small.at) < 60
