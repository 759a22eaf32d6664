"""The corpus operators against brute-force versions, round trips and odd rows. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from headway.llm import (
    archives,
    decontamination,
    html_text,
    language_id,
    near_duplicates,
    nearest,
    packing,
    token_counts,
)
from headway.llm.words import  word_places, word_spans, words_of

DOCS = "doc_id long, text string, lang string, n_words int, found string, spans string"


def sentence(rng: random.Random, n: int, first: int = 0) -> str:
    return " ".join(f"w{first + rng.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and repeated rows, a long text, and columns named like the results."""
    rows = [(1, None), (2, ""), (3, "Ünï <|endoftext|> it's 3.5!́"), (3, "Ünï <|endoftext|> it's 3.5!́"), (None, "a b")]
    rows += [(4, "x" * 30_000), (5, "word " * 30_000), (6, "\t\n ")]
    return spark.createDataFrame([(i, t, None, 7, "f", "s") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def library_ids(path: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_token_counts_are_those_of_the_library(odd, tokenizer):
    got = Counter(map(tuple, token_counts.count_tokens(odd, tokenizer).collect()))
    want = Counter((r.doc_id, len((r.text or "").encode()), len(library_ids(tokenizer, r.text))) for r in odd.collect())
    assert got == want
    assert token_counts.count_tokens(odd.limit(0), tokenizer).count() == 0


def test_pieces_hold_the_documents_ids_and_fill_sequences(odd, tokenizer):
    pieces = packing.tokenize_pieces(odd, tokenizer, 2048)
    got = defaultdict(list)
    for r in sorted(pieces.where("doc_id in (1, 2, 4, 5)").collect(), key=lambda r: r.piece):
        assert r.start == len(got[r.doc_id]) and r.length <= 2048
        got[r.doc_id] += np.frombuffer(r.token_ids, "<u4").tolist()
    for r in odd.where("doc_id in (1, 2, 4, 5)").collect():
        assert got[r.doc_id] == [*library_ids(tokenizer, r.text), 0]
    placed = packing.pack(pieces.drop("token_ids")).collect()
    assert len(placed) == pieces.count()
    ends = defaultdict(int)
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048
    assert packing.pack(pieces.drop("token_ids").limit(0)).count() == 0


def test_packing_plan_places_every_piece_once_and_wastes_little():
    for seed in range(100):
        rng = random.Random(seed)
        histogram = {rng.randint(1, 2048): rng.choice([1, 2, 7, 500]) for _ in range(rng.randint(1, 60))}
        used, seen = defaultdict(list), Counter()
        for length, first, until, each, sequence, place in packing.plan_slots(histogram):
            for rank in range(first, until):
                k = rank - first
                used[sequence + k // each].append((place + k % each * length, length))
                seen[length, rank] += 1
        assert set(seen.values()) == {1} and len(seen) == sum(histogram.values())
        for parts in used.values():
            at = 0
            for offset, length in sorted(parts):
                assert offset == at
                at += length
            assert at <= 2048
        more_than_half = sum(c for n, c in histogram.items() if n > 1024)
        tokens = sum(n * c for n, c in histogram.items())
        assert len(used) <= 1.5 * max(more_than_half, tokens / 2048) + 1


def test_neighbours_reach_nine_in_ten_of_the_exact_ones(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(2000, 32))
    x[7], x[8] = x[100], x[100]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    rows += [(3000, None), (3050, [0.0] * 32), (3100, [float("nan")] * 32), (3150, [1.0]), (None, x[0].tolist())]
    vectors = nearest.usable(spark.createDataFrame(rows, "id long, vector array<double>"), "id", "vector")
    got = defaultdict(dict)
    for r in nearest.nearest_neighbours(vectors.where("id % 50 = 0"), vectors).collect():
        got[r.query_id][r["rank"]] = (r.vec_id, r.score)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = 0
    for q in range(0, 2000, 50):
        score = unit[q] @ unit.T
        best = [k for k in sorted(range(2000), key=lambda k: (-round(score[k], 12), k)) if k != q][:5]
        assert sorted(got[q]) == [1, 2, 3, 4, 5]
        assert all(abs(s - score[k]) < 1e-12 for k, s in got[q].values())
        found += len({k for k, _ in got[q].values()} & set(best))
    assert len(got) == 40 and found >= 0.9 * 200
    assert [got[100][r][0] for r in (1, 2)] == [7, 8]


def test_neighbours_are_all_found_among_few_vectors_and_repeated_ids(spark):
    rng = np.random.default_rng(6)
    kind = "id long, vector array<double>"
    few = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rng.normal(size=(6, 64)))], kind)
    assert nearest.nearest_neighbours(few, few).count() == 30
    x = rng.normal(size=16)
    rows = [(0, x), *((1, x + 0.01 * rng.normal(size=16)) for _ in range(5)), *((k, x + 0.1 * rng.normal(size=16)) for k in range(2, 9))]
    near = spark.createDataFrame([(k, v.tolist()) for k, v in rows], kind)
    found = nearest.nearest_neighbours(near.where("id = 0"), near).orderBy("rank").collect()
    assert len({r.vec_id for r in found}) == 5 and found[0].vec_id == 1


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(k, f"http://a.example/{k}", f"<p>page {k % 40} " + "text " * (k % 40)) for k in range(200)]
    pages += [(200, None, None), (201, "http://a.example/\n", ""), (None, "u", "alone"), (5, "again", pages[5][2])]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archives"
    written = archives.write_archives(df, folder).checkpoint()
    rows = archives.read_archives(written, folder).collect()
    first = {}
    for k, _, html in pages:
        if k is not None:
            first[html or ""] = min(k, first.get(html or "", k))
    assert Counter(r.page_id for r in rows) == Counter(p[0] for p in pages)
    texts = {k: html or "" for k, _, html in pages}
    for r in rows:
        text = texts[r.page_id]
        lead = first.get(text)
        assert (r.payload_bytes, r.payload_digest) == (len(text), archives.digest_of(text.encode()))
        assert (r.record_type, r.refers_to) == (("response", None) if r.page_id == lead else ("revisit", lead))
        assert (r.payload is None) if r.refers_to is not None else (bytes(r.payload) == text.encode())
    assert archives.write_archives(df.limit(0), folder).count() == 0


# The patterns as written, for comparison with the linear-time search.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_signature_agreement_is_the_weighted_similarity():
    rng = np.random.default_rng(1)
    h = rng.integers(1, 2**62, 90).astype(np.uint64)
    one, two = rng.integers(1, 12, 60), rng.integers(1, 12, 60)
    a, b = near_duplicates.signatures([(h[:60], one), (h[30:], two)], 20_000)
    both = np.minimum(one[30:], two[:30]).sum()
    assert abs((a == b).mean() - both / (one.sum() + two.sum() - both)) < 0.015


def bag(text: str | None) -> Counter:
    w = words_of(text or "")
    return Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4) if w else 0))


def test_classes_are_the_components_of_all_similar_pairs(spark, monkeypatch):
    rng = random.Random(8)
    texts = [sentence(rng, 60) for _ in range(25)]
    for k in range(120):  # chains of edited copies, with similarities around the threshold
        w = rng.choice(texts).split()
        for _ in range(rng.randrange(4)):
            w[rng.randrange(len(w))] = f"new{k}"
        texts.append(" ".join(w))
    rows = list(enumerate([*texts, None, "", "!!", "one two", "One, two", texts[0].upper()]))
    bags, root = [bag(t) for _, t in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = (bags[i] & bags[j]).total()
            if both and both >= 0.8 * (bags[i].total() + bags[j].total() - both):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 20)  # so that groups are compared in blocks
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert got == dict(enumerate(root))
    kept = near_duplicates.keep_first(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(root))


def test_rows_that_share_an_id_but_not_a_text_are_kept(spark, odd):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "g h i j k l"), (1, "a b c d e f"), (None, "m n o p q")], "doc_id long, text string")
    assert Counter(r.text for r in near_duplicates.keep_first(docs).collect()) == Counter(["a b c d e f", "g h i j k l", "m n o p q"])
    assert near_duplicates.duplicate_classes(odd).count() == odd.count()
    assert near_duplicates.duplicate_classes(odd.limit(0)).count() == 0


def test_places_of_words_are_code_points():
    for text in ("", "..", "a", " Ab, \u00e7\u2014d 1\n", "\U0001f600 x\u00e9"):
        assert list(zip(*(k.tolist() for k in word_places(text)))) == word_spans(text)


def test_main_text_leaves_page_furniture_out(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies on this site.</div><article><h1>A &amp; B</h1><p>First <b>bold</b>
    text.<aside>See also</aside><p>Ok.<form><p>Sign up now</form></article><section id="comments"><p>Nice!</section>
    <footer>&copy; X</footer><script>var a = "</p>";</script></body></html>"""
    assert html_text.main_text(page) == "A & B\nFirst bold text.\nOk."
    plain = '<ul class=menu><li><a>One</a></ul><div><p>' + "Some plain words of text. " * 4 + '<p>End.</div><div class="comments">Me too</div>'
    assert html_text.main_text(plain) == ("Some plain words of text. " * 4).strip() + "\nEnd."
    df = spark.createDataFrame([(1, None, "t"), (2, "", "t"), (3, "<p <b \"" * 500, "t")], "page_id long, html string, text string")
    assert [r.text for r in html_text.extract_text(df).orderBy("page_id").collect()][:2] == ["", ""]


def test_main_text_keeps_headers_and_wrappers_of_articles():
    article = '<article><header class="entry-header"><h1>Title</h1></header><p>Text.</article>'
    wrappers = ('<div class="content has-sidebar">', '<div class="widget">', "<form>")
    assert [html_text.main_text(w + article) for w in wrappers] == ["Title\nText."] * 3
    assert html_text.main_text('<div class="site-footer">' + "Some words. " * 9 + "</div>") == ""


def test_main_text_keeps_linked_lines_within_it():
    lines = ["Title", "Some plain words of text. " * 3 + "End.", "One", "Two", "Three", "Four", "More plain words."]
    title, first, *links, more = lines
    body = f"<h1><a href=x>{title}</a></h1><p>{first}<ul>" + "".join(f"<li><a href=x>{k}</a>" for k in links) + f"</ul><p>{more}"
    assert html_text.main_text(f"<article>{body}</article>") == html_text.main_text(body) == "\n".join(lines)


def test_main_text_ends_before_closing_links_and_legal_lines():
    first, second = "Some plain words of text here. " * 4 + "End.", "More of the story follows now. " * 3 + "End."
    links = "<ul><li><a href=a>One</a><li><a href=b>Two</a><li><a href=c>Three</a></ul>"
    page = f"{links}<div>{first}</div><div>{second}</div>{links}<div>© 2024 Example Ltd.</div>"
    assert html_text.main_text(page) == f"{first}\n{second}"
    # A one-line teaser in an article element doesn't outweigh the body.
    page = f"<article>A teaser.</article>{links}<div><p>{first}<p>{second}</div>"
    assert html_text.main_text(page).endswith(f"{first}\n{second}")
    assert html_text.main_text(f"<div>{second}</div><main><p>{first}</main>") == first


def test_main_text_of_short_pages_is_kept():
    assert html_text.main_text("<ul><li><a href=x>Home</a></ul><h1>Short</h1><p>A few words.") == "Short\nA few words."


@pytest.mark.parametrize("part_bytes", [1 << 20, 200])
def test_benchmark_windows_match_brute_force(spark, odd, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", part_bytes)  # small: several automata
    rng = random.Random(6)
    few = [f"v{k}" for k in range(4)]
    items = [(k, " ".join(rng.choices(few, k=rng.choice([3, 10, 12])))) for k in range(12)] + [(90, None), (91, "!?"), (None, "v0 v1 v0 v1 v0")]
    docs = [(k, ", ".join(rng.choices([*few, "V0", "x"], k=150))) for k in range(30)]
    windows = defaultdict(set)
    for item, text in items:
        w = words_of(text or "")
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(item)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    for r in found.collect():
        w, hit, owners = words_of(r.text), set(), set()
        for pattern, of in windows.items():
            for k in range(len(w) - len(pattern) + 1):
                if tuple(w[k : k + len(pattern)]) == pattern:
                    hit |= set(range(k, k + len(pattern)))
                    owners |= of
        assert (r.found.n_words, r.found.n_hit, r.found["items"]) == (len(w), len(hit), sorted(owners - {None}))
        assert sum(len(words_of(r.text[s.start : s.end])) for s in r.found.spans) == len(hit)
    assert decontamination.find_benchmark(odd, benchmark.limit(0)).where("found.n_hit > 0").count() == 0


def test_language_profiles_predict_held_out_texts(spark, data_root, odd):
    got = language_id.document_languages(spark, f"{data_root}/sf0.01")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = got.where("held_out").join(truth, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    found = language_id.identify(odd, {"en": language_id.ngrams("a word").tolist()}).collect()
    assert {(r.doc_id, r.lang_pred) for r in found if r.doc_id in (1, 2, 5, 6)} == {(1, "und"), (2, "und"), (5, "en"), (6, "und")}
    assert all(0 <= r.score <= 1 for r in found)


def test_overlap_digest_of_clean_documents(spark, data_root):
    rows = decontamination.benchmark_overlap(spark, f"{data_root}/sf0.001").where("n_items = 0").collect()
    assert {r.items_sha256 for r in rows} == {hashlib.sha256(b"").hexdigest()}
