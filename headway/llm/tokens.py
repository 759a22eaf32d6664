"""Word-wise tokenizing with bounded caches in each Python worker.

A tokenizer that drops white space never merges across it, so a text's ids are the ids
of its white-space separated words in turn. Words repeat, texts don't: looking them up costs
a small part of encoding whole texts. The words that a slice of texts adds are joined and
encoded in a few calls, and cut apart by the bytes their tokens stand for. Words with letters
beyond Western European ones, and special strings, are encoded one by one.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable

import numpy as np

# What a worker keeps at most, in bytes of words and ids with their overhead. Frequent words
# come early and so are kept; after as many misses again the cache starts afresh, which costs
# time only.
CACHE_BYTES, ENTRY_BYTES = 40 << 20, 180
# Longer words are encoded but not kept.
CACHE_WORD_BYTES = 64
# Words joined for one call.
JOINED_WORDS = 2000

# Changing these words' case doesn't change the length of their UTF-8 form.
SIMPLE_WORD = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
# Holds many kinds of words, to compare the cached path with the tokenizer's own.
PROBE = "It's 3 o'clock--we'll see\tÉTÉ, größe!? 'tis <|x|> a1b2 ***'s\nSeñor über 2024."

_caches: dict[str, "WordIds"] = {}


class WordIds:
    """Ids of UTF-8 words as little-endian 32-bit integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(1 + max(vocabulary.values()), np.int64)
        for token, k in vocabulary.items():
            self.sizes[k] = len(token.removesuffix("</w>"))
        self.words: dict[bytes, bytes] = {}
        self.held = self.missed = 0
        if self.texts([PROBE])[0] != self._encode([PROBE])[0]:
            raise ValueError(f"{path} can't be used by the word: it keeps white space or splits words otherwise")

    def _encode(self, many: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(many, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _encode_joined(self, words: list[str]) -> list[bytes]:
        ids = self._encode([" ".join(words)])[0]
        reached = np.cumsum(self.sizes[np.frombuffer(ids, np.uint32)])
        ends = np.cumsum([len(w.encode()) for w in words])
        cuts = np.searchsorted(reached, ends)
        if len(reached) == 0 or reached[-1] != ends[-1] or (reached[cuts] != ends).any():
            return self._encode(words)
        cuts = [0, *(4 * cuts + 4).tolist()]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """The ids of words that the cache lacks; they are kept as far as it has room."""
        simple: list[str] = []
        other: list[str] = []
        for word in dict.fromkeys(words):
            text = word.decode()
            plain = SIMPLE_WORD.fullmatch(text) and not any(s in text for s in self.special)
            (simple if plain else other).append(text)
        ids = self._encode(other)
        for k in range(0, len(simple), JOINED_WORDS):
            ids += self._encode_joined(simple[k : k + JOINED_WORDS])
        found = {w.encode(): i for w, i in zip(other + simple, ids)}
        self._keep(found)
        return found

    def _keep(self, found: dict[bytes, bytes]) -> None:
        size = sum(len(w) + len(i) + ENTRY_BYTES for w, i in found.items() if len(w) <= CACHE_WORD_BYTES)
        self.missed += size
        if self.missed > 2 * CACHE_BYTES:
            self.words.clear()
            self.held = self.missed = 0
        if self.held + size <= CACHE_BYTES:
            self.words.update((w, i) for w, i in found.items() if len(w) <= CACHE_WORD_BYTES)
            self.held += size

    def texts(self, many: list[str]) -> list[bytes]:
        """Ids of whole texts."""
        words = [t.encode().split() for t in many]
        found = [list(map(self.words.get, ws)) for ws in words]
        new = self.encode_words(w for ws, ids in zip(words, found) if None in ids for w, i in zip(ws, ids) if i is None)
        return [
            b"".join([new[w] if i is None else i for w, i in zip(ws, ids)] if None in ids else ids)
            for ws, ids in zip(words, found)
        ]


def word_ids(path: str) -> WordIds:
    """This worker's caches for the tokenizer file at ``path``."""
    if path not in _caches:
        _caches[path] = WordIds(path)
    return _caches[path]
