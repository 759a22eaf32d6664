"""Normalised words: lower-case runs of letters and digits.

ASCII letters are lower-cased, every other ASCII character but digits separates words,
and characters beyond ASCII belong to words.
"""

from __future__ import annotations

import re

import numpy as np

NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)
IN_WORD = np.frombuffer(NORMAL, np.uint8) != 32
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

# A word's hash is a polynomial in this odd number, modulo 2**64.
BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]  # of the base, and of its inverse


def words_of(text: str) -> list[bytes]:
    """The text's normalised words in order, as UTF-8."""
    return normalised(text).split()


def normalised(text: str) -> bytes:
    """The text in UTF-8 with lower-case words, and a space for every other character."""
    return text.encode().translate(NORMAL)


def word_spans(text: str) -> list[tuple[int, int]]:
    """Where each word of :func:`words_of` stands in the text, end exclusive."""
    return [m.span() for m in WORD.finditer(text)]


def word_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the ends of :func:`word_spans`, as arrays."""
    codes = np.frombuffer(text.encode(), np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[False, IN_WORD[codes], False].astype(np.int8)))
    if len(codes) > len(text):  # from bytes to code points
        edges = np.r_[0, np.cumsum((codes & 0xC0) != 0x80)][edges]
    return edges[::2], edges[1::2]


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit integers evenly (the finalizer of SplitMix64)."""
    x = x + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word of a normalised text, the same in every process."""
    if len(_powers[0]) < len(text):
        for k, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            factors = np.full(2 * len(text), base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    codes = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[False, codes != 32, False].astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    sums = np.r_[np.uint64(0), np.cumsum(codes * _powers[0][: len(codes)], dtype=np.uint64)]
    return mixed((sums[ends] - sums[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))


def shingles(text: bytes, size: int = 5) -> np.ndarray:
    """A 64-bit hash for each run of ``size`` words of a normalised text.

    Shorter texts are one run, and texts without words have none.
    """
    h = word_hashes(text)
    if not len(h):
        return h
    n = max(1, len(h) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(min(size, len(h))):
        out = out * np.uint64(BASE) + h[k : k + n]
    return mixed(out)
