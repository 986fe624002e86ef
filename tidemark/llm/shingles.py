"""Hashes of the word shingles of many texts at once, in numpy."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
# Odd 64-bit constants: the base of the words' polynomial and a mixing factor.
_BASE = 0x9E3779B97F4A7C15
_MIX = 0xD6E8FEB86659FD93
# Bytes that end a word, and the table that lower-cases A to Z.
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_powers = np.ones(1, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_MIX)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(_BASE)
    return x ^ (x >> np.uint64(32))


def _base_powers(n: int) -> np.ndarray:
    """The base to the powers 0 to n - 1, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        factors = np.full(1 << n.bit_length(), _BASE, np.uint64)
        factors[0] = 1
        _powers = np.cumprod(factors, dtype=np.uint64)
    return _powers


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word of a text, in order; A-Z count as a-z."""
    raw = _LOWER[np.frombuffer(text, np.uint8)]
    edge = np.flatnonzero(np.diff(_IS_SPACE[raw], prepend=True, append=True))
    if not len(edge):
        return np.zeros(0, np.uint64)
    length = edge[1::2] - edge[::2]
    first = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(first, length)
    letters = raw[~_IS_SPACE[raw]].astype(np.uint64) + np.uint64(1)
    return _mixed(np.add.reduceat(letters * _base_powers(int(length.max()))[place], first))


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of a text as ascending 64-bit hashes.

    A text of fewer words than a shingle has is one shingle; a text without
    words, or none, has no shingles.
    """
    words = word_hashes((text or "").encode())
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        joined = _mixed(joined * np.uint64(_BASE) + words[i : len(words) - width + 1 + i])
    # For sets of this size np.unique takes several times as long.
    joined.sort()
    is_new = np.ones(len(joined), bool)
    is_new[1:] = joined[1:] != joined[:-1]
    return joined[is_new]
