"""Hashed word shingles of whole texts."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive word hashes."""
    runs = np.zeros(len(hashes) - length + 1, np.uint64)
    for k in range(length):
        runs = (runs ^ (runs >> np.uint64(29))) * MIX + hashes[k : k + len(runs)]
    return runs ^ (runs >> np.uint64(32))


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """The sorted set of a text's shingles of lower-case words; a shorter text is one shingle, no words none."""
    words = (text or "").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    return np.unique(rolling(word_hashes(words), min(length, len(words))))
