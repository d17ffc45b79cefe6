"""Near-duplicate texts: banded min-hash candidates, checked in batches of their signatures and then exactly.

A text's set of word shingles has a signature of min-hashes. Sets that agree in all rows of a band are
candidates. Their signatures are compared batch by batch, and after each batch the posterior of their similarity
decides: a pair whose chance of reaching the wanted similarity is below ``MISS`` is dropped, the others go on. What
survives all batches is connected into groups, in which whole sets are compared.

Defined results for odd input: a text without words, or null, has no shingles and is linked to nothing; one shorter than
a shingle is one shingle; equal rows are duplicates of each other; rows without doc_id are compared as well and
take the smallest doc_id of their component, null if it has none; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.linking import Near, components_of, describe_texts, link_groups, verified_links
from eventlens.llm.shingles import rolling, word_hashes
from eventlens.session import saved

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
# One byte of each min-hash is kept, so unequal ones agree once in 256.
HASHES = 256
BATCH = 32
# Pairs at the threshold share no band once in 100,000.
BANDS, BAND_ROWS = 30, 5
MISS = 1e-4


def shingles_of(text: str | None, words: int) -> np.ndarray:
    """The sorted set of runs of ``words`` words, A to Z in lower case; a shorter text is one run."""
    found = WORD.findall((text or "").translate(LOWER))
    return np.unique(rolling(word_hashes(found), min(words, len(found)))) if found else np.zeros(0, np.uint64)


def least_matches(similarity: float, miss: float = MISS) -> np.ndarray:
    """For each batch, the fewest equal hashes so far with which a pair may still be similar.

    With any similarity equally likely beforehand, the posterior after m of n equal hashes is proportional to
    p^m (1 - p)^(n - m), where p is the chance that one byte agrees.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    p = grid + (1 - grid) / 256
    least = []
    for n in range(BATCH, HASHES + 1, BATCH):
        matches = np.arange(n + 1)[:, None]
        density = np.exp(matches * np.log(p) + (n - matches) * np.log1p(-p) - n * np.log(0.9))
        above = density[:, grid >= similarity].sum(axis=1) / density.sum(axis=1)
        least.append(int(np.argmax(above >= miss)))
    return np.array(least)


def sequential_similarity(similarity: float) -> Callable[[pa.Table], Near]:
    """Estimated similarity of signatures, 0 for pairs that some batch of hashes ruled out."""
    least = least_matches(similarity)

    def measure(table: pa.Table) -> Near:
        signatures = np.frombuffer(b"".join(table.column("item").to_pylist()), np.uint8).reshape(-1, HASHES)

        def near(row: int, others: np.ndarray) -> np.ndarray:
            alive, matches = np.arange(len(others)), np.zeros(len(others), np.int64)
            for batch, enough in enumerate(least):
                part = slice(batch * BATCH, (batch + 1) * BATCH)
                matches[alive] += (signatures[others[alive], part] == signatures[row, part]).sum(axis=1)
                alive = alive[matches[alive] >= enough]
            likeness = np.zeros(len(others))
            likeness[alive] = matches[alive] / HASHES
            return likeness

        return near

    return measure


def find_near_duplicates(docs: DataFrame, words: int = 4, similarity: float = 0.8, seed: int = 7) -> DataFrame:
    """One row per row of ``docs``: (doc_id, n_shingles, component_id).

    ``component_id`` is the smallest doc_id that links lead to, where a link joins two texts of at least the
    given Jaccard similarity of their shingle sets.
    """
    random = np.random.default_rng(seed)
    factors = random.integers(1, 2**63, HASHES).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    mixers = random.integers(1, 2**63, (BANDS, BAND_ROWS)).astype(np.uint64) * np.uint64(2) + np.uint64(1)

    def shingle(text: str | None) -> np.ndarray:
        return shingles_of(text, words)

    def describe(found: np.ndarray) -> tuple[bytes, np.ndarray]:
        least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
        for i in range(0, len(found), 2048):
            least = np.minimum(least, (found[i : i + 2048, None] * factors).min(axis=0))
        least ^= least >> np.uint64(31)
        bands = (least[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS) * mixers).sum(axis=1, dtype=np.uint64)
        return (least * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(56)).astype(np.uint8).tobytes(), bands.astype(np.int64)

    texts = describe_texts(docs, shingle, describe)
    members = texts.sets.select(F.explode("buckets").alias("group_id"), F.col("set_id").alias("id"), F.lit(HASHES).alias("bytes"))
    signatures = texts.sets.select(F.col("set_id").alias("id"), F.col("sketch").alias("item"))
    candidates = link_groups(members, signatures, sequential_similarity(similarity))
    rows = saved(components_of(texts, verified_links(docs, texts, candidates, shingle, similarity)[0]))
    names = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(names, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
