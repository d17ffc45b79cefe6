"""Periodic runs of words: stretches that repeat one phrase at least four times over, and texts without the repeats.

A run is a stretch of six words or more, at least four times as long as its smallest period, that no neighbouring
word extends. Short periods are found by comparing the text with itself at every small lag. For longer ones, each
scale marks the positions whose hashed phrase is the least within a window. Inside a run these minimizers repeat at the
distance of the period, so pairs of equal ones are the seeds that are extended word by word.

Defined results for odd input: a null text, and one without words, has no runs and an empty collapsed text; repeated
rows get equal answers; texts of any length are searched whole; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventlens.llm.shingles import MIX, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LEAST_WORDS, LEAST_TIMES = 6, 4
# Periods below this are found by direct comparison; the first scale covers those up to twice as long.
FIRST_SCALE = 16
# Words searched at once; longer texts are searched alone.
BLOCK_WORDS = 1 << 20
# A minimizer is a hash and its place in one number; this many bits hold the place.
PLACE_BITS = 30
NEVER = np.uint64(2**64 - 1)
RUNS = "array<struct<start:long,length:long,period:long>>"


def stretches_at_lag(words: np.ndarray, lag: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every stretch, long enough for a run, whose words equal those ``lag`` places on."""
    equal = np.zeros(max(len(words) - lag, 0) + 2, np.int8)
    equal[1:-1] = words[: len(equal) - 2] == words[lag:]
    edges = np.flatnonzero(np.diff(equal))
    starts, lengths = edges[::2], edges[1::2] - edges[::2] + lag
    long_enough = lengths >= max(LEAST_WORDS, LEAST_TIMES * lag)
    return starts[long_enough], lengths[long_enough]


def minimizers(hashes: np.ndarray, window: int, periodic: np.ndarray) -> np.ndarray:
    """Places whose hash is the least, the first of equals, in some ``window`` of places; ``periodic`` places never are."""
    low = np.uint64(PLACE_BITS)
    least = np.where(periodic, NEVER, (hashes >> low << low) | np.arange(len(hashes), dtype=np.uint64))
    width = 1
    while width < window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    chosen = least[np.concatenate([[True], least[1:] != least[:-1]])] if len(least) else least
    return np.unique(chosen[chosen != NEVER] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)


def equal_pairs(places: np.ndarray, hashes: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, lag) of all equal minimizers that are from ``scale`` to twice as many words apart."""
    order = np.lexsort((places, hashes[places]))
    places = places[order]
    keys, first = hashes[places], np.arange(len(places))
    found, lags, step = [], [], 1
    while len(first := first[first + step < len(places)]):
        distance = places[first + step] - places[first]
        near = (keys[first + step] == keys[first]) & (distance < 2 * scale)
        first, distance = first[near], distance[near]
        found.append(places[first[distance >= scale]])
        lags.append(distance[distance >= scale])
        step += 1
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *found]), np.concatenate([none, *lags])


def may_repeat(words: np.ndarray, places: np.ndarray, lags: np.ndarray) -> np.ndarray:
    """Whether words at a few places on one side of each seed repeat, as they do inside a run."""
    sides = []
    for sign in (1, -1):
        same = np.ones(len(places), bool)
        for part in range(1, 7):
            at = places + sign * ((3 * lags // 2 - 1) * part // 6)
            inside = (at >= 0) & (at + lags < len(words))
            at = np.where(inside, at, 0)
            same &= inside & (words[at] == words[np.where(inside, at + lags, 1)])
        sides.append(same)
    return sides[0] | sides[1]


def matching(words: np.ndarray, place: int, lag: int, step: int) -> int:
    """How many words from ``place`` on, in direction ``step``, equal those ``lag`` places after them."""
    count, size = 0, 64
    while True:
        low, high = (place + count, place + count + size) if step > 0 else (place - count - size + 1, place - count + 1)
        low, high = max(low, 0), min(high, len(words) - lag)
        if high <= low:
            return count
        equal = (words[low:high] == words[low + lag : high + lag])[::step]
        if not equal.all():
            return count + int(equal.argmin())
        count, size = count + len(equal), size * 2


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """(start, length, period) of all runs in texts that lie one after the other, in order of start and period.

    ``words`` holds 64-bit word hashes, and a unique one ends each text; ``sizes`` counts it.
    """
    runs: dict[tuple[int, int], int] = {}
    for lag in range(1, FIRST_SCALE):
        for start, length in zip(*(x.tolist() for x in stretches_at_lag(words, lag))):
            # What a shorter period explains is not a run of this one.
            runs.setdefault((start, length), lag)
    # Hashes of phrases of half a scale's length; each scale joins two of the one before.
    hashes, phrase = words, 1
    scale, offset = FIRST_SCALE, np.arange(len(words))
    while len(words):
        long_texts = sizes > LEAST_TIMES * scale
        keep = np.repeat(long_texts, sizes)
        words, hashes, offset, sizes = words[keep], hashes[keep], offset[keep], sizes[long_texts]
        while phrase < scale // 2 and len(words):
            after = np.concatenate([hashes[phrase:], hashes[:phrase]])
            hashes = ((hashes ^ (hashes >> np.uint64(29))) * MIX + after) * MIX
            hashes ^= hashes >> np.uint64(32)
            phrase *= 2
        if len(words) < LEAST_TIMES * scale:
            break
        # Phrases that repeat a much shorter one occur too often to be seeds; every longer period has others.
        depth = np.zeros(len(words) + 1, np.int64)
        for (start, length), period in runs.items():
            if LEAST_TIMES * period <= phrase <= length:
                at = int(np.searchsorted(offset, start))
                if at < len(offset) and offset[at] == start:
                    depth[at] += 1
                    depth[at + length - phrase + 1] -= 1
        places = minimizers(hashes, 2 * scale, np.cumsum(depth)[:-1] > 0)
        seeds, lags = equal_pairs(places, hashes, scale)
        hopeful = may_repeat(words, seeds, lags)
        seeds, lags = seeds[hopeful], lags[hopeful]
        order = np.lexsort((seeds, lags))
        reached, last = -1, 0
        for seed, lag in zip(seeds[order].tolist(), lags[order].tolist()):
            if lag == last and seed < reached:
                continue
            start = seed - matching(words, seed, lag, -1) + 1
            reached, last = seed + matching(words, seed, lag, 1), lag
            if reached - start + lag >= LEAST_TIMES * lag:
                runs.setdefault((int(offset[start]), reached - start + lag), lag)
        scale *= 2
    return np.array(sorted((s, q, n) for (s, n), q in runs.items()), np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def collapse(texts: list[str | None]) -> Iterator[tuple[list[dict[str, int]], str]]:
    """The runs of each text, and its words joined by single spaces without what repeats a run's first period."""
    split = [WORD.findall(t or "") for t in texts]
    sizes = np.array([len(w) + 1 for w in split], np.int64)
    words = np.concatenate([np.append(word_hashes(w), np.uint64(0)) for w in split])
    ends = np.cumsum(sizes)
    # Ends of texts differ from each other and, but for chance, from every word.
    words[ends - 1] = (np.arange(len(ends), dtype=np.uint64) + np.uint64(1)) * MIX
    runs = find_runs(words, sizes)
    owner = np.searchsorted(ends, runs[:, 0], side="right")
    edges = np.searchsorted(owner, np.arange(len(split) + 1))
    for i, found in enumerate(split):
        own = runs[edges[i] : edges[i + 1]] - [ends[i] - sizes[i], 0, 0]
        kept = np.ones(len(found), bool)
        for start, length, period in own.tolist():
            kept[start + period : start + length] = False
        yield ([{"start": s, "length": n, "period": q} for s, n, q in own.tolist()],
               " ".join(found if kept.all() else [w for w, k in zip(found, kept) if k]))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs``; runs are in order of start, then period."""
    schema = T.StructType([docs.schema["doc_id"], *T.DataType.fromDDL(f"runs {RUNS}, collapsed string").fields])
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, low = batch.column(1).to_pylist(), 0
            while low < len(texts):
                high, size = low, 0
                while high < len(texts) and (high == low or size < 4 * BLOCK_WORDS):
                    size += len(texts[high] or "")
                    high += 1
                runs, collapsed = zip(*collapse(texts[low:high]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), pa.array(runs, run_type), pa.array(collapsed, pa.string())],
                                                 names=schema.names)
                low = high

    return docs.select("doc_id", "text").mapInArrow(apply, schema)
