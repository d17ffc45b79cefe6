"""Benchmark decontamination: passages of training texts that copy test items, edited or not.

Rare runs of an item's words are its seeds: a passage that shares any of them with an item is held against it,
however many other texts copy the item whole. A run of four words is rare if few different items hold it. Where
it is a common phrase, longer runs around it are tried, up to as many words as a match needs: a passage that
holds such a run copies the item, so it is a seed however common it is. The pairs to compare therefore grow with
the texts and the matches, not with texts times items. A Smith-Waterman alignment of their words scores each
pair. Insertions, deletions and replaced words only lower the score.

Defined results for odd input: null and empty texts match nothing; items without an id or with fewer than four
words are not searched; items of equal text match the same texts; repeated rows give one result; an empty table
on either side gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.shingles import MIX, word_hashes
from eventlens.session import saved

WORD = re.compile(r"\w+")
RUN = 4
# A run that more different items hold is a common phrase.
RARE_ITEMS = 50
# The filter that texts are first held against has this many bits, whatever the number of items.
FILTER_BITS = 24
INVERSE = np.uint64(pow(int(MIX), -1, 1 << 64))


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive word hashes; long runs take no longer than short ones."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(np.full(len(words), MIX)))])
    runs = (sums[length:] - sums[:-length]) * np.cumprod(np.full(len(words) - length + 1, INVERSE))
    return (runs ^ (runs >> np.uint64(32))).astype(np.int64)


def run_lengths(n_words: int, least_score: float) -> list[int]:
    """Lengths of runs to try for an item, each half as long again; the last one is enough for a match."""
    enough, lengths = max(RUN, math.ceil(least_score * n_words)), [RUN]
    while lengths[-1] < enough:
        lengths.append(min(enough, lengths[-1] * 3 // 2))
    return lengths


def item_runs(items: DataFrame, least_score: float) -> DataFrame:
    """(item, length, place, run, enough) for the runs of every text of ``items(item, text)``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = word_hashes(words_of(text))
                lengths = run_lengths(len(words), least_score) if len(words) >= RUN else []
                for length in lengths:
                    runs = run_hashes(words, length)
                    n = len(runs)
                    yield pa.RecordBatch.from_pydict({"item": np.full(n, item), "length": np.full(n, length), "place": np.arange(n), "run": runs,
                                                      "enough": np.full(n, length == lengths[-1])})

    return items.select("item", "text").mapInArrow(apply, "item long, length long, place long, run long, enough boolean")


def rare_runs(runs: DataFrame) -> DataFrame:
    """(item, length, run) for each item's seeds: its rare runs, and those long enough for a match, that hold no shorter one."""
    holders = runs.groupBy("run").agg(F.countDistinct("item").alias("holders"))
    end = F.col("place") + F.col("length")
    inside = Window.partitionBy("item").orderBy(F.desc("place"), "length").rowsBetween(Window.unboundedPreceding, -1)
    rare = runs.join(holders, "run").where(F.col("enough") | (F.col("holders") <= RARE_ITEMS)).withColumn("next_end", F.min(end).over(inside))
    return rare.where(F.col("next_end").isNull() | (F.col("next_end") > end)).select("item", "length", "run").distinct()


def run_filter(runs: DataFrame) -> np.ndarray:
    """A Bloom filter of the runs with two bits each: 2 MB at most."""
    bits = F.explode(F.array(F.col("run"), F.shiftright("run", 32))).alias("bit")
    slots = runs.select(bits).select(F.col("bit").bitwiseAND((1 << FILTER_BITS) - 1).alias("bit"))
    cells = slots.groupBy(F.shiftright("bit", 5).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("bits")).collect()
    table = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    for cell, value in cells:
        table[cell] = value
    return table


def passages(docs: DataFrame, table: np.ndarray, lengths: list[int], reach: int) -> DataFrame:
    """(doc_id, start, words, runs): the stretches of each text within ``reach`` words of a run, of one of ``lengths``, that passes the filter."""
    mask = np.int64((1 << FILTER_BITS) - 1)

    def passing(runs: np.ndarray) -> np.ndarray:
        held = np.ones(len(runs), bool)
        for bit in (runs & mask, (runs >> np.int64(32)) & mask):
            held &= (table[bit >> np.int64(5)] >> (bit & np.int64(31)).astype(np.uint32)) & np.uint32(1) == 1
        return np.flatnonzero(held)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text)
                hashes, hits = word_hashes(words), []
                for length in lengths:
                    if length <= len(words):
                        runs = run_hashes(hashes, length)
                        places = passing(runs)
                        hits.append(np.stack([places, places + length, runs[places]]))
                hits = np.concatenate(hits, axis=1) if hits else np.zeros((3, 0), np.int64)
                if hits.size:
                    hits = hits[:, np.argsort(hits[0], kind="stable")]
                    for starts, ends, runs in np.split(hits, np.flatnonzero(np.diff(hits[0]) > 2 * reach) + 1, axis=1):
                        start = max(0, int(starts[0]) - reach)
                        rows.append((doc_id, start, " ".join(words[start : int(ends.max()) + reach]), np.unique(runs).tolist()))
            columns = list(zip(*rows)) or [[]] * 4
            types = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "start", "words", "runs"])

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(apply, "doc_id long, start long, words string, runs array<long>")


def align(item: np.ndarray, text: np.ndarray) -> float:
    """Smith-Waterman score of two word sequences: 2 for a match, -1 for a mismatch or gap, over the best possible."""
    places, row, best = np.arange(len(text)), np.zeros(len(text) + 1), 0.0
    for word in item:
        reached = np.maximum(np.maximum(row[:-1] + np.where(text == word, 2, -1), row[1:] - 1), 0)
        # A gap in the item costs one per word, so the best earlier cell is a running maximum.
        row[1:] = np.maximum.accumulate(reached + places) - places
        best = max(best, row.max())
    return best / (2 * len(item))


def score_pairs(pairs: DataFrame, least_score: float) -> DataFrame:
    """(doc_id, item, score) of those ``pairs(doc_id, item, words, text)`` that reach ``least_score``."""

    def score(passage: str, item: str) -> float:
        # No alignment scores more than the share of the item's words that the passage holds anywhere.
        words, held = words_of(item), set(passage.split(" "))
        if sum(w in held for w in words) / len(words) < least_score:
            return -1.0
        return align(word_hashes(words), word_hashes(passage.split(" ")))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([score(*pair) for pair in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())], float)
            scored = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores)], names=["doc_id", "item", "score"])
            yield scored.filter(pa.array(scores >= least_score))

    return pairs.select("doc_id", "item", "words", "text").mapInArrow(apply, "doc_id long, item long, score double")


def pairs_to_align(docs: DataFrame, items: DataFrame, least_score: float) -> DataFrame:
    """(doc_id, item, words, text): each passage beside every text of ``items(item, text)`` with which it shares a seed."""
    runs = saved(item_runs(items, least_score))
    reach = runs.agg(F.max(F.col("place") + F.col("length"))).first()[0] or 0
    seeds = saved(rare_runs(runs))
    lengths = sorted(row.length for row in seeds.select("length").distinct().collect())
    found = saved(passages(docs.select("doc_id", "text"), run_filter(seeds), lengths, reach))
    pairs = found.select("doc_id", "start", F.explode("runs").alias("run")).join(seeds, "run").select("doc_id", "start", "item").distinct()
    return pairs.join(found.select("doc_id", "start", "words"), ["doc_id", "start"]).join(items, "item")


def find_contamination(docs: DataFrame, items: DataFrame, least_score: float = 0.5) -> DataFrame:
    """(doc_id, item_id, score) for every text that copies at least ``least_score`` of a test item."""
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), F.xxhash64("text").alias("item"), "text")
    pairs = pairs_to_align(docs, items.select("item", "text").distinct(), least_score)
    found = score_pairs(pairs, least_score).groupBy("doc_id", "item").agg(F.max("score").alias("score"))
    return found.join(items.select("item", "item_id").distinct(), "item").groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def without_contamination(docs: DataFrame, items: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs``, columns unchanged, whose text copies no test item.

    Each row is judged by its own text, also where rows share a doc_id or have none.
    """
    key = F.xxhash64("doc_id", "text")
    found = find_contamination(docs.select(key.alias("doc_id"), "text"), items, least_score)
    return docs.withColumn("_key", key).join(found.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select(*docs.columns)
