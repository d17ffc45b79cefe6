"""Similarity join of texts by the Jaccard similarity of their word shingles, along chosen paths.

Texts with equal shingle sets are joined once. Each set gets a sketch of min-hash tokens. A run picks tokens at
random, so that a set is expected to hold 1 / similarity of them, and splits the sets by the tokens they hold; sets
that share a token land in a bucket together. Large buckets are split again on further tokens. Inside a
bucket, sketches are compared until all that look similar are connected, and inside each connected group the full
sets are compared in the same way; this gives true links that connect every class of similar texts. The links of
each text are then counted over all pairs of its class. Runs are repeated until similar pairs are missed no more often than the wanted recall allows.

Defined results for odd input: a text without words, or null, is linked to nothing; a text shorter
than a shingle is one shingle; rows are told apart by doc_id and text, so rows that repeat both are copies of each
other, and rows without doc_id are joined as well; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.linking import Near, components_of, count_links, describe_texts, link_groups, row_key, set_similarity, verified_links
from eventlens.llm.shingles import shingle_set
from eventlens.session import saved

# Min-hash tokens per set. One byte of each is kept: two sets agree by chance once in 256.
TOKENS = 128
# Buckets over this size are split again, up to MOST_SPLITS times in all.
BUCKET = 256
MOST_SPLITS = 4
# Sketches may underrate a pair by three standard deviations before it is lost.
SLACK = 0.1


def least_hashes(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The min-hash tokens of a set."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[i : i + 4096, None] * factors).min(axis=0))
    return least * np.uint64(0xD6E8FEB86659FD93)


def pick_tokens(paths: np.ndarray, tokens: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Which rows go on along which new paths, from one path and one row of tokens each.

    Whether a token is picked depends on the path and the token alone, so sets that share it go on together.
    """
    mixed = ((tokens + np.arange(TOKENS, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)) ^ paths[:, None]
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    row, token = np.nonzero((mixed >> np.uint64(32)) < np.uint64(2**32 / (similarity * TOKENS)))
    return row, (mixed[row, token] * np.uint64(0x9E3779B97F4A7C15)).astype(np.int64)


def split_again(rows: DataFrame, similarity: float) -> DataFrame:
    """Extend each (path, id, sketch) by the tokens that the path picks from the sketch: (path, id)."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 2048):
                part = batch.slice(i, 2048)
                tokens = np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint8).reshape(-1, TOKENS)
                paths = part.column(0).to_numpy(zero_copy_only=False).astype(np.uint64)
                row, chosen = pick_tokens(paths, tokens.astype(np.uint64) << np.uint64(8), similarity)
                ids = part.column(1).to_numpy(zero_copy_only=False)[row]
                yield pa.RecordBatch.from_arrays([pa.array(chosen), pa.array(ids)], names=["path", "id"])

    return rows.select("path", "id", "sketch").mapInArrow(apply, "path long, id long")


def runs_for(recall: float) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``, even if all its buckets are split most often."""
    together = 1.0
    for _ in range(MOST_SPLITS):
        # Of the tokens that a pair shares, each split picks one on average.
        together = 1 - math.exp(-together)
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def sketch_similarity(similarity: float):
    """Share of equal tokens in two sketches, 0 where it is clearly below ``similarity``."""
    least = (similarity - SLACK) * TOKENS

    def measure(table: pa.Table) -> Near:
        sketches = np.frombuffer(b"".join(table.column("item").to_pylist()), np.uint8).reshape(-1, TOKENS)

        def near(row: int, others: np.ndarray) -> np.ndarray:
            equal = (sketches[others] == sketches[row]).sum(axis=1)
            return np.where(equal >= least, equal / TOKENS, 0.0)

        return near

    return measure


def similar_candidates(sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b, similarity) that connect the similar ``sets(id, sketch, paths)``, found along their paths."""
    paths = sets.select(F.explode("paths").alias("path"), "id")
    sets, buckets = sets.select("id", "sketch"), None
    for split in range(1, MOST_SPLITS + 1):
        sizes = paths.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        shared = saved(paths.join(sizes, "path"))
        ready = shared if split == MOST_SPLITS else shared.where(F.col("n") <= BUCKET)
        buckets = ready if buckets is None else buckets.union(ready)
        large = shared.where(F.col("n") > BUCKET)
        if split == MOST_SPLITS or large.isEmpty():
            break
        paths = saved(split_again(large.join(sets, "id"), similarity))
    members = buckets.select(F.col("path").alias("group_id"), "id", F.lit(TOKENS).alias("bytes"))
    return link_groups(members, sets.withColumnRenamed("sketch", "item"), sketch_similarity(similarity))


def similar_texts(docs: DataFrame, words: int, similarity: float, recall: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """Texts with their component, and the shingles (id, item) of those that may have similar ones."""
    random = np.random.default_rng(seed)
    factors = random.integers(1, 2**63, TOKENS).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    starts = random.integers(1, 2**63, runs_for(recall)).astype(np.uint64)

    def shingle(text: str | None) -> np.ndarray:
        return shingle_set(text, words)

    def describe(found: np.ndarray) -> tuple[bytes, np.ndarray]:
        tokens = least_hashes(found, factors)
        return (tokens >> np.uint64(56)).astype(np.uint8).tobytes(), pick_tokens(starts, tokens[None, :], similarity)[1]

    texts = describe_texts(docs, shingle, describe)
    candidates = similar_candidates(texts.sets.select(F.col("set_id").alias("id"), "sketch", F.col("buckets").alias("paths")), similarity)
    links, items = verified_links(docs, texts, candidates, shingle, similarity)
    return components_of(texts, links), items


def join_similar(docs: DataFrame, words: int = 5, similarity: float = 0.8, recall: float = 0.998, seed: int = 7) -> DataFrame:
    """One row per row of ``docs``: (doc_id, class_id, n_links, linked_to, similarity).

    ``class_id`` is the smallest doc_id among the texts that links connect. ``n_links`` counts all similar texts: those with
    an equal set, and those whose set is similar, for which all sets of a class are compared. ``linked_to`` is one of them,
    the most similar.
    """
    rows, items = similar_texts(docs, words, similarity, recall, seed)
    rows = saved(rows)
    names = rows.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    holders = rows.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("holder"), F.max("doc_id").alias("last"), F.first("component").alias("component"), F.count("*").alias("copies"), F.first("size").alias("size"))
    members = holders.select(F.col("component").alias("group_id"), F.col("set_id").alias("id"), (8 * F.col("size")).alias("bytes"), "copies", F.col("holder").alias("name"))
    counts = count_links(members, items, set_similarity(similarity)).toDF("set_id", "linked", "best_similarity", "best_other")
    holders = holders.drop("component", "size").join(counts, "set_id", "left")
    copy = F.when(F.col("copies") > 1, F.when(F.col("doc_id") > F.col("holder"), F.col("holder")).otherwise(F.col("last")))
    return rows.join(names, "component", "left").join(holders, "set_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("linked", F.lit(0))).cast("long").alias("n_links"),
        F.coalesce(copy, "best_other").alias("linked_to"), F.when(copy.isNotNull(), F.lit(1.0)).otherwise(F.col("best_similarity")).alias("similarity"))


def one_of_each(docs: DataFrame, words: int = 5, similarity: float = 0.8, recall: float = 0.998, seed: int = 7) -> DataFrame:
    """The rows of ``docs``, columns unchanged, without all but one text of each class of similar ones.

    The text with the smallest doc_id stays. Texts without words are similar to nothing; of rows that are equal in
    doc_id and text, one stays.
    """
    rows = similar_texts(docs, words, similarity, recall, seed)[0].where("set_id IS NOT NULL")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    best = rows.groupBy("component").agg(F.min(order)["row_key"].alias("best"))
    others = rows.join(best, "component").where("row_key <> best").select("row_key").distinct()
    key, copy = "_row_key", "_copy"
    marked = docs.withColumn(key, row_key(docs))
    left = marked.join(others.withColumnRenamed("row_key", key), key, "left_anti")
    left = left.withColumn(copy, F.row_number().over(Window.partitionBy(key).orderBy(key)))
    return left.where(F.col(copy) == 1).select(*docs.columns)
