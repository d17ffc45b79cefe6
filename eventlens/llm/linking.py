"""Links that connect the similar rows of groups, found without comparing all pairs of a group.

In each group a few pivots are compared with every row. Rows that end up connected need no further
comparison with each other, so only the others are held against the whole group. No two rows that links
connect are told apart by this, and a group of near copies costs a few comparisons per row, not one per pair.

A group over the size limit is dealt into blocks that share some pivots. Rows that stay outside its largest
connected part are then taken to every block, where they meet the rows that lie there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.session import saved

# Rows compared with a whole group first: some as they come, then as many of the most central ones.
PIVOTS = 8
# The most rows of a group that one task compares, and the bytes that they may take together.
BLOCK_ROWS = 4096
BLOCK_BYTES = 32 << 20
LINKS = "a long, b long, similarity double"

# near(row, others): the similarity of one row of a table to others of it, 0 where it is too low.
Near = Callable[[int, np.ndarray], np.ndarray]


def by_group(rows: DataFrame, keys: list[str], compare: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``compare`` to runs of whole groups of ``keys``, many small groups at a time."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            last = batch.num_rows - 1
            changes = np.zeros(last, bool)
            for key in keys:
                values = batch.column(key).to_numpy(zero_copy_only=False)
                changes |= values[1:] != values[:-1]
            # All but the last group of the batch is complete; that one may go on in the next.
            cut = int(np.flatnonzero(changes)[-1]) + 1 if changes.any() else 0
            fresh = waiting and any(waiting[-1].column(k)[-1] != batch.column(k)[0] for k in keys)
            if waiting and (cut or fresh):
                yield compare(pa.Table.from_batches([*waiting, batch.slice(0, 0 if fresh else cut)]))
                waiting, cut, batch = [], (cut if fresh else 0), (batch if fresh else batch.slice(cut))
            if cut:
                yield compare(pa.Table.from_batches([batch.slice(0, cut)]))
            waiting.append(batch.slice(cut))
        if waiting:
            yield compare(pa.Table.from_batches(waiting))

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(apply, schema)


def group_edges(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Where each group of the sorted ``table`` starts, and its end."""
    changes = np.zeros(table.num_rows + 1, bool)
    changes[[0, -1]] = True
    for key in keys:
        values = table.column(key).to_numpy()
        changes[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(changes)


def spanning_links(waiting: np.ndarray, others: np.ndarray, near: Near, pivots: int = PIVOTS) -> list[tuple[int, int, float]]:
    """Links (row, other, similarity) that connect all that is similar between ``waiting`` rows and ``others``.

    Each link joins two parts that were apart, so there are fewer links than rows. With ``pivots`` the waiting rows
    are the others themselves, and those that pivots connect are not compared with each other.
    """
    rows = np.union1d(waiting, others)
    label, at = np.arange(len(rows)), np.searchsorted(rows, others)
    links: list[tuple[int, int, float]] = []

    def compare(row: int) -> np.ndarray:
        likeness = near(row, others)
        own = label[np.searchsorted(rows, row)]
        hits = np.flatnonzero(likeness)
        parts, first = np.unique(label[at[hits]], return_index=True)
        for part, hit in zip(parts, hits[first]):
            if part != own:
                links.append((int(row), int(others[hit]), float(likeness[hit])))
        if len(links) and len(parts):
            label[np.isin(label, parts)] = own
        return likeness

    if not pivots:
        for row in waiting:
            compare(row)
        return links
    if len(waiting) <= 2 * pivots:
        main = waiting[0]
        compare(main)
    else:
        central = np.sum([compare(row) for row in waiting[:pivots]], axis=0)
        for row in waiting[np.argsort(-central, kind="stable")[:pivots]]:
            compare(row)
        main = rows[np.argmax(label == np.bincount(label).argmax())]
    for row in waiting:
        if label[np.searchsorted(rows, row)] != label[np.searchsorted(rows, main)]:
            compare(row)
    return links


def block_counts(members: DataFrame, limit: int) -> DataFrame:
    """(group_id, n, blocks): the rows of each group of two or more, and how many blocks they are dealt into."""
    sizes = members.groupBy("group_id").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes")).where("n > 1")
    blocks = F.greatest(F.ceil(F.col("n") / limit), F.ceil(F.col("bytes") / BLOCK_BYTES)).cast("int")
    return saved(sizes.select("group_id", "n", blocks.alias("blocks")))


def link_groups(members: DataFrame, items: DataFrame, measure: Callable[[pa.Table], Near], block_rows: int | None = None) -> DataFrame:
    """Links (a, b, similarity) that connect the similar rows of each group of ``members(group_id, id, bytes)``.

    ``items(id, item)`` is what rows are compared by, ``bytes`` the size of an item, and ``measure`` prepares a table
    of them. An id may be in several groups, once in each.
    """
    keys = ["group_id", "block"]
    sizes = block_counts(members, block_rows or BLOCK_ROWS)
    rows = members.drop("bytes").join(sizes, "group_id")
    home = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    # About PIVOTS rows of a dealt group are in all of its blocks and tie them together.
    shared = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("id", F.lit(1)), F.col("n")) < PIVOTS)
    dealt = rows.withColumn("block", F.explode(F.when(shared, every).otherwise(F.array(home)))).join(items, "id")

    def all_rows(table: pa.Table) -> pa.RecordBatch:
        near, edges = measure(table), group_edges(table, keys)
        links = []
        for start, end in zip(edges[:-1], edges[1:]):
            if end - start > 1:
                links += spanning_links(np.arange(start, end), np.arange(start, end), near)
        return as_links(table, links)

    first = by_group(dealt.select(*keys, "id", "item"), keys, all_rows, LINKS)
    if sizes.where("blocks > 1").isEmpty():
        return first
    first = saved(first)
    parts = connected_components(first.select("a", "b"))
    large_rows = rows.where("blocks > 1").join(parts, "id", "left").withColumn("part", F.coalesce("component", "id"))
    main = large_rows.groupBy("group_id", "part").agg(F.count("*").alias("n")).groupBy("group_id").agg(F.max_by("part", F.struct("n", "part")).alias("main"))
    marked = large_rows.join(main, "group_id").withColumn("home", home).withColumn("outside", F.col("part") != F.col("main"))
    marked = marked.withColumn("block", F.explode(F.when(F.col("outside"), every).otherwise(F.array("home")))).join(items, "id")

    def outside_rows(table: pa.Table) -> pa.RecordBatch:
        near, edges = measure(table), group_edges(table, keys)
        outside, here = table.column("outside").to_numpy(), table.column("home").to_numpy() == table.column("block").to_numpy()
        links = []
        for start, end in zip(edges[:-1], edges[1:]):
            waiting, others = start + np.flatnonzero(outside[start:end]), start + np.flatnonzero(here[start:end])
            if len(waiting) and len(others):
                links += spanning_links(waiting, others, near, pivots=0)
        return as_links(table, links)

    return first.union(by_group(marked.select(*keys, "id", "item", "outside", "home"), keys, outside_rows, LINKS))


def count_links(members: DataFrame, items: DataFrame, measure: Callable[[pa.Table], Near]) -> DataFrame:
    """(id, linked, similarity, other) of each row that has similar ones in its group, by comparing all pairs.

    ``members(group_id, id, bytes, copies, name)`` has each id once. ``linked`` adds up the ``copies`` of all similar rows, and
    ``other`` is the ``name`` of the most similar one, the greatest of equals. The pairs are counted where they are found, and
    those of a large group are dealt by pairs of blocks, so that a task holds two blocks at most.
    """
    keys, unnamed = ["group_id", "low", "high"], np.iinfo(np.int64).min
    home, block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = members.drop("bytes").join(block_counts(members, BLOCK_ROWS), "group_id").withColumn("home", home).withColumn("block", block)
    rows = rows.select("group_id", F.least("home", "block").alias("low"), F.greatest("home", "block").alias("high"), "home", "id",
                       "copies", F.coalesce("name", F.lit(unnamed)).alias("name")).join(items, "id")

    def all_pairs(table: pa.Table) -> pa.RecordBatch:
        near, edges = measure(table), group_edges(table, keys)
        ids, low, high, home, copies, name = (table.column(c).to_numpy() for c in ("id", "low", "high", "home", "copies", "name"))
        linked, best, other = np.zeros(len(ids), np.int64), np.zeros(len(ids)), np.full(len(ids), unnamed)

        def note(row: int | np.ndarray, likeness: float | np.ndarray, names: int | np.ndarray) -> None:
            better = (likeness > best[row]) | ((likeness == best[row]) & (names > other[row]))
            best[row], other[row] = np.where(better, likeness, best[row]), np.where(better, names, other[row])

        for start, end in zip(edges[:-1], edges[1:]):
            own = start + np.flatnonzero(home[start:end] == low[start])
            across = start + np.flatnonzero(home[start:end] == high[start])
            for i, row in enumerate(own):
                # Each pair is compared once and counts for both of its rows.
                others = across if low[start] != high[start] else own[i + 1 :]
                if not len(others):
                    continue
                likeness = near(row, others)
                hits = np.flatnonzero(likeness)
                if len(hits):
                    likeness, others = likeness[hits], others[hits]
                    linked[row] += copies[others].sum()
                    linked[others] += copies[row]
                    note(row, likeness.max(), name[others[likeness == likeness.max()]].max())
                    note(others, likeness, name[row])
        found = linked > 0
        return pa.RecordBatch.from_arrays([pa.array(c[found]) for c in (ids, linked, best, other)], names=["id", "linked", "similarity", "other"])

    counts = by_group(rows.select(*keys, "home", "id", "copies", "name", "item"), keys, all_pairs, "id long, linked long, similarity double, other long")
    counts = counts.groupBy("id").agg(F.sum("linked").alias("linked"), F.max(F.struct("similarity", "other")).alias("best"))
    return counts.select("id", "linked", "best.similarity", F.nullif("best.other", F.lit(unnamed)).alias("other"))


def as_links(table: pa.Table, links: list[tuple[int, int, float]]) -> pa.RecordBatch:
    ids = table.column("id").to_numpy()
    a, b, similarity = np.array(links, float).reshape(-1, 3).T
    return pa.RecordBatch.from_arrays([pa.array(ids[a.astype(int)]), pa.array(ids[b.astype(int)]), pa.array(similarity)],
                                      names=["a", "b", "similarity"])


def set_similarity(least: float) -> Callable[[pa.Table], Near]:
    """Exact Jaccard similarity of items that are sorted sets of 64-bit members."""
    thousandths = round(1000 * least)

    def measure(table: pa.Table) -> Near:
        sets = [np.frombuffer(s, np.uint64) for s in table.column("item").to_pylist()]
        sizes = np.array([len(s) for s in sets], np.int64)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        names, members = np.unique(np.concatenate(sets), return_inverse=True)
        held = np.zeros(len(names), bool)

        def near(row: int, others: np.ndarray) -> np.ndarray:
            held[members[starts[row] : starts[row + 1]]] = True
            low, high = others[0], others[-1] + 1
            common = np.add.reduceat(held[members[starts[low] : starts[high]]], starts[low:high] - starts[low], dtype=np.int64)[others - low]
            held[members[starts[row] : starts[row + 1]]] = False
            union = sizes[row] + sizes[others] - common
            return np.where(1000 * common >= thousandths * union, common / union, 0.0)

        return near

    return measure


@dataclass
class Texts:
    """Texts with what links them.

    ``rows(row_key, doc_id, size, set_id)`` has a row per text, ``sets(set_id, copies, row_key, size, sketch, buckets)`` one
    per distinct set of shingles; texts without words have no set.
    """

    rows: DataFrame
    sets: DataFrame


def row_key(docs: DataFrame) -> Column:
    """Tells rows apart by doc_id and text together."""
    return F.md5(F.concat(F.coalesce(docs["doc_id"].cast("string"), F.lit("")), F.lit(":"), F.coalesce(docs["text"], F.lit(""))))


def describe_texts(docs: DataFrame, shingle: Callable[[str | None], np.ndarray],
                   describe: Callable[[np.ndarray], tuple[bytes, list[int] | np.ndarray]]) -> Texts:
    """Shingle every text once; ``describe`` gives a set's sketch and the buckets where it may meet similar ones."""
    names = ["row_key", "doc_id", "size", "digest", "sketch", "buckets"]
    types = (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(2).to_pylist():
                found = shingle(text)
                rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), *describe(found)) if len(found) else (0, None, None, None))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array(c, t) for c, t in zip(columns, types))], names=names)

    texts = docs.select(row_key(docs).alias("row_key"), F.col("doc_id").cast("long"), "text")
    texts = saved(texts.mapInArrow(apply, "row_key string, doc_id long, size long, digest binary, sketch binary, buckets array<long>"))
    sets = texts.where("digest IS NOT NULL").groupBy("digest").agg(
        F.count("*").alias("copies"), F.min("row_key").alias("row_key"), F.first("size").alias("size"), F.min(F.struct("sketch", "buckets")).alias("s"))
    sets = saved(sets.select(F.monotonically_increasing_id().alias("set_id"), "digest", "copies", "row_key", "size", "s.*"))
    rows = texts.select("row_key", "doc_id", "size", "digest").join(sets.select("digest", "set_id"), "digest", "left").drop("digest")
    return Texts(rows, sets.drop("digest"))


def verified_links(docs: DataFrame, texts: Texts, candidates: DataFrame, shingle: Callable[[str | None], np.ndarray], similarity: float) -> tuple[DataFrame, DataFrame]:
    """True links (a, b, similarity) between sets that ``candidates(a, b)`` connect, by comparing whole sets, and those sets (id, item)."""
    groups = connected_components(candidates.select("a", "b"))
    members = saved(groups.select("id", F.col("component").alias("group_id")).join(
        texts.sets.select(F.col("set_id").alias("id"), "row_key", (8 * F.col("size")).alias("bytes")), "id"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([shingle(t).tobytes() for t in batch.column(1).to_pylist()], pa.binary())],
                                             names=["id", "item"])

    wanted = docs.select(row_key(docs).alias("row_key"), "text").join(members.select("id", "row_key"), "row_key")
    items = saved(wanted.select("id", "text").mapInArrow(apply, "id long, item binary").dropDuplicates(["id"]))
    links = link_groups(members.select("group_id", "id", "bytes"), items, set_similarity(similarity))
    # Rows that several blocks share may be linked in each of them.
    return saved(links.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("similarity").alias("similarity"))), items


def components_of(texts: Texts, links: DataFrame) -> DataFrame:
    """(row_key, doc_id, size, set_id, component) of every text; links connect sets, and texts without words stand alone."""
    parts = connected_components(links.select("a", "b")).select(F.col("id").alias("set_id"), "component")
    return texts.rows.join(parts, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
