"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. Each of its documents is expected target / source size
times; these expectations are summed along the source's documents, one random offset is added, and a
document is emitted once for each whole number that its step crosses. As documents stand in order of
size, every size is taken in its due share. Of several offsets drawn for a source, the one whose words
come nearest to the target is used, which matters where a few long documents hold much of a source.

Defined results for odd input: a null text has size 0; a null source is a source of its own, ordered
last; repeated rows are sampled each for itself; a source without words has target 0 and is not taken;
an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import saved

WHITE = "\t\n\x0b\x0c\r "
MOST_COPIES = 3


def text_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    plain = F.translate(text, WHITE[:-1], " " * 5)
    return F.coalesce(F.size(F.filter(F.split(plain, " "), lambda w: w != "")).cast("long"), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_COPIES) -> DataFrame:
    """(source, docs, source_size, target) from ``sizes(source, size)``.

    Sources in code-point order, null last, take the ``weights`` in turn. Targets share the size of all
    sources by weight, but stop at ``most`` times their source; the excess goes to the others by weight
    until none is above. That point is found directly: with sources ordered by how soon they
    fill, the first k are full and the rest share what is left.
    """
    totals = sizes.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (1 + place % len(weights)).cast("int"))
    limit, filling = F.col("source_size") * most, Window.orderBy(F.col("limit") / F.col("weight"), "place")
    rows = totals.withColumn("place", place).withColumn("weight", weight).withColumn("limit", limit)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    rows = rows.withColumn("level", left / weights_left)
    # The shared level is that of the first source that it does not fill.
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("place_filling", "level")))
    rows = rows.withColumn("place_filling", F.row_number().over(filling))
    rows = rows.withColumn("shared", open_level.over(everything)["level"])
    target = F.least(F.col("limit").cast("double"), F.coalesce(F.col("shared") * F.col("weight"), F.col("limit").cast("double")))
    return rows.select("source", "docs", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 7, salts: int = 16,
                draws: int = 32, keep: tuple[str, ...] = ()) -> DataFrame:
    """``docs(doc_id, source, size)`` with ``source_size``, ``target`` and the number of ``copies`` to take.

    Columns named in ``keep`` stay, and tell rows with equal doc_id apart.

    A source is numbered in many small groups, by narrow ranges of size and ``salts`` parts of each, and
    groups then start where the last one ended; so one source may hold most of the rows.
    """
    rows = docs.select("doc_id", "source", "size", *keep)
    band = F.floor(F.log2(F.col("size") + 1) * 16).cast("int")
    rows = rows.withColumn("band", band).withColumn("salt", F.pmod(F.xxhash64("doc_id", F.lit(seed), *keep), F.lit(salts)))
    rows = saved(rows.withColumn("known", F.col("source").isNotNull()).withColumn("source", F.coalesce("source", F.lit(""))))
    keys = ["known", "source", "band", "salt"]
    groups = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    targets = source_targets_of_groups(groups, weights)
    earlier = Window.partitionBy("known", "source").orderBy("band", "salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0))).select(*keys, "start")
    starts = starts.join(targets, ["known", "source"])
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("size", "doc_id", *[F.xxhash64(k) for k in keep]))
    rows = rows.withColumn("place", place).join(starts, keys).withColumn("each", each)

    def copies(draw: int | Column) -> Column:
        # An offset in 1024ths keeps sums with whole expectations exact.
        offset = F.pmod(F.xxhash64("source", "known", F.lit(seed), F.lit(draw) if isinstance(draw, int) else draw), F.lit(1024)) / 1024.0
        end = F.col("start") + F.col("place")
        return F.floor(end * F.col("each") + offset) - F.floor((end - 1) * F.col("each") + offset)

    taken = rows.groupBy("known", "source").agg(F.first("target").alias("target"), *[F.sum(copies(i) * F.col("size")).alias(f"t{i}") for i in range(draws)])
    misses = [F.struct(F.abs(F.col(f"t{i}") - F.col("target")).alias("miss"), F.lit(i).alias("draw")) for i in range(draws)]
    best = taken.select("known", "source", F.array_min(F.array(*misses))["draw"].alias("draw"))
    return rows.join(best, ["known", "source"]).select(
        "doc_id", F.when(F.col("known"), F.col("source")).alias("source"), "size", "source_size", "target",
        F.when(F.col("source_size") > 0, copies(F.col("draw"))).otherwise(0).cast("long").alias("copies"), *keep,
    )


def source_targets_of_groups(groups: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """``source_targets`` from totals of parts of sources, where ``known`` tells null sources from empty ones."""
    sizes = groups.select(F.when(F.col("known"), F.col("source")).alias("source"), "size")
    targets = source_targets(sizes, weights).drop("docs")
    return targets.select(F.col("source").isNotNull().alias("known"), F.coalesce("source", F.lit("")).alias("source"),
                          "source_size", "target")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 7) -> DataFrame:
    """The rows of ``docs``, columns unchanged, each as often as the mix takes it."""
    sizes = docs.select("doc_id", "source", text_words(F.col("text")).alias("size"), F.struct(*docs.columns).alias("row"))
    taken = mix_sources(sizes, weights, seed, keep=("row",)).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
