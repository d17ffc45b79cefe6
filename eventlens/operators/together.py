"""Which items go together: the partners that an item most often shares a group with."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import saved


def often_together(rows: DataFrame, group: list[str], item: str, top: int = 10, large: int = 1000) -> DataFrame:
    """``item, rank, partner, groups``: for each item, the ``top`` others found in the most groups with it.

    Ties go to the smaller partner. Pairs are only written out for groups of up to ``large`` different items. Of
    larger ones, such as the sessions of crawlers, each item keeps a list. Items with equal lists share the same
    number of large groups with any item, so only the smallest ``top + 1`` of them can rank where no smaller
    group adds to the count. The result is exact for any ``large``.
    """
    seen = saved(rows.select(F.struct(*group).alias("g"), F.col(item).alias("a")).distinct())
    many = seen.groupBy("g").count().filter(F.col("count") > large).select("g")
    small = seen.join(many, "g", "left_anti")
    pairs = small.join(small.withColumnRenamed("a", "b"), "g").filter("a < b").groupBy("a", "b").agg(F.count("*").alias("n"))
    sides = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    pairs = pairs.select(F.explode(sides).alias("p"), "n").select("p.*", "n")

    held = seen.join(many, "g", "left_semi").groupBy("a").agg(F.array_sort(F.collect_list("g")).alias("held"))
    place = F.row_number().over(Window.partitionBy("held").orderBy("a"))
    first = held.withColumn("place", place).filter(F.col("place") <= top + 1)
    near = held.select("a", F.explode("held").alias("g")).join(first.select(F.col("a").alias("b"), F.explode("held").alias("g")), "g")
    near = near.filter("a <> b").select("a", "b", F.lit(0).cast("long").alias("n"))

    found = pairs.unionByName(near).groupBy("a", "b").agg(F.max("n").alias("n"))
    found = found.join(held, "a", "left").join(held.select(F.col("a").alias("b"), F.col("held").alias("held_b")), "b", "left")
    shared = F.when(F.col("held").isNotNull() & F.col("held_b").isNotNull(), F.size(F.array_intersect("held", "held_b"))).otherwise(0)
    found = found.select("a", "b", (F.col("n") + shared).alias("groups"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("groups"), "b"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= top).select(F.col("a").alias(item), "rank", F.col("b").alias("partner"), "groups")
