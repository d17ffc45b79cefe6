"""Connected components of links between ids, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import stored

# An id with very many links is looked up by this many tasks.
SALTS = 8


def join_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    """``edges(a, b)`` with the value ``m`` of ``least(a, m)``; the edges of one ``a`` are spread over several tasks."""
    spread = least.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return edges.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)).cast("int")).join(spread, ["a", "salt"]).drop("salt")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links(a, b)``; a component is named by its smallest id.

    Alternates two steps that keep components whole and pull every id towards the smallest one near it:
    larger neighbours are linked to the least neighbour, then smaller ones are. Long chains shrink
    quickly, and no step gathers the neighbours of one id in one place.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = join_least(both.where("b > a"), least).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = larger.where("a <> b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        smaller = join_least(edges, least).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(smaller.union(least).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("id", F.col("id").alias("component")))
