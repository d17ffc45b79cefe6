"""Two live streams joined as of arrival: each fact meets the versions that were there when it came.

Either stream may run ahead of the other. A fact waits until a later version has been read, for only then
is it certain that none before it is missing. Versions are kept while a fact that may still come could need them.
Both streams bring their rows in order of time, or up to ``delay`` late.

What waits and what is kept is written per micro-batch and read by the next one, so a replayed batch starts from the same
state. When the available input ends, facts that still wait are shown with what is known so far; they go on waiting in
a later run. The final result is the same for any split of either stream into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.functions.time import interval_seconds
from eventlens.session import child_names, remove_folder
from eventlens.streaming.runner import run_available

# Time of every fact and version, in microseconds since the epoch.
AT = "at_us"


@dataclass
class LiveJoin:
    """What a fact gets from the versions.

    ``resolve(facts, versions)`` gives the results of facts whose versions are all there. ``needed(versions, since)`` drops
    versions that no fact from ``since`` on can need. With ``first_counts``, a fact before the first version waits for that.
    """

    resolve: Callable[[DataFrame, DataFrame], DataFrame]
    needed: Callable[[DataFrame, int], DataFrame]
    first_counts: bool = False


def run_live_join(facts: DataFrame, versions: DataFrame, join: LiveJoin, root: str, result: str, delay: str = "0 seconds") -> DataFrame:
    """Join all that is available of two streams with a column ``at_us``, and return all results so far.

    ``result`` is their schema. A later call with the same ``root`` resumes.
    """
    spark = facts.sparkSession
    late_us = interval_seconds(delay) * 1_000_000
    types = {"facts": facts.schema, "versions": versions.schema}
    marks_type = "facts long, versions long"
    both = facts.select(F.struct("*").alias("facts")).unionByName(versions.select(F.struct("*").alias("versions")), allowMissingColumns=True)
    written: list[str] = []

    def state(name: str, batch_id: int) -> DataFrame:
        schema = marks_type if name == "marks" else types[name]
        return spark.read.schema(schema).parquet(f"{root}/state/{batch_id}/{name}") if batch_id >= 0 else spark.createDataFrame([], schema)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{root}/state/{batch_id}"
        fresh = batch.persist()
        try:
            new = {name: fresh.where(F.col(name).isNotNull()).select(f"{name}.*") for name in types}
            tops = fresh.agg(*[F.max(f"{name}.{AT}").alias(name) for name in types])
            marks = state("marks", batch_id - 1).union(tops).agg(F.max("facts"), F.max("versions")).first()
            spark.createDataFrame([tuple(marks)], marks_type).write.mode("overwrite").parquet(f"{folder}/marks")
            known = state("versions", batch_id - 1).unionByName(new["versions"])
            open_facts = state("facts", batch_id - 1).unionByName(new["facts"])
            # A version at this time or later may still be missing.
            certain = None if marks[1] is None else marks[1] - late_us
            settled = F.lit(False)
            if certain is not None:
                first = known.agg(F.min(AT)).first()[0] if join.first_counts else None
                settled = F.greatest(F.col(AT), F.lit(first)) < certain
            join.resolve(open_facts.where(settled), known).write.mode("overwrite").parquet(f"{root}/results/batch_id={batch_id}")
            open_facts.where(~settled).write.mode("overwrite").parquet(f"{folder}/facts")
            if certain is not None and marks[0] is not None:
                known = join.needed(known, min(certain, marks[0] - late_us))
            known.write.mode("overwrite").parquet(f"{folder}/versions")
        finally:
            fresh.unpersist()
        written.append(folder)
        # The batch before this one is complete, so nothing goes back further than to its result.
        if len(written) > 2:
            remove_folder(spark, written.pop(0))

    run_available(both, f"{root}/checkpoint", sink=each_batch)
    return results_so_far(spark, join, root, result, types)


def results_so_far(spark: SparkSession, join: LiveJoin, root: str, result: str, types: dict[str, StructType]) -> DataFrame:
    """All settled results, and those of waiting facts with the versions known now."""
    names = [column.split(" ")[0] for column in result.split(", ")]
    last = max(int(name) for name in child_names(spark, f"{root}/state"))
    waiting, known = (spark.read.schema(types[name]).parquet(f"{root}/state/{last}/{name}") for name in ("facts", "versions"))
    settled = spark.read.schema(f"{result}, batch_id long").parquet(f"{root}/results")
    return settled.select(*names).unionByName(join.resolve(waiting, known).select(*names))
