"""Streams that go on with each key's result where earlier micro-batches left it.

What a key carries over (a sum, the last low reading, rows of an unfinished block) is a few values. It
joins the next micro-batch as ordinary rows, and the batch operators do the rest; so a key with very many
rows is spread over tasks as in a batch job. The union of all outputs equals the batch result whatever the
batch boundaries are. Micro-batches must respect the order: a row never arrives in an earlier batch than a
row before it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators import keyed, sensors
from eventlens.streaming.runner import run_available

SUM_OUT = "seq long, key long, total long"
AVG_OUT = "key long, block long, avg double"
BATCH_OUT = "key long, batch_no long, items array<struct<seq:long,value:long>>"
SILENCE_OUT = "site string, silent_from timestamp, silent_until timestamp"
LOW_OUT = "record_id long, country string, temperature double, last_low double"
# Every so many micro-batches the state of all keys is written, so that older folders need not be read.
FULL_STATE_EVERY = 20


@dataclass
class CarriedJob:
    """How a micro-batch is joined with what its keys carry, and what comes out and is carried on.

    Keys without a row in a micro-batch take part only if ``every_key`` is set; all of them are then carried on.
    """

    key: str
    state: str
    combine: Callable[[DataFrame, DataFrame], DataFrame]
    results: Callable[[DataFrame], DataFrame]
    carry: Callable[[DataFrame], DataFrame]
    every_key: bool = False


def run_carried(spark: SparkSession, stream: DataFrame, job: CarriedJob, prepare: Callable[[DataFrame], DataFrame],
                checkpoint: str, output: str) -> None:
    """Run ``stream`` to the end of its available input, with results under ``output`` and the state beside the checkpoint.

    Both are written per batch id, so a replayed batch replaces its own and starts from the same state.
    """
    folder, columns = f"{checkpoint}/carried", [c.split(" ")[0] for c in job.state.split(", ")]

    def state_before(batch_id: int) -> DataFrame:
        if batch_id == 0:
            return spark.createDataFrame([], job.state)
        full = (batch_id - 1) // FULL_STATE_EVERY * FULL_STATE_EVERY
        rows = spark.read.schema(f"{job.state}, batch_id long").parquet(folder).filter(F.col("batch_id").between(full, batch_id - 1))
        return rows.groupBy(job.key).agg(F.max_by(F.struct(*columns), "batch_id").alias("s")).select("s.*")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows, earlier = prepare(batch), state_before(batch_id)
        held = earlier if job.every_key else earlier.join(rows.select(job.key).distinct(), job.key, "left_semi")
        combined = job.combine(rows, held).persist()
        try:
            job.results(combined).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
            state = job.carry(combined).select(*columns)
            if batch_id % FULL_STATE_EVERY == 0:
                state = state.unionByName(earlier.join(state.select(job.key), job.key, "left_anti"))
            state.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
        finally:
            combined.unpersist()

    run_available(stream, checkpoint, sink=each_batch)


def _with_carried(rows: DataFrame, carried: DataFrame) -> DataFrame:
    return rows.withColumn("fresh", F.lit(True)).unionByName(carried.withColumn("fresh", F.lit(False)), allowMissingColumns=True)


def running_sums() -> CarriedJob:
    """Running sums of ``seq, key, value``; a key carries its sum as one row. Null values are skipped."""
    return CarriedJob(
        "key", "key long, seq long, value long",
        lambda rows, carried: _with_carried(rows.filter(F.col("value").isNotNull()), carried),
        lambda both: keyed.running_sum(both, ["key"], "seq", "value").filter("fresh").select("seq", "key", "total"),
        lambda both: both.groupBy("key").agg(F.max("seq").alias("seq"), F.sum("value").alias("value")),
    )


def _blocks(n: int, results: Callable[[DataFrame], DataFrame], skip_nulls: bool) -> CarriedJob:
    """Blocks of ``n`` rows per key; a key carries the number of its open block and that block's rows."""

    def combine(rows: DataFrame, carried: DataFrame) -> DataFrame:
        held = carried.select("key", F.explode("items").alias("i")).select("i.seq", "key", "i.value")
        rows = rows.filter(F.col("value").isNotNull()) if skip_nulls else rows
        numbered = keyed.blocks(rows.unionByName(held), ["key"], "seq", n, out="further")
        first = carried.select("key", F.col("block").alias("first"))
        block = F.col("further") + F.coalesce("first", F.lit(0))
        return numbered.join(first, "key", "left").groupBy("key", block.alias("block")).agg(
            F.array_sort(F.collect_list(F.struct("seq", "value"))).alias("items"))

    def carry(groups: DataFrame) -> DataFrame:
        last = groups.groupBy("key").agg(F.max_by("items", "block").alias("items"), F.max("block").alias("block"))
        full = F.size("items") == n
        return last.select("key", F.when(full, F.col("block") + 1).otherwise(F.col("block")).alias("block"),
                           F.when(full, F.slice("items", 1, 0)).otherwise(F.col("items")).alias("items"))

    return CarriedJob("key", "key long, block long, items array<struct<seq:long,value:long>>", combine,
                      lambda groups: results(groups.filter(F.size("items") == n)), carry)


def block_averages(n: int = 3) -> CarriedJob:
    """Means of each full block of ``n`` non-null values per key."""
    total = F.aggregate("items", F.lit(0).cast("long"), lambda s, i: s + i["value"])
    return _blocks(n, lambda full: full.select("key", "block", (total / n).alias("avg")), skip_nulls=True)


def batch_releases(n: int = 2) -> CarriedJob:
    """Each key's rows (null values included) released in groups of exactly ``n``."""
    return _blocks(n, lambda full: full.select("key", F.col("block").alias("batch_no"), "items"), skip_nulls=False)


def prior_lows(threshold: float = sensors.THRESHOLD) -> CarriedJob:
    """High readings with the country's latest earlier low; a country carries its last low reading."""
    latest = F.max(F.struct("record_id", "temperature")).alias("s")
    return CarriedJob(
        "country", "country string, record_id long, temperature double",
        lambda rows, carried: rows.select("country", "record_id", "temperature").unionByName(carried),
        lambda both: sensors.prior_low(both, ["country"], "record_id", threshold).select("record_id", "country", "temperature", "last_low"),
        lambda both: both.filter(~sensors.is_high("temperature", threshold)).groupBy("country").agg(latest).select("country", "s.*"),
    )


def silences(hours: int = 6) -> CarriedJob:
    """Stretches of more than ``hours`` without a sign of a site, from ``site, published_at``.

    One that still lasts at the latest message is reported once without an end, and again with its end when the
    site sends. An empty site stands for messages that are no sign but show how late it is. Signs that are closer
    together than ``hours`` need no comparison, so each site is first reduced to a few rows in every task.
    """
    limit = hours * 3_600_000_000

    def us(name: str) -> Column:
        return F.unix_micros(name)

    def combine(rows: DataFrame, carried: DataFrame) -> DataFrame:
        slots = rows.filter(F.col("published_at").isNotNull()).groupBy("site", F.floor(us("published_at") / limit).alias("slot")).agg(
            F.min("published_at").alias("first"), F.max("published_at").alias("last"))
        return _with_carried(slots.drop("slot"), carried.withColumn("first", F.col("last")))

    def results(both: DataFrame) -> DataFrame:
        signs = both.filter("site <> ''")
        before = F.lag("last").over(Window.partitionBy("site").orderBy("first", "last"))
        ended = signs.select("site", before.alias("silent_from"), F.col("first").alias("silent_until"))
        ended = ended.filter(us("silent_until") - us("silent_from") > limit)
        clock = both.agg(F.max("last").alias("now"), F.max(F.when(~F.col("fresh"), F.col("last"))).alias("earlier"))
        lasting = signs.groupBy("site").agg(F.max("last").alias("silent_from")).join(clock, us("now") - us("silent_from") > limit)
        lasting = lasting.filter(F.col("earlier").isNull() | (us("earlier") - us("silent_from") <= limit))
        return ended.unionByName(lasting.select("site", "silent_from", F.lit(None).cast("timestamp").alias("silent_until")))

    return CarriedJob("site", "site string, last timestamp", combine, results,
                      lambda both: both.groupBy("site").agg(F.max("last").alias("last")), every_key=True)
