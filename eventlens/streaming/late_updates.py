"""Corrected rankings of windows that late rows still change.

A window first counts the rows that are on time and then, for a while, late ones. As a row's watermark never
falls, all rows that are on time for a window arrive before those that correct it. So a micro-batch adds its
on-time rows to the counts of earlier ones and then takes the correcting rows of each window one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.lateness import counted_window_ends
from eventlens.operators.prefix import row_number_by
from eventlens.streaming.batch_table import BatchTable
from eventlens.streaming.final_windows import FinalWindowJob, with_watermark_from
from eventlens.streaming.runner import run_available

UPDATE_SCHEMA = "window_end timestamp, arrival_id long, rank int, url string, views long"
LIST_COLUMNS = ["window_end", "arrival_id", "rank", "url", "views"]
LIST_TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int64()]
COUNT_SCHEMA = "window_end timestamp, url string, views long, day date"


def corrected_lists(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The new top ``n`` of each window after each correcting row that changes it.

    Takes ``window_end`` (epoch µs), ``url, arrival_id, views`` with the rows of a window side by side, sorted by ``arrival_id``.
    Those without one come first and hold the list to start from; the others say how many views their URL then has.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window, top = None, {}
        for batch in batches:
            out = []
            for end, url, arrival, count in zip(*(column.to_pylist() for column in batch.columns)):
                if end != window:
                    window, top = end, {}
                top[url] = count
                if arrival is None:
                    continue
                top = dict(sorted(top.items(), key=lambda item: (-item[1], item[0]))[:n])
                if url in top:
                    out += [(end, arrival, i + 1, u, views) for i, (u, views) in enumerate(top.items())]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), LIST_TYPES)], names=LIST_COLUMNS)

    return apply


def window_updates(on_time: DataFrame, correcting: DataFrame, n: int) -> DataFrame:
    """Corrected lists from ``on_time(window_end, url, views)`` counts and single ``correcting(window_end, url, arrival_id)`` rows.

    The last count of a window's list never falls. Late rows that leave their URL below it change nothing, so only
    the others are taken one by one.
    """
    counts = on_time.join(correcting.select("window_end").distinct(), "window_end")
    place = F.row_number().over(Window.partitionBy("window_end").orderBy(F.desc("views"), "url"))
    start = counts.withColumn("place", place).filter(F.col("place") <= n).select(
        "window_end", "url", F.lit(None).cast("long").alias("arrival_id"), "views")
    last = start.groupBy("window_end").agg(F.when(F.count("*") == n, F.min("views")).alias("last"))
    late = row_number_by(correcting.select("window_end", "url", "arrival_id"), ["window_end", "url"], "arrival_id", "late")
    late = late.join(on_time, ["window_end", "url"], "left").withColumn("views", F.coalesce("views", F.lit(0)) + F.col("late"))
    late = late.join(last, "window_end", "left").filter(F.col("views") >= F.coalesce("last", F.lit(0)))
    # A call per window would cost far more than its few rows, so a task goes through its sorted windows in one.
    steps = start.unionByName(late.select(*start.columns)).withColumn("window_end", F.unix_micros("window_end"))
    steps = steps.repartition("window_end").sortWithinPartitions("window_end", "arrival_id", "url", "views")
    lists = steps.mapInArrow(corrected_lists(n), UPDATE_SCHEMA.replace("window_end timestamp", "window_end long"))
    return lists.withColumn("window_end", F.timestamp_micros("window_end"))


def total_views(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_end", "url", "day").agg(F.sum("views").alias("views"))


def run_late_updates(spark: SparkSession, stream: DataFrame, root: str, prepare: Callable[[DataFrame], DataFrame], *, delay: str,
                     size: str, slide: str, lateness: str, n: int) -> DataFrame:
    """Run ``stream`` to the end of its available input and return all corrected lists so far.

    ``prepare`` gives ``arrival_id, event_time, url``. Under ``root``, ``updates`` holds the lists, ``late`` the rows too late
    for all their windows, and ``counts`` and ``marks`` what later batches need, all per batch and replaced on replay.
    """
    job, day = FinalWindowJob(root), F.to_date("window_end")
    counts = BatchTable(spark, f"{root}/counts", COUNT_SCHEMA, "day")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        prior = job.prior_mark(spark, batch_id)
        rows = with_watermark_from(prior, prepare(batch), "event_time", "arrival_id", delay)
        rows = rows.withColumn("ends", counted_window_ends("event_time", "watermark", size, slide, lateness))
        rows = rows.withColumn("on_time", counted_window_ends("event_time", "watermark", size, slide)).persist()
        try:
            rows.filter(F.size("ends") == 0).select("arrival_id", "event_time", "watermark").write.mode("overwrite").parquet(
                f"{root}/late/batch_id={batch_id}")
            on_time = rows.select("url", F.explode("on_time").alias("window_end")).groupBy("window_end", "url").agg(F.count("*").alias("views"))
            correcting = rows.select("arrival_id", "url", F.explode(F.array_except("ends", "on_time")).alias("window_end"))
            first, last = correcting.agg(F.min(F.to_date("window_end")), F.max(F.to_date("window_end"))).first()
            earlier = counts.before(batch_id).filter(F.col("day").between(F.lit(first), F.lit(last)))
            before = total_views(on_time.withColumn("day", day).unionByName(earlier)).drop("day")
            window_updates(before, correcting, n).write.mode("overwrite").parquet(f"{root}/updates/batch_id={batch_id}")
            views = rows.select("url", F.explode("ends").alias("window_end")).groupBy("window_end", "url").agg(F.count("*").alias("views"))
            counts.add(views.withColumn("day", day), batch_id, total_views)
            job.keep_mark(rows, "event_time", prior, batch_id)
        finally:
            rows.unpersist()

    run_available(stream, job.checkpoint, sink=each_batch)
    return spark.read.schema(UPDATE_SCHEMA).parquet(f"{root}/updates").select("window_end", "arrival_id", "rank", "url", "views")
