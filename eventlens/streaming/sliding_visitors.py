"""Distinct members of long sliding windows as a stream, from sketches of doubling spans.

At level ``j`` the slides of the time line form blocks of ``2**j``. A batch adds its members to the one block of each
level that holds their slide. A window is then the union of a few blocks, about two for each level, and not of all
its slides; so what a batch reads grows with the windows it closes and the logarithm of their length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import interval_seconds
from eventlens.streaming.batch_table import BatchTable
from eventlens.streaming.final_windows import FinalWindowJob, with_watermark_from
from eventlens.streaming.runner import run_available

BLOCK_SCHEMA = "level int, block bigint, sketch binary"
_MS = 1_000


def united(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("level", "block").agg(F.hll_union_agg("sketch").alias("sketch"))


def blocks_of(members: DataFrame, top: int, lg_k: int) -> DataFrame:
    """Sketches of ``members(slide, member)`` in the blocks of level 0 to ``top``."""
    slides = members.groupBy("slide").agg(F.hll_sketch_agg("member", lg_k).alias("sketch"))
    levels = slides.select("slide", "sketch", F.explode(F.sequence(F.lit(0), F.lit(top))).alias("level"))
    return united(levels.select("level", F.expr("shiftright(slide, level)").alias("block"), "sketch"))


def parts_of_window(end: Column, length: int, top: int) -> Column:
    """The blocks, as an array of (level, block), that make up the ``length`` slides before ``end``.

    From each level come the blocks at either edge that no block of the next level covers.
    """
    parts = []
    for level in range(top + 1):
        first, last = F.shiftright(end - length + (1 << level) - 1, level), F.shiftright(end, level) - 1
        left, right = [F.struct(F.lit(level).alias("level"), block.alias("block")) for block in (first, last)]
        if level == top:
            parts.append(F.when(first <= last, left))
        else:
            parts += [F.when((first <= last) & (first % 2 != 0), left), F.when((first <= last) & (last % 2 == 0), right)]
    return F.array_compact(F.array(*parts))


def near_edges(first_end: int, last_end: int, length: int, top: int) -> Column:
    """Whether a block can be part of a window that ends from ``first_end`` to ``last_end``."""
    near = F.lit(False)
    for level in range(top + 1):
        edges = F.lit(False)
        for shift in (length, 0):
            edges |= F.col("block").between(((first_end - shift) >> level) - 1, ((last_end - shift) >> level) + 1)
        near |= (F.col("level") == level) & edges
    return near


def distinct_by_window(blocks: DataFrame, after: int | None, until: int | None, length: int, top: int) -> DataFrame:
    """``end, uv`` of all windows with a member that end later than the slide ``after`` and not later than ``until``."""
    first, last = F.shiftleft("block", top) + 1, F.shiftleft(F.col("block") + 1, top) - 1 + length
    first = first if after is None else F.greatest(first, F.lit(after + 1))
    last = last if until is None else F.least(last, F.lit(until))
    spans = blocks.filter(F.col("level") == top).select(first.alias("first"), last.alias("last")).filter("first <= last").distinct()
    ends = spans.select(F.explode(F.sequence("first", "last")).alias("end")).distinct()
    parts = ends.select("end", F.inline(parts_of_window(F.col("end"), length, top)))
    if after is not None and until is not None:
        blocks = blocks.filter(near_edges(after + 1, until, length, top))
    found = parts.join(blocks, ["level", "block"]).groupBy("end").agg(F.hll_union_agg("sketch").alias("sketch"))
    # The estimate of a union does not depend on the order in which its members came.
    return found.select("end", F.hll_sketch_estimate(F.hll_union("sketch", "sketch")).cast("bigint").alias("uv"))


def run_sliding_distinct(spark: SparkSession, stream: DataFrame, job: FinalWindowJob, prepare: Callable[[DataFrame], DataFrame], *,
                         time_col: str, order_col: str, member: str, delay: str, size: str, slide: str, lg_k: int = 12,
                         end_of_input: bool = True) -> DataFrame:
    """Run ``stream`` to the end of its available input and return ``window_end, uv`` of the windows closed so far.

    A row counts unless the watermark of the rows before it has passed its slide, so results do not depend on how the
    input falls into batches. Rows without a time or member do not count. At the end of input, windows still open are
    reported as they stand; a later run replaces them.
    """
    slide_us, delay_us = interval_seconds(slide) * 1_000_000, interval_seconds(delay) * 1_000_000
    length = interval_seconds(size) * 1_000_000 // slide_us
    if length < 1 or length * slide_us != interval_seconds(size) * 1_000_000:
        raise ValueError("window size must be a positive multiple of the slide")
    top = length.bit_length() - 1
    table = BatchTable(spark, job.partials, BLOCK_SCHEMA)

    def last_closed(mark: int | None) -> int | None:
        return None if mark is None else (mark - delay_us + _MS) // slide_us

    def report(blocks: DataFrame, after: int | None, until: int | None, folder: str) -> None:
        found = distinct_by_window(blocks, after, until, length, top)
        found.select(F.timestamp_micros(F.col("end") * slide_us).alias("window_end"), "uv").write.mode("overwrite").parquet(f"{job.results}/{folder}")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        prior = job.prior_mark(spark, batch_id)
        closed = last_closed(prior)
        rows = prepare(batch).persist()
        try:
            marked = with_watermark_from(prior, rows, time_col, order_col, delay)
            index = F.floor(F.unix_micros(time_col) / slide_us).cast("bigint")
            marked = marked.select(index.alias("slide"), F.col(member).alias("member"), "watermark").dropna(subset=["slide", "member"])
            counted = marked.filter(F.col("watermark").isNull() | (F.unix_micros("watermark") < (F.col("slide") + 1) * slide_us - _MS))

            def still_used(blocks: DataFrame) -> DataFrame:
                return united(blocks if closed is None else blocks.filter(F.expr("shiftleft(block + 1, level)") > closed + 1 - length))

            table.add(blocks_of(counted, top, lg_k), batch_id, still_used)
            mark = job.keep_mark(rows, time_col, prior, batch_id)
            if mark is not None:
                report(table.before(batch_id + 1), closed, last_closed(mark), f"batch_id={batch_id}")
        finally:
            rows.unpersist()

    run_available(stream, job.checkpoint, sink=each_batch)
    if end_of_input and (last := job.prior_mark(spark, 1 << 62)) is not None:
        report(table.all(), last_closed(last), None, "batch_id=open")
    return job.read_results(spark, "window_end timestamp, uv bigint")
