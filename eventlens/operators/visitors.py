"""Unique-visitor counts: exact, HLL-approximate and one-hash bitmap, per tumbling hour, per
one-day window sliding by a minute, running per row, and per block of consecutive views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.bitmap import DEFAULT_BITS, bitmap_offset
from eventlens.functions.time import bucket_end, interval_seconds
from eventlens.operators.prefix import DEFAULT_WIDTH, running_aggregate, row_number_by
from eventlens.session import saved


def hourly_uv(views: DataFrame, user: Column, time_col: str = "event_time", size: str = "1 hour") -> DataFrame:
    """Exact distinct ``user`` values per tumbling window: ``window_end, uv``."""
    secs = interval_seconds(size)
    return views.groupBy(bucket_end(F.col(time_col), secs).alias("window_end")).agg(F.countDistinct(user).alias("uv"))


def hourly_uv_approx(views: DataFrame, user: Column, time_col: str = "event_time", size: str = "1 hour",
                     rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per tumbling window, relative error ``rsd``."""
    secs = interval_seconds(size)
    return views.groupBy(bucket_end(F.col(time_col), secs).alias("window_end")).agg(
        F.approx_count_distinct(user, rsd).alias("uv")
    )


def with_offset(views: DataFrame, user_col: str = "user_id", bits: int = DEFAULT_BITS, out: str = "offset") -> DataFrame:
    return views.withColumn(out, bitmap_offset(F.col(user_col), bits))


def running_bitmap_uv(views: DataFrame, time_col: str = "event_time", order_col: str = "arrival_id",
                      size: str = "1 hour", width: int = DEFAULT_WIDTH) -> DataFrame:
    """After each view (in ``order_col`` order), distinct offsets so far in its window.

    A view sets a new bit when it is the first of its (window, offset); the running count of
    those first views is the bitmap's population count after the view.
    """
    secs = interval_seconds(size)
    w = views.withColumn("window_end", bucket_end(F.col(time_col), secs))
    w = row_number_by(w, ["window_end", "offset"], order_col, "_nth", width)
    w = w.withColumn("_new", (F.col("_nth") == 1).cast("bigint"))
    return running_aggregate(w, ["window_end"], order_col, F.col("_new"), "uv", "sum", True, width).drop("_nth", "_new")


def count_window_uv(views: DataFrame, keys: list[str], user_col: str, order_col: str, n: int = 10,
                    width: int = DEFAULT_WIDTH) -> DataFrame:
    """Distinct users in each full block of ``n`` consecutive rows per keys."""
    numbered = row_number_by(views, keys, order_col, "_rn", width)
    blocks = numbered.withColumn("block", F.floor((F.col("_rn") - 1) / n).cast("bigint"))
    out = blocks.groupBy(*keys, "block").agg(F.count(F.lit(1)).alias("_n"), F.countDistinct(user_col).alias("uv"))
    return out.filter(F.col("_n") == n).drop("_n")


def sliding_distinct(views: DataFrame, member: Column, time_col: str = "event_time", size: str = "1 day",
                     slide: str = "60 seconds") -> DataFrame:
    """Exact distinct ``member`` values per window of ``size`` sliding by ``slide``.

    A view at slide index ``m`` lies in the windows ending at slides ``m + 1 .. m + k`` with
    ``k = size / slide``. Rather than copying each view into ``k`` windows, each member's
    distinct slide indices are merged into maximal runs of covered window ends, every run adds
    +1 at its first end and -1 after its last, and a prefix sum of those edges
    gives the number of members covering each window. Work grows with distinct
    (member, slide) pairs, not with ``k``.
    """
    slide_s = interval_seconds(slide)
    k = interval_seconds(size) // slide_s
    if k * slide_s != interval_seconds(size):
        raise ValueError("window size must be a multiple of the slide")
    slide_us = slide_s * 1_000_000
    idx = F.floor(F.unix_micros(time_col) / F.lit(slide_us)).cast("bigint")
    pairs = views.select(member.alias("_m"), idx.alias("_i")).dropna().distinct()
    prev = running_aggregate(pairs, ["_m"], "_i", F.col("_i"), "_prev", "max", inclusive=False, width=k * 16)
    starts = prev.withColumn("_new", (F.col("_prev").isNull() | (F.col("_i") - F.col("_prev") > k)).cast("bigint"))
    # A running aggregate reads its input twice, so the steps between them are computed once and kept.
    runs = running_aggregate(saved(starts), ["_m"], "_i", F.col("_new"), "_run", "sum", width=k * 16)
    spans = runs.groupBy("_m", "_run").agg((F.min("_i") + 1).alias("_first"), (F.max("_i") + k).alias("_last"))
    edges = spans.select(F.col("_first").alias("_e"), F.lit(1).cast("bigint").alias("_d")).unionAll(
        spans.select((F.col("_last") + 1).alias("_e"), F.lit(-1).cast("bigint").alias("_d"))
    )
    deltas = saved(edges.groupBy("_e").agg(F.sum("_d").alias("_d")))
    # The count holds from one edge to the next, so only stretches with a count above zero are spelled out.
    cover = running_aggregate(deltas, [], "_e", F.col("_d"), "uv", "sum", width=k)
    cover = running_aggregate(cover.withColumn("_back", -F.col("_e")), [], "_back", F.col("_e"), "_next", "min", inclusive=False, width=k)
    cover = cover.filter(F.col("uv") > 0).select("uv", F.explode(F.sequence("_e", F.col("_next") - 1)).alias("_e"))
    return cover.select(
        F.timestamp_micros(F.col("_e") * F.lit(slide_us)).alias("window_end"), F.col("uv").cast("bigint").alias("uv")
    )


def _shift_union(blocks: DataFrame, shifts: list[int], key: str) -> DataFrame:
    """Union the sketches that land on the same position after shifting ``_s`` by each offset.

    Every sketch row is copied once per offset and the copies meeting at one ``key`` are merged
    by ``hll_union_agg`` (partial merge on the map side), so each call is one shuffle of at most
    ``len(shifts)`` copies per row and the plan grows linearly with the number of calls.
    """
    moved = blocks.select(F.explode(F.array(*[F.col("_s") + F.lit(d) for d in shifts])).alias(key), "_h")
    return moved.groupBy(key).agg(F.hll_union_agg("_h", True).alias("_h"))


def sliding_distinct_approx(views: DataFrame, member: Column, time_col: str = "event_time", size: str = "1 day",
                            slide: str = "60 seconds", lg_k: int = 12) -> DataFrame:
    """HyperLogLog estimate of distinct ``member`` values per window of ``size`` sliding by ``slide``.

    One sketch is built per slide bucket (map-side partial aggregation, so a hot member or
    bucket costs no more than any other). Sketches of ``2**j`` consecutive buckets are then
    built level by level: the block of ``2 * span`` buckets starting at ``s`` is the union of
    the blocks of ``span`` starting at ``s`` and ``s + span``, one shuffle per level, up to the
    largest power of two ``p`` not above ``k = size / slide``. A window's sketch is the union
    of the two blocks of ``p`` buckets starting at its first bucket and ending at its last;
    they overlap, which a sketch union absorbs. Work grows with the number of buckets times
    ``log2(k)``, never with the number of views, and the window set is exact: a window is
    produced when one of its buckets holds a view. ``lg_k`` 12 gives about 1.6% standard
    error; small counts are kept exactly by the sketch's list and set modes.
    """
    slide_s = interval_seconds(slide)
    k = interval_seconds(size) // slide_s
    if k < 1 or k * slide_s != interval_seconds(size):
        raise ValueError("window size must be a positive multiple of the slide")
    slide_us = slide_s * 1_000_000
    idx = F.floor(F.unix_micros(time_col) / F.lit(slide_us)).cast("bigint")
    blocks = (views.select(idx.alias("_s"), member.alias("_m")).dropna()
              .groupBy("_s").agg(F.hll_sketch_agg("_m", lg_k).alias("_h")))
    span = 1
    while span * 2 <= k:
        blocks = _shift_union(blocks, [0, -span], "_s")
        span *= 2
    # The block starting at the window's first bucket (s = e - k) and the one ending at its last.
    windows = _shift_union(blocks, [k, span], "_e")
    # A sketch built in one go is estimated from its history, which depends on the rows' order; a union is not.
    return windows.select(
        F.timestamp_micros(F.col("_e") * F.lit(slide_us)).alias("window_end"),
        F.hll_sketch_estimate(F.hll_union("_h", "_h")).cast("bigint").alias("uv"),
    )
