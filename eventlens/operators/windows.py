"""Time-window aggregates: sliding and tumbling counts, page views with unique users, and the
coldest or hottest whole row of each window.

Windows are epoch-aligned and half-open ``[end - size, end)``; rows are labelled by the end.
They are Spark's ``window()``: a row is copied into its ``size / slide`` windows inside the
scan stage and partial aggregates are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import interval_seconds


def _duration(text: str) -> str:
    return f"{interval_seconds(text)} seconds"


def with_windows(df: DataFrame, time_col: str, size: str, slide: str | None = None) -> DataFrame:
    """One row per (row, window holding it), with ``window_end``."""
    w = F.window(time_col, _duration(size), _duration(slide or size))
    return df.withColumn("_window", w).withColumn("window_end", F.col("_window.end")).drop("_window")


def window_count(df: DataFrame, keys: Sequence[str], time_col: str, size: str, slide: str | None = None,
                 out: str = "views") -> DataFrame:
    """Rows per keys and window: ``keys..., window_end, out``."""
    w = F.window(time_col, _duration(size), _duration(slide or size))
    return df.groupBy(*keys, w.alias("_w")).agg(F.count(F.lit(1)).alias(out)).select(
        *keys, F.col("_w.end").alias("window_end"), out
    )


def window_pv_uv(df: DataFrame, keys: Sequence[str], user_col: str, time_col: str, size: str,
                 slide: str | None = None) -> DataFrame:
    """Rows (``pv``) and distinct users (``uv``) per keys and window.

    A user's rows within one slide are counted first. Of a user's slides in a window only the last one counts the user, so
    it is enough to know how soon the user comes back, and no user is copied into the windows.
    """
    step = interval_seconds(slide or size) * 1_000_000
    slides = interval_seconds(size) * 1_000_000 // step
    pane = F.floor(F.unix_micros(time_col) / step).alias("_pane")
    panes = df.groupBy(*keys, user_col, pane).agg(F.count(F.lit(1)).alias("_n"))
    after = F.lead("_pane").over(Window.partitionBy(*keys, user_col).orderBy("_pane")) - F.col("_pane")
    counts = F.when(F.col(user_col).isNull(), 0).otherwise(F.least(F.coalesce(after, F.lit(slides)), F.lit(slides)))
    panes = panes.withColumn("_counts", counts).groupBy(*keys, "_pane", "_counts").agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_users"))
    copied = panes.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(slides - 1))))
    return copied.groupBy(*keys, (F.col("_pane") + F.col("_k")).alias("_last")).agg(
        F.sum("_n").alias("pv"), F.sum(F.when(F.col("_k") < F.col("_counts"), F.col("_users")).otherwise(0)).alias("uv")
    ).select(*keys, F.timestamp_micros((F.col("_last") + 1) * step).alias("window_end"), "pv", "uv")


def window_pick(df: DataFrame, keys: Sequence[str], time_col: str, size: str, slide: str | None,
                rank: Column, row_cols: Sequence[str], lowest: bool = True) -> DataFrame:
    """The whole row with the lowest (or highest) ``rank`` struct per keys and window."""
    w = F.window(time_col, _duration(size), _duration(slide or size))
    agg = F.min_by if lowest else F.max_by
    picked = df.groupBy(*keys, w.alias("_w")).agg(agg(F.struct(*row_cols), rank).alias("_row"))
    return picked.select(*keys, F.col("_w.end").alias("window_end"), *[F.col(f"_row.{c}").alias(c) for c in row_cols])


def coldest_rank(temp: str, order_col: str) -> Column:
    """Lowest temperature first, NaN above every number, then the earliest row."""
    return F.struct(F.col(temp), F.col(order_col))


def hottest_rank(temp: str, order_col: str) -> Column:
    """Highest temperature first, NaN only when nothing else is there, then the latest row."""
    return F.struct((~F.isnan(temp)).alias("_num"), F.col(temp), F.col(order_col))
