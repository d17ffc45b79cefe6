"""Top-N rows per window and the plain-text ranking report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import bucket_end, interval_seconds
from eventlens.session import saved

# Text of the ranking report: a time line, one line per ranked URL, then a rule of 19 '='.
REPORT_TIME_PREFIX = "时间："
REPORT_URL_PREFIX = "URL:"
REPORT_VIEWS_PREFIX = " 访问量："
REPORT_RULE = "=" * 19
REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.S"


def top_n(counts: DataFrame, n: int = 5, group: str = "window_end", item: str = "url",
          score: str = "views") -> DataFrame:
    """The ``n`` items with the highest score in each group, ties by item ascending.

    ``rank`` starts at 1 with no gaps. Spark plans the filtered ``row_number`` as a
    window group limit, so each task keeps only its local top ``n`` before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(F.col(score).desc(), F.col(item).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n).select(group, "rank", item, score)


def top_n_of_many(rows: DataFrame, size: str, slide: str, n: int = 5, time_col: str = "event_time", item: str = "url") -> DataFrame:
    """``top_n`` of the rows per item and sliding window, for so many items that few can reach the top.

    Rows are counted once per item and pane of one slide. A window's n-th highest total is at least the n-th highest count of
    any of its panes, and an item that reaches it has at least an equal share of it in one pane. Only
    items with such a pane are added up over the window, and their result is exact.
    """
    step, panes = interval_seconds(slide), interval_seconds(size) // interval_seconds(slide)
    number = F.floor(F.unix_micros(time_col) / (step * 1_000_000)).alias("pane")
    counts = saved(rows.groupBy(item, number).agg(F.count("*").alias("n")))
    # Windows are numbered by their last pane.
    windows_of, panes_of = F.sequence("pane", F.col("pane") + panes - 1), F.sequence(F.col("window") - panes + 1, "window")
    best = Window.partitionBy("pane").orderBy(F.col("n").desc())
    floors = counts.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= n).groupBy("pane").agg(
        F.when(F.count("*") == n, F.min("n")).otherwise(0).alias("floor"))
    needed = saved(floors.select(F.explode(windows_of).alias("window"), "floor").groupBy("window").agg(F.max("floor").alias("needed")))
    least = needed.select(F.explode(panes_of).alias("pane"), "needed").groupBy("pane").agg(F.min("needed").alias("least"))
    hopeful = counts.join(least, "pane").filter(F.col("n") * panes >= F.col("least"))
    hopeful = hopeful.select(item, "n", F.explode(windows_of).alias("window")).join(needed, "window").filter(F.col("n") * panes >= F.col("needed"))
    chosen = hopeful.select(item, "window").distinct().withColumn("pane", F.explode(panes_of))
    totals = chosen.join(counts, [item, "pane"]).groupBy(item, "window").agg(F.sum("n").alias("views"))
    return top_n(totals.withColumn("window_end", F.timestamp_micros((F.col("window") + 1) * step * 1_000_000)), n, item=item)


def risers(rows: DataFrame, seconds: int, n: int = 5, time_col: str = "event_time", item: str = "url") -> DataFrame:
    """The ``n`` items per window of ``seconds`` whose rows rose most since the window before: with ``views, previous_views``.

    Each window's count also counts as the next one's previous count, so no window is joined with another.
    """
    counts = rows.groupBy(item, bucket_end(F.col(time_col), seconds).alias("window_end")).agg(F.count("*").alias("views"))
    following = F.col("window_end") + F.make_dt_interval(secs=F.lit(seconds))
    both = counts.withColumn("previous_views", F.lit(0)).unionByName(
        counts.select(item, following.alias("window_end"), F.lit(0).alias("views"), F.col("views").alias("previous_views")))
    both = both.groupBy(item, "window_end").agg(F.sum("views").alias("views"), F.sum("previous_views").alias("previous_views"))
    order = Window.partitionBy("window_end").orderBy((F.col("views") - F.col("previous_views")).desc(), F.col(item).asc())
    ranked = both.filter("views > previous_views").withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= n).select("window_end", "rank", item, "views", "previous_views")


def text_report(top: DataFrame, group: str = "window_end") -> DataFrame:
    """One report per window: the time line, one ``URL:<url> 访问量：<views>`` line per rank, a rule.

    The window time is written in the session zone, which the jobs pin to UTC.
    """
    entries = top.groupBy(group).agg(F.array_sort(F.collect_list(F.struct("rank", "url", "views"))).alias("_e"))
    lines = F.transform(
        "_e", lambda e: F.concat(F.lit(REPORT_URL_PREFIX), e["url"], F.lit(REPORT_VIEWS_PREFIX), e["views"].cast("string"))
    )
    report = F.concat_ws(
        "\n",
        F.concat(F.lit(REPORT_TIME_PREFIX), F.date_format(group, REPORT_TIME_FORMAT)),
        F.array_join(lines, "\n"),
        F.lit(REPORT_RULE),
    )
    return entries.select(group, report.alias("report"))
