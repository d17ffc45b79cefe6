"""Daily click caps per user and ad, with one blacklist warning per offending group and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import utc_day
from eventlens.operators.prefix import DEFAULT_WIDTH, row_number_by

# Warning text of the click blacklist: '用户<user> 对广告：<ad> 点击超过 <n> 次'.
WARNING_USER = "用户"
WARNING_AD = " 对广告："
WARNING_OVER = " 点击超过 "
WARNING_TIMES = " 次"

CLICK_NO = "click_no"


def number_clicks(clicks: DataFrame, keys: Sequence[str] = ("user_id", "ad_id"), time_col: str = "event_time",
                  order_col: str = "arrival_id", day: Column | None = None, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``day`` (UTC date of ``time_col`` unless given) and ``click_no``, the 1-based position
    of the click among its keys' clicks that day in ``order_col`` order."""
    day = utc_day(F.col(time_col)) if day is None else day
    with_day = clicks.withColumn("day", day)
    return row_number_by(with_day, [*keys, "day"], order_col, CLICK_NO, width)


def passing(numbered: DataFrame, n: int = 100) -> DataFrame:
    """Clicks numbered 1 to ``n``."""
    return numbered.filter(F.col(CLICK_NO) <= n)


def warning_message(user: Column, ad: Column, n: int) -> Column:
    return F.concat(F.lit(WARNING_USER), user.cast("string"), F.lit(WARNING_AD), ad.cast("string"),
                    F.lit(WARNING_OVER), F.lit(str(n)), F.lit(WARNING_TIMES))


def warnings(numbered: DataFrame, n: int = 100, keys: Sequence[str] = ("user_id", "ad_id"),
             time_col: str = "event_time", order_col: str = "arrival_id") -> DataFrame:
    """One row per keys and day whose click ``n + 1`` exists: that click, and the warning text."""
    hit = numbered.filter(F.col(CLICK_NO) == n + 1)
    return hit.select(*keys, "day", time_col, order_col,
                      warning_message(F.col(keys[0]), F.col(keys[1]), n).alias("message"))


def daily_summary(numbered: DataFrame, n: int = 100) -> DataFrame:
    """Per day: parsed clicks, passed, dropped, warnings and distinct capped pairs."""
    return numbered.groupBy("day").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count(F.when(F.col(CLICK_NO) <= n, 1)).alias("passed"),
        F.count(F.when(F.col(CLICK_NO) > n, 1)).alias("dropped"),
        F.count(F.when(F.col(CLICK_NO) == n + 1, 1)).alias("warnings"),
        F.count_distinct(F.when(F.col(CLICK_NO) == n + 1, F.struct("user_id", "ad_id"))).alias("capped_pairs"),
    )


def restated_days(counts: DataFrame, earlier: DataFrame, n: int = 100) -> DataFrame:
    """Per file and day of ``counts(file_id, day, user_id, ad_id, clicks)``: the day's clicks and passing clicks before and after it.

    ``earlier(day, user_id, ad_id, clicks)`` holds what files before these brought.
    """
    pair = ["day", "user_id", "ad_id"]
    known = earlier.groupBy(*pair).agg(F.sum("clicks").alias("known"))
    totals = known.groupBy("day").agg(F.sum("known").alias("clicks_known"), F.sum(F.least("known", F.lit(n))).alias("passed_known"))
    so_far = F.sum("clicks").over(Window.partitionBy(*pair).orderBy("file_id")) + F.coalesce("known", F.lit(0))
    rows = counts.join(known, pair, "left").withColumn("so_far", so_far)
    passed = F.least("so_far", F.lit(n)) - F.least(F.col("so_far") - F.col("clicks"), F.lit(n))
    days = rows.groupBy("file_id", "day").agg(F.sum("clicks").alias("clicks"), F.sum(passed).alias("passed")).join(totals, "day", "left")
    by_file = Window.partitionBy("day").orderBy("file_id")
    for name in ("clicks", "passed"):
        days = days.withColumn(f"{name}_after", F.sum(name).over(by_file) + F.coalesce(f"{name}_known", F.lit(0)))
        days = days.withColumn(f"{name}_before", F.col(f"{name}_after") - F.col(name))
    return days.select("file_id", "day", "clicks_before", "clicks_after", "passed_before", "passed_after")
