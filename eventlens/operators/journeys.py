"""What users do over time: sessions, funnels and retention.

All are grouped aggregates: a user with very many rows is reduced inside each task before anything is
shuffled, and windows run only over a user's slots or days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import utc_day
from eventlens.operators.enrich import latest_before


def sessions(rows: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of ``rows(user_id, event_time, arrival_id, url)``, ended by more than ``gap_seconds`` without a row.

    Rows of a user within one slot of ``gap_seconds`` always share a session. So rows are first
    aggregated per user, slot and URL, and only a user's slots are put in order to find the gaps.
    """
    gap = gap_seconds * 1_000_000
    row = F.struct("event_time", "arrival_id", "url")
    slots = rows.groupBy("user_id", F.floor(F.unix_micros("event_time") / gap).alias("slot"), "url").agg(
        F.count("*").alias("views"), F.min(row).alias("first"), F.max(row).alias("last"))
    spans = slots.groupBy("user_id", "slot").agg(F.min("first.event_time").alias("start"), F.max("last.event_time").alias("end"))
    ordered = Window.partitionBy("user_id").orderBy("slot")
    idle = F.unix_micros("start") - F.unix_micros(F.lag("end").over(ordered))
    spans = spans.withColumn("opens", F.when(idle.isNull() | (idle > gap), F.col("start")))
    spans = spans.select("user_id", "slot", F.last("opens", ignorenulls=True).over(ordered).alias("session_start"))
    pages = slots.join(spans, ["user_id", "slot"]).groupBy("user_id", "session_start", "url").agg(
        F.sum("views").alias("views"), F.min("first").alias("first"), F.max("last").alias("last"))
    out = pages.groupBy("user_id", "session_start").agg(
        F.sum("views").alias("views"), F.count("*").alias("pages"), F.min("first").alias("first"), F.max("last").alias("last"))
    return out.select("user_id", "session_start", F.col("last.event_time").alias("session_end"), "views", "pages",
                      F.col("first.url").alias("landing_url"), F.col("last.url").alias("exit_url"))


def daily_funnel(rows: DataFrame, key: str, steps: tuple[str, str, str]) -> DataFrame:
    """Per ``key`` and UTC day of a user's first ``steps[0]``: the users who went on to the second and third step.

    A user's last second and third steps tell who may have gone on. Only the first second step after
    the first one needs another look at the rows, and only at those of that behaviour.
    """
    at = F.struct("event_time", "arrival_id")
    first, second, third = (F.when(F.col("behavior") == s, at) for s in steps)
    users = rows.filter(F.col("behavior").isin(*steps)).groupBy(key, "user_id").agg(
        F.min(first).alias("began"), F.max(second).alias("last_second"), F.max(third).alias("last_third"))
    users = users.filter(F.col("began").isNotNull())
    open_users = users.filter(F.col("last_second") > F.col("began")).select(key, "user_id", "began")
    went_on = rows.filter(F.col("behavior") == steps[1]).join(open_users, [key, "user_id"]).filter(at > F.col("began")).groupBy(
        key, "user_id").agg(F.min(at).alias("went_on"))
    return users.join(went_on, [key, "user_id"], "left").groupBy(key, utc_day(F.col("began.event_time")).alias("day")).agg(
        F.count("*").alias("viewers"), F.count("went_on").alias("carters"),
        F.count(F.when(F.col("last_third") > F.col("went_on"), 1)).alias("buyers"))


def daily_retention(rows: DataFrame) -> DataFrame:
    """Users by the UTC day they were first seen on and the days since then on which they came back."""
    days = rows.select("user_id", utc_day(F.col("event_time")).alias("day")).distinct()
    days = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = days.groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_offset")).agg(F.count("*").alias("users"))
    # Everybody of a cohort is there on its first day.
    size = F.max("users").over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("users") / F.col("cohort_size"))


def not_followed(rows: DataFrame, keys: list[str], first: str, then: str, hours: int = 24) -> DataFrame:
    """``keys, event_time`` of each ``first`` behaviour that no ``then`` followed within ``hours``.

    Those that the rows do not follow for that long are still open and left out.
    """
    wait = hours * 3_600_000_000
    back = rows.select(*keys, "behavior", (-F.unix_micros("event_time")).alias("back_us"))
    last = rows.agg(F.max(F.unix_micros("event_time")).alias("last"))
    # On the reversed clock, the next follow-up is the latest one before.
    begun = back.filter(F.col("behavior") == first).drop("behavior").distinct()
    found = latest_before(begun, back.filter(F.col("behavior") == then), keys, "back_us", F.col("back_us"), "next_us", bucket_us=wait)
    missed = found.filter(F.col("next_us").isNull() | (F.col("back_us") - F.col("next_us") > wait))
    return missed.join(last, -F.col("back_us") <= F.col("last") - wait).select(*keys, F.timestamp_micros(-F.col("back_us")).alias("event_time"))
