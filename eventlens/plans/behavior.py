"""Jobs over raw user-behaviour lines: parsing, page views and unique-visitor counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.bitmap import DEFAULT_BITS, count_bits, merge_bits, set_bits
from eventlens.functions.time import floor_to, utc_day
from eventlens.operators import ingest, journeys, together, visitors
from eventlens.plans.sqlparts import PAGE_VIEWS, USER_BEHAVIOR
from eventlens.session import run_folder, saved, use_utc
from eventlens.sinks.kv import FileKeyValueStore, publish_hash
from eventlens.sources.tables import read_table, read_table_stream, table_path
from eventlens.streaming.final_windows import FinalWindowJob, run_final_windows
from eventlens.streaming.sliding_visitors import run_sliding_distinct

TABLE = "behavior_lines"
PAGE_VIEW = "P"


def parsed_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.parse_user_behavior(read_table(spark, data_dir, TABLE))


def behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.good_rows(parsed_behavior(spark, data_dir))


def page_views(spark: SparkSession, data_dir: str, value: str = PAGE_VIEW) -> DataFrame:
    return behavior(spark, data_dir).filter(F.col("behavior") == value)


def ingest_user_behavior(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed behaviour rows; bad lines are written with their id and reason to ``quarantine`` (a new run
    folder by default)."""
    use_utc(spark)
    parsed = ingest.parse_user_behavior(read_table(spark, data_dir, TABLE))
    ingest.set_aside(parsed, "arrival_id", quarantine or f"{run_folder(spark, 'ingest_user_behavior')}/quarantine")
    return ingest.good_rows(parsed)


def filter_page_views(spark: SparkSession, data_dir: str, value: str = PAGE_VIEW) -> DataFrame:
    """Parsed rows whose behaviour equals ``value`` exactly (case-sensitive)."""
    use_utc(spark)
    return page_views(spark, data_dir, value)


def category_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product category and UTC day of first view: users who viewed, then put in the cart, then bought."""
    use_utc(spark)
    return journeys.daily_funnel(behavior(spark, data_dir), "category_id", (PAGE_VIEW, "C", "B"))


def visitor_retention_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first seen on each UTC day, how many view a page again on each later day."""
    use_utc(spark)
    return journeys.daily_retention(page_views(spark, data_dir))


def products_viewed_together(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """For each product the ``top`` others most often viewed in the same session, to recommend beside it."""
    use_utc(spark)
    found = together.often_together(page_views(spark, data_dir), ["user_id", "session_id"], "product_id", top)
    return found.withColumnsRenamed({"partner": "other_product_id", "groups": "sessions"})


def hourly_uv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users with a page view per UTC hour."""
    use_utc(spark)
    return visitors.hourly_uv(page_views(spark, data_dir), F.col("user_id"))


def abandoned_carts(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Products that a user put in the cart but did not buy within a day: ``user_id, product_id, added_at``."""
    use_utc(spark)
    return journeys.not_followed(behavior(spark, data_dir), ["user_id", "product_id"], "C", "B", hours).withColumnRenamed("event_time", "added_at")


def hourly_uv_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of hourly unique visitors."""
    use_utc(spark)
    return visitors.hourly_uv_approx(page_views(spark, data_dir), F.col("user_id"), rsd=rsd)


def bitmap_views(spark: SparkSession, data_dir: str, bits: int = DEFAULT_BITS) -> DataFrame:
    return visitors.with_offset(page_views(spark, data_dir), "user_id", bits)


def hourly_uv_bitmap(spark: SparkSession, data_dir: str, bits: int = DEFAULT_BITS) -> DataFrame:
    return visitors.hourly_uv(bitmap_views(spark, data_dir, bits), F.col("offset"))


def hourly_uv_bitmap_report(spark: SparkSession, data_dir: str, bits: int = DEFAULT_BITS, store=None,
                            hash_name: str = "uv") -> DataFrame:
    """Hourly distinct bitmap offsets; published as ``window_end text -> uv`` to a hash of ``store``
    (files in a new run folder by default)."""
    use_utc(spark)
    out = hourly_uv_bitmap(spark, data_dir, bits)
    publish_hash(out.select(F.date_format("window_end", "yyyy-MM-dd HH:mm:ss").alias("field"),
                            F.col("uv").cast("string").alias("value"),
                            F.unix_micros("window_end").alias("version")),
                 store or FileKeyValueStore(run_folder(spark, "hourly_uv_bitmap_report")), hash_name)
    return out


def uv_bitmap_running(spark: SparkSession, data_dir: str, bits: int = DEFAULT_BITS) -> DataFrame:
    """After every page view in arrival order, its hour's bitmap count so far."""
    use_utc(spark)
    out = visitors.running_bitmap_uv(bitmap_views(spark, data_dir, bits))
    return out.select("arrival_id", "window_end", "uv")


def uv_bitmap_error_report(spark: SparkSession, data_dir: str, bits: int = DEFAULT_BITS) -> DataFrame:
    """Exact and bitmap hourly unique visitors side by side, with the bitmap's undercount."""
    use_utc(spark)
    views = bitmap_views(spark, data_dir, bits)
    both = views.groupBy(visitors.bucket_end(F.col("event_time"), 3600).alias("window_end")).agg(
        F.countDistinct("user_id").alias("exact_uv"), F.countDistinct("offset").alias("bitmap_uv")
    )
    return both.withColumn("undercount", F.col("exact_uv") - F.col("bitmap_uv"))


def store_hourly_bitmaps(views: DataFrame, path: str) -> None:
    """Write the bitmap of every hour of ``views``, which have ``offset``, to a folder per UTC day under ``path``.

    Days that the views touch are replaced, so they must hold those days whole.
    """
    hours = set_bits(views.withColumn("hour", floor_to(F.col("event_time"), 3600)), ["hour"], "offset")
    # An hour's bitmap is at most as large as its bits, so one task can write it.
    hours.withColumn("day", utc_day(F.col("hour"))).repartition("hour").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def uv_of_periods(spark: SparkSession, path: str) -> DataFrame:
    """Unique visitors per hour, day and week from the stored hourly bitmaps: ``period, period_start, uv``.

    Days are merged from hours and weeks, which start on Monday, from days.
    """
    hours = spark.read.schema("hour timestamp, word bigint, bits bigint, day date").parquet(path)
    days = saved(merge_bits(hours, ["day"]))
    weeks = merge_bits(days.withColumn("week", F.date_trunc("week", F.col("day").cast("timestamp"))), ["week"])
    counts = [count_bits(bitmaps.withColumn("period_start", F.col(period).cast("timestamp")), ["period_start"], "uv").select(
        F.lit(period).alias("period"), "period_start", "uv") for period, bitmaps in (("hour", hours), ("day", days), ("week", weeks))]
    return counts[0].union(counts[1]).union(counts[2])


def uv_period_rollup(spark: SparkSession, data_dir: str, bits: int = DEFAULT_BITS, store: str | None = None) -> DataFrame:
    """Bitmap unique visitors per hour, day and week.

    The views are read once, into hourly bitmaps in the folder ``store`` (in a new run folder by default); longer periods
    come from those, so a visitor seen in several hours counts once in a day and once in a week.
    """
    use_utc(spark)
    store = store or f"{run_folder(spark, 'uv_period_rollup')}/hours"
    store_hourly_bitmaps(bitmap_views(spark, data_dir, bits), store)
    return uv_of_periods(spark, store)


def count_window_uv(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Distinct users per full block of ``n`` consecutive page views of each category."""
    use_utc(spark)
    return visitors.count_window_uv(page_views(spark, data_dir), ["category_id"], "user_id", "arrival_id", n)


def daily_uv_sliding(spark: SparkSession, data_dir: str, size: str = "1 day", slide: str = "60 seconds") -> DataFrame:
    """Exact distinct page-viewing users per one-day window sliding by a minute."""
    use_utc(spark)
    return visitors.sliding_distinct(page_views(spark, data_dir), F.col("user_id"), "event_time", size, slide)


def daily_uv_bitmap_sliding(spark: SparkSession, data_dir: str, bits: int = DEFAULT_BITS, size: str = "1 day",
                            slide: str = "60 seconds") -> DataFrame:
    """Distinct bitmap offsets per one-day window sliding by a minute."""
    use_utc(spark)
    return visitors.sliding_distinct(bitmap_views(spark, data_dir, bits), F.col("offset"), "event_time", size, slide)


def daily_uv_sliding_approx(spark: SparkSession, data_dir: str, size: str = "1 day", slide: str = "60 seconds",
                            lg_k: int = 12) -> DataFrame:
    """HyperLogLog estimate of distinct page-viewing users per one-day window sliding by a minute.

    The windows are exactly those of :func:`daily_uv_sliding`; only the counts are estimates.
    """
    use_utc(spark)
    return visitors.sliding_distinct_approx(page_views(spark, data_dir), F.col("user_id"), "event_time", size, slide, lg_k)


def uv_bitmap_external_store(spark: SparkSession, data_dir: str, bits: int = DEFAULT_BITS, store=None,
                             root: str | None = None, source: str | None = None,
                             max_files_per_trigger: int | None = None, lateness: str = "1 day",
                             count_hash: str = "uv") -> DataFrame:
    """Hourly bitmap unique visitors kept current in a key-value store as page views stream in.

    Each page view maps to its hour and bitmap offset. The set bits of every open hour live in
    the stream's checkpointed state (a first-seen filter on hour and offset), and after every
    micro-batch each touched hour's bit count so far is written to ``count_hash`` in the store,
    field ``yyyy-MM-dd HH:mm:ss`` of the hour's end, last write winning. A replayed batch
    writes the same counts again. Bits of hours the watermark, trailing the newest view by
    ``lateness``, has passed are dropped from the state. Returns the count hash.
    """
    use_utc(spark)
    root = root or run_folder(spark, "uv_bitmap_external_store")
    from eventlens.streaming.runner import run_available

    store = store or FileKeyValueStore(f"{root}/store")
    stream = read_table_stream(spark, source or table_path(data_dir, TABLE), max_files_per_trigger)
    views = ingest.good_rows(ingest.parse_user_behavior(stream)).filter(F.col("behavior") == PAGE_VIEW)
    marked = visitors.with_offset(views, "user_id", bits).withColumn(
        "window_end", visitors.bucket_end(F.col("event_time"), 3600))
    new_bits = (marked.withWatermark("window_end", lateness).dropDuplicates(["window_end", "offset"])
                .select("window_end", "offset"))
    counts = new_bits.groupBy("window_end").agg(F.count(F.lit(1)).alias("uv"))
    hour = F.date_format("window_end", "yyyy-MM-dd HH:mm:ss")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        publish_hash(batch.select(hour.alias("field"), F.col("uv").cast("string").alias("value"),
                                  F.lit(batch_id).cast("bigint").alias("version")), store, count_hash)

    run_available(counts, f"{root}/checkpoint", sink=each_batch, output_mode="update")
    if not isinstance(store, FileKeyValueStore):
        return hourly_uv_bitmap(spark, data_dir, bits)
    got = store.read_hash(spark, count_hash)
    return got.select(F.to_timestamp("field", "yyyy-MM-dd HH:mm:ss").alias("window_end"),
                      F.col("value").cast("bigint").alias("uv"))


def hourly_uv_stream(spark: SparkSession, data_dir: str, delay: str = "10 seconds", root: str | None = None,
                     source: str | None = None, max_files_per_trigger: int | None = None,
                     end_of_input: bool = True) -> DataFrame:
    """Exact hourly unique visitors as a restartable stream with a per-row watermark.

    Each micro-batch writes its distinct (hour, user) pairs of counted page views; an hour's
    count is appended once the watermark passes its end. Returns the hours appended so far.
    """
    use_utc(spark)
    job = FinalWindowJob(root or run_folder(spark, "hourly_uv_stream"))
    stream = read_table_stream(spark, source or table_path(data_dir, TABLE), max_files_per_trigger)
    run_final_windows(
        spark, stream, job,
        prepare=lambda b: ingest.good_rows(ingest.parse_user_behavior(b)).filter(F.col("behavior") == PAGE_VIEW)
        .select("arrival_id", "event_time", "user_id"),
        partial=lambda c: c.select("window_end", "user_id").distinct(),
        final=lambda p: p.groupBy("window_end").agg(F.countDistinct("user_id").alias("uv")),
        time_col="event_time", order_col="arrival_id", delay=delay, size="1 hour", end_of_input=end_of_input,
    )
    return job.read_results(spark, "window_end timestamp, uv bigint")


def daily_uv_sliding_stream(spark: SparkSession, data_dir: str, delay: str = "1 hour", root: str | None = None, source: str | None = None,
                            max_files_per_trigger: int | None = None, end_of_input: bool = True) -> DataFrame:
    """Estimated distinct page-viewing users per one-day window sliding by a minute, as a restartable stream.

    A window is appended once the watermark, ``delay`` behind the newest view, passes its end. Views that come after the
    watermark has passed their minute count in no window. Returns the windows so far: ``window_end, uv``.
    """
    use_utc(spark)
    job = FinalWindowJob(root or run_folder(spark, "daily_uv_sliding_stream"))
    stream = read_table_stream(spark, source or table_path(data_dir, TABLE), max_files_per_trigger)

    def views(batch: DataFrame) -> DataFrame:
        good = ingest.good_rows(ingest.parse_user_behavior(batch))
        return good.filter(F.col("behavior") == PAGE_VIEW).select("arrival_id", "event_time", "user_id")

    return run_sliding_distinct(spark, stream, job, views, time_col="event_time", order_col="arrival_id", member="user_id", delay=delay,
                                size="1 day", slide="60 seconds", end_of_input=end_of_input)


# Reference SQL (DuckDB).

INGEST_USER_BEHAVIOR_SQL = USER_BEHAVIOR
FILTER_PAGE_VIEWS_SQL = PAGE_VIEWS

_HOUR_END = "date_trunc('hour', event_time) + INTERVAL 1 HOUR"

HOURLY_UV_REPORT_SQL = f"SELECT {_HOUR_END} AS window_end, count(DISTINCT user_id) AS uv FROM ({PAGE_VIEWS}) GROUP BY 1"


def _offset_sql(bits: int = DEFAULT_BITS) -> str:
    return (f"list_reduce(list_prepend(0::BIGINT, list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT)), "
            f"lambda h, c: (h * 62 + c) % {bits})")


HOURLY_UV_STREAM_SQL = f"""
SELECT make_timestamp(e_us) AS window_end, count(DISTINCT user_id) AS uv FROM (
  SELECT user_id, ((epoch_us(event_time) // 3600000000) + 1) * 3600000000 AS e_us,
         epoch_us(max(event_time) OVER (ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 10000000 AS wm_us
  FROM ({PAGE_VIEWS}))
WHERE wm_us IS NULL OR wm_us < e_us - 1000 GROUP BY e_us
"""

_BITMAP_VIEWS = f"SELECT *, {_offset_sql()} AS bit_offset FROM ({PAGE_VIEWS})"

HOURLY_UV_BITMAP_REPORT_SQL = f"SELECT {_HOUR_END} AS window_end, count(DISTINCT bit_offset) AS uv FROM ({_BITMAP_VIEWS}) GROUP BY 1"

UV_PERIOD_ROLLUP_SQL = " UNION ALL ".join(
    f"SELECT '{period}' AS period, date_trunc('{period}', event_time)::TIMESTAMP AS period_start, count(DISTINCT bit_offset) AS uv "
    f"FROM ({_BITMAP_VIEWS}) GROUP BY 2" for period in ("hour", "day", "week"))

UV_BITMAP_RUNNING_SQL = f"""
SELECT arrival_id, window_end, sum(first_seen) OVER (PARTITION BY window_end ORDER BY arrival_id) AS uv FROM (
  SELECT arrival_id, {_HOUR_END} AS window_end,
         (row_number() OVER (PARTITION BY {_HOUR_END}, bit_offset ORDER BY arrival_id) = 1)::BIGINT AS first_seen
  FROM ({_BITMAP_VIEWS}))
"""

UV_BITMAP_ERROR_REPORT_SQL = f"""
SELECT window_end, exact_uv, bitmap_uv, exact_uv - bitmap_uv AS undercount FROM (
  SELECT {_HOUR_END} AS window_end, count(DISTINCT user_id) AS exact_uv, count(DISTINCT bit_offset) AS bitmap_uv
  FROM ({_BITMAP_VIEWS}) GROUP BY 1)
"""

COUNT_WINDOW_UV_SQL = f"""
SELECT category_id, block, count(DISTINCT user_id) AS uv FROM (
  SELECT category_id, user_id, (row_number() OVER (PARTITION BY category_id ORDER BY arrival_id) - 1) // 10 AS block
  FROM ({PAGE_VIEWS})) GROUP BY category_id, block HAVING count(*) = 10
"""


def _sliding_sql(member: str, source: str) -> str:
    return f"""
SELECT make_timestamp((m + k) * 60000000) AS window_end, count(DISTINCT {member}) AS uv
FROM (SELECT DISTINCT {member}, epoch_us(event_time) // 60000000 AS m FROM ({source})) v,
     LATERAL (SELECT unnest(generate_series(1, 1440)) AS k) g
GROUP BY m + k
"""


DAILY_UV_SLIDING_SQL = _sliding_sql("user_id", PAGE_VIEWS)
UV_BITMAP_EXTERNAL_STORE_SQL = HOURLY_UV_BITMAP_REPORT_SQL
DAILY_UV_BITMAP_SLIDING_SQL = _sliding_sql("bit_offset", _BITMAP_VIEWS)

CATEGORY_FUNNEL_DAILY_SQL = f"""
WITH b AS (SELECT *, row_number() OVER (ORDER BY event_time, arrival_id) AS n FROM ({USER_BEHAVIOR})),
p AS (SELECT category_id, user_id, min(n) AS p, min(event_time)::DATE AS day FROM b WHERE behavior = 'P' GROUP BY ALL),
c AS (SELECT p.*, (SELECT min(n) FROM b WHERE b.category_id = p.category_id AND b.user_id = p.user_id AND behavior = 'C' AND n > p) AS c FROM p),
f AS (SELECT c.*, (SELECT min(n) FROM b WHERE b.category_id = c.category_id AND b.user_id = c.user_id AND behavior = 'B' AND n > c) AS b FROM c)
SELECT category_id, day, count(*) AS viewers, count(c) AS carters, count(b) AS buyers FROM f GROUP BY ALL
"""

VISITOR_RETENTION_DAILY_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, event_time::DATE AS day FROM ({PAGE_VIEWS})),
c AS (SELECT user_id, min(day) AS cohort_day FROM v GROUP BY user_id),
s AS (SELECT cohort_day, count(*) AS cohort_size FROM c GROUP BY cohort_day)
SELECT cohort_day, (day - cohort_day)::INTEGER AS day_offset, count(*) AS users, any_value(cohort_size) AS cohort_size,
       count(*) / any_value(cohort_size) AS share
FROM v JOIN c USING (user_id) JOIN s USING (cohort_day) GROUP BY cohort_day, day_offset
"""

PRODUCTS_VIEWED_TOGETHER_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, session_id, product_id FROM ({PAGE_VIEWS})),
n AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS sessions
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.session_id = b.session_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, other_product_id) AS rank FROM n QUALIFY rank <= 10
"""

ABANDONED_CARTS_SQL = f"""
WITH b AS ({USER_BEHAVIOR})
SELECT DISTINCT user_id, product_id, event_time AS added_at FROM b c
WHERE behavior = 'C' AND event_time <= (SELECT max(event_time) FROM b) - INTERVAL 24 HOUR
  AND NOT EXISTS (SELECT 1 FROM b p WHERE p.behavior = 'B' AND p.user_id = c.user_id AND p.product_id = c.product_id
                  AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOUR)
"""
