"""Jobs over raw web-server access-log lines: parsing, hot pages, page views and late data."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import ingest, journeys, lateness, ranking, windows
from eventlens.plans.sqlparts import ACCESS_LOG
from eventlens.session import run_folder, use_utc
from eventlens.sources.tables import read_table, read_table_stream, table_path
from eventlens.streaming.final_windows import FinalWindowJob, run_final_windows
from eventlens.streaming.late_updates import run_late_updates
from eventlens.streaming.runner import run_available

TABLE = "access_log_lines"


def parsed_access_log(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    return ingest.parse_access_log(read_table(spark, data_dir, TABLE), zone)


def access_log(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    return ingest.good_rows(parsed_access_log(spark, data_dir, zone))


def text_scan(spark: SparkSession, data_dir: str, root: str | None = None, source: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw log lines read as a stream, one row per line, text unchanged (empty lines and CRs stay).

    Lines go to ``<root>/lines``, each once; a later call with the same ``root`` reads only files that are new
    since. Returns all lines delivered.
    """
    root = root or run_folder(spark, "text_scan")
    stream = read_table_stream(spark, source or table_path(data_dir, TABLE), max_files_per_trigger).select("arrival_id", "value")
    run_available(stream, f"{root}/checkpoint", path=f"{root}/lines")
    return spark.read.schema("arrival_id bigint, value string").parquet(f"{root}/lines")


def ingest_access_log(spark: SparkSession, data_dir: str, zone: str = "UTC", quarantine: str | None = None) -> DataFrame:
    """Typed access-log rows ``arrival_id, ip, user_id, event_time, method, url``.

    Bad lines are written with their id and reason to ``quarantine`` (a new run folder by default).
    """
    use_utc(spark)
    parsed = parsed_access_log(spark, data_dir, zone)
    ingest.set_aside(parsed, "arrival_id", quarantine or f"{run_folder(spark, 'ingest_access_log')}/quarantine")
    return ingest.good_rows(parsed)


def sliding_url_count(spark: SparkSession, data_dir: str, size: str = "30 seconds", slide: str = "5 seconds") -> DataFrame:
    """Views per URL and sliding window, labelled by window end."""
    use_utc(spark)
    return windows.window_count(access_log(spark, data_dir), ["url"], "event_time", size, slide)


def hot_pages_report(spark: SparkSession, data_dir: str, size: str = "30 seconds", slide: str = "5 seconds",
                     n: int = 5) -> DataFrame:
    """The ``n`` most viewed URLs of every sliding window: ``window_end, rank, url, views``."""
    use_utc(spark)
    counts = windows.window_count(access_log(spark, data_dir), ["url"], "event_time", size, slide)
    return ranking.top_n(counts, n)


def hot_pages_of_many(spark: SparkSession, data_dir: str, size: str = "30 seconds", slide: str = "5 seconds", n: int = 5) -> DataFrame:
    """The hot pages report for logs with very many URLs: those that cannot reach the top are not followed through the windows."""
    use_utc(spark)
    return ranking.top_n_of_many(access_log(spark, data_dir), size, slide, n)


def hot_pages_text_report(spark: SparkSession, data_dir: str, size: str = "30 seconds", slide: str = "5 seconds",
                          n: int = 5) -> DataFrame:
    """One text report per window listing its top URLs and their views."""
    return ranking.text_report(hot_pages_report(spark, data_dir, size, slide, n))


def sliding_pv_uv(spark: SparkSession, data_dir: str, size: str = "60 seconds", slide: str = "5 seconds") -> DataFrame:
    """Page views and distinct user strings per URL and sliding window, nothing dropped."""
    use_utc(spark)
    return windows.window_pv_uv(access_log(spark, data_dir), ["url"], "user_id", "event_time", size, slide)


def late_data_routing(spark: SparkSession, data_dir: str, delay: str = "2 seconds", size: str = "60 seconds",
                      slide: str = "5 seconds", allowed_lateness: str = "10 seconds",
                      side_output: str | None = None) -> DataFrame:
    """Classify every parsed row against its arrival-order watermark, per sliding window.

    Rows late for every window are also written to ``side_output`` (parquet) when given.
    """
    use_utc(spark)
    rows = access_log(spark, data_dir).select("arrival_id", "event_time")
    marked = lateness.with_row_watermark(rows, "event_time", "arrival_id", delay)
    out = lateness.classify_lateness(marked, "event_time", "watermark", size, slide, allowed_lateness)
    out = out.select("arrival_id", "event_time", "watermark", "on_time", "correcting", "missed", "status")
    side_output = side_output or f"{run_folder(spark, 'late_data_routing')}/late"
    out.filter(F.col("status") == "late").write.mode("errorifexists").parquet(side_output)
    return out


def page_pv_uv_late_routing(spark: SparkSession, data_dir: str, delay: str = "2 seconds", size: str = "60 seconds",
                            slide: str = "5 seconds", allowed_lateness: str = "10 seconds",
                            side_output: str | None = None) -> DataFrame:
    """Page views and unique users per URL and window, counting rows within the allowed lateness.

    Rows that miss all their windows go to ``side_output`` with their watermark (a new run folder by default).
    """
    use_utc(spark)
    rows = access_log(spark, data_dir).select("arrival_id", "event_time", "url", "user_id")
    marked = lateness.with_row_watermark(rows, "event_time", "arrival_id", delay)
    ends = lateness.counted_window_ends("event_time", "watermark", size, slide, allowed_lateness)
    marked = marked.withColumn("_ends", ends)
    side_output = side_output or f"{run_folder(spark, 'page_pv_uv_late_routing')}/late"
    (marked.filter(F.size("_ends") == 0).select("arrival_id", "event_time", "watermark")
     .write.mode("errorifexists").parquet(side_output))
    counted = marked.select("url", "user_id", F.explode("_ends").alias("window_end"))
    return counted.groupBy("url", "window_end").agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("user_id").alias("uv"))


def trending_pages(spark: SparkSession, data_dir: str, seconds: int = 300, n: int = 5) -> DataFrame:
    """The ``n`` pages whose views rose most from one five-minute window to the next."""
    use_utc(spark)
    return ranking.risers(ingest.good_rows(ingest.parse_access_log(read_table(spark, data_dir, "rush_log_lines"))), seconds, n)


def visitor_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each known visitor's page requests grouped into sessions, with length, landing page and exit page.

    More than ``gap_seconds`` between two requests of a visitor start a new session; anonymous rows are left out.
    """
    use_utc(spark)
    return journeys.sessions(access_log(spark, data_dir).filter(F.col("user_id") != "-"), gap_seconds)


def hot_pages_stream(spark: SparkSession, data_dir: str, delay: str = "10 seconds", size: str = "30 seconds",
                     slide: str = "5 seconds", n: int = 5, root: str | None = None, source: str | None = None,
                     max_files_per_trigger: int | None = None, end_of_input: bool = True) -> DataFrame:
    """Hot pages as a restartable stream: rows behind their arrival-order watermark are dropped
    from the windows it has passed, and each window's top ``n`` is appended once final.

    A later run with the same ``root`` resumes from its checkpoint. Returns the rankings
    appended so far (all windows when ``end_of_input``).
    """
    use_utc(spark)
    job = FinalWindowJob(root or run_folder(spark, "hot_pages_stream"))
    stream = read_table_stream(spark, source or table_path(data_dir, TABLE), max_files_per_trigger)
    run_final_windows(
        spark, stream, job,
        prepare=lambda b: ingest.good_rows(ingest.parse_access_log(b)).select("arrival_id", "event_time", "url"),
        partial=lambda c: c.groupBy("url", "window_end").agg(F.count(F.lit(1)).alias("views")),
        final=lambda p: ranking.top_n(p.groupBy("url", "window_end").agg(F.sum("views").alias("views")), n),
        time_col="event_time", order_col="arrival_id", delay=delay, size=size, slide=slide, end_of_input=end_of_input,
    )
    return job.read_results(spark, "window_end timestamp, rank int, url string, views bigint")


def hot_pages_late_updates(spark: SparkSession, data_dir: str, delay: str = "2 seconds", size: str = "60 seconds",
                           slide: str = "5 seconds", allowed_lateness: str = "10 seconds", n: int = 5, root: str | None = None,
                           source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The corrected top ``n`` URLs of a window each time a row within the allowed lateness changes them.

    Reads the busy site's log as a restartable stream. A list carries the ``arrival_id`` of the row that changed it.
    """
    use_utc(spark)
    stream = read_table_stream(spark, source or table_path(data_dir, "rush_log_lines"), max_files_per_trigger)
    return run_late_updates(
        spark, stream, root or run_folder(spark, "hot_pages_late_updates"),
        lambda b: ingest.good_rows(ingest.parse_access_log(b)).select("arrival_id", "event_time", "url"),
        delay=delay, size=size, slide=slide, lateness=allowed_lateness, n=n)


# Reference SQL (DuckDB) for the jobs above, over the raw table registered by name.

def _window_ends(size: int, slide: int) -> str:
    return (f"make_timestamp(((epoch_us(event_time) // {slide * 1000000}) + 1 + k) * {slide * 1000000}) AS window_end "
            f"FROM ({ACCESS_LOG}) a, LATERAL (SELECT unnest(generate_series(0, {size // slide - 1})) AS k) g")


INGEST_ACCESS_LOG_SQL = ACCESS_LOG

TEXT_SCAN_SQL = "SELECT arrival_id, value FROM access_log_lines"

SLIDING_URL_COUNT_SQL = f"SELECT url, window_end, count(*) AS views FROM (SELECT url, {_window_ends(30, 5)}) GROUP BY url, window_end"

HOT_PAGES_REPORT_SQL = f"""
SELECT window_end, rank::INTEGER AS rank, url, views FROM (
  SELECT window_end, url, views, row_number() OVER (PARTITION BY window_end ORDER BY views DESC, url ASC) AS rank
  FROM ({SLIDING_URL_COUNT_SQL})
) WHERE rank <= 5
"""

_STREAM_COUNTS = f"""
SELECT url, make_timestamp(e_us) AS window_end, count(*) AS views FROM (
  SELECT url, e_us, wm_us FROM (
    SELECT url, ((epoch_us(event_time) // 5000000) + 1 + k) * 5000000 AS e_us,
           epoch_us(max(event_time) OVER (ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 10000000 AS wm_us
    FROM ({ACCESS_LOG}) a, LATERAL (SELECT unnest(generate_series(0, 5)) AS k) g))
WHERE wm_us IS NULL OR wm_us < e_us - 1000 GROUP BY url, e_us
"""

HOT_PAGES_STREAM_SQL = f"""
SELECT window_end, rank::INTEGER AS rank, url, views FROM (
  SELECT window_end, url, views, row_number() OVER (PARTITION BY window_end ORDER BY views DESC, url ASC) AS rank
  FROM ({_STREAM_COUNTS})
) WHERE rank <= 5
"""

HOT_PAGES_TEXT_REPORT_SQL = f"""
SELECT window_end,
       '时间：' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.' || (extract(microsecond FROM window_end) % 1000000 // 100000)::VARCHAR
       || chr(10) || string_agg('URL:' || url || ' 访问量：' || views::VARCHAR, chr(10) ORDER BY rank) || chr(10) || '==================='
       AS report
FROM ({HOT_PAGES_REPORT_SQL}) GROUP BY window_end
"""

VISITOR_SESSIONS_SQL = f"""
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS views, count(DISTINCT url) AS pages,
       arg_min(url, n) AS landing_url, arg_max(url, n) AS exit_url
FROM (
  SELECT *, row_number() OVER w AS n, sum(opens) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM (
    SELECT *, CASE WHEN event_time - lag(event_time) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM ({ACCESS_LOG}) WHERE user_id <> '-' WINDOW w AS (PARTITION BY user_id ORDER BY event_time, arrival_id))
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time, arrival_id))
GROUP BY user_id, session
"""

SLIDING_PV_UV_SQL = f"""
SELECT url, window_end, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM (SELECT url, user_id, {_window_ends(60, 5)}) GROUP BY url, window_end
"""

_WATERMARKED = f"""
SELECT *, max(event_time) OVER (ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 SECOND AS watermark
FROM ({ACCESS_LOG})
"""

_ROW_WINDOWS = f"""
SELECT arrival_id, event_time, watermark, url, user_id,
       ((epoch_us(event_time) // 5000000) + 1 + k) * 5000000 AS e_us, epoch_us(watermark) AS wm_us
FROM ({_WATERMARKED}) a, LATERAL (SELECT unnest(generate_series(0, 11)) AS k) g
"""

LATE_DATA_ROUTING_SQL = f"""
SELECT arrival_id, event_time, watermark, on_time::INTEGER AS on_time, correcting::INTEGER AS correcting,
       (12 - on_time - correcting)::INTEGER AS missed,
       CASE WHEN on_time = 0 AND correcting = 0 THEN 'late' WHEN on_time = 0 THEN 'correcting' ELSE 'on_time' END AS status
FROM (
  SELECT arrival_id, event_time, watermark,
         count(*) FILTER (WHERE wm_us IS NULL OR wm_us < e_us - 1000) AS on_time,
         count(*) FILTER (WHERE wm_us >= e_us - 1000 AND wm_us < e_us - 1000 + 10000000) AS correcting
  FROM ({_ROW_WINDOWS}) GROUP BY arrival_id, event_time, watermark
)
"""

PAGE_PV_UV_LATE_ROUTING_SQL = f"""
SELECT url, make_timestamp(e_us) AS window_end, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM ({_ROW_WINDOWS}) WHERE wm_us IS NULL OR wm_us < e_us - 1000 + 10000000
GROUP BY url, e_us
"""

_RUSH_WINDOWS = _ROW_WINDOWS.replace("access_log_lines", "rush_log_lines")

HOT_PAGES_LATE_UPDATES_SQL = f"""
WITH r AS MATERIALIZED (SELECT arrival_id, url, e_us, coalesce(wm_us >= e_us - 1000, false) AS correcting FROM ({_RUSH_WINDOWS})
                        WHERE wm_us IS NULL OR wm_us < e_us - 1000 + 10000000),
c AS (SELECT arrival_id, e_us, url AS risen FROM r WHERE correcting),
v AS (SELECT c.e_us, c.arrival_id, risen, r.url, count(*) AS views FROM c JOIN r ON r.e_us = c.e_us AND r.arrival_id <= c.arrival_id GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY e_us, arrival_id ORDER BY views DESC, url) AS rank FROM v),
t AS (SELECT *, bool_or(url = risen) OVER (PARTITION BY e_us, arrival_id) AS changed FROM k WHERE rank <= 5)
SELECT make_timestamp(e_us) AS window_end, arrival_id, rank::INTEGER AS rank, url, views FROM t WHERE changed
"""

HOT_PAGES_OF_MANY_SQL = HOT_PAGES_REPORT_SQL

TRENDING_PAGES_SQL = f"""
WITH c AS (SELECT url, epoch_us(event_time) // 300000000 + 1 AS w, count(*) AS views
           FROM ({ACCESS_LOG.replace("access_log_lines", "rush_log_lines")}) GROUP BY ALL),
r AS (SELECT c.w, c.url, c.views, coalesce(p.views, 0) AS previous_views FROM c LEFT JOIN c p ON p.url = c.url AND p.w = c.w - 1)
SELECT make_timestamp(w * 300000000) AS window_end, row_number() OVER (PARTITION BY w ORDER BY views - previous_views DESC, url) AS rank,
       url, views, previous_views
FROM r WHERE views > previous_views QUALIFY rank <= 5
"""
