"""Jobs over raw ad-click lines: parsing, the daily click cap and its blacklist warnings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import utc_day
from eventlens.operators import fraud, ingest
from eventlens.plans.sqlparts import AD_CLICKS
from eventlens.session import run_folder, use_utc
from eventlens.sources.tables import read_table, read_table_stream, table_path
from eventlens.streaming.batch_table import BatchTable
from eventlens.streaming.runner import run_available

TABLE = "ad_click_lines"
CLICK_COLUMNS = ["arrival_id", "user_id", "ad_id", "province", "city", "event_time"]
CLICK_SCHEMA = "arrival_id bigint, user_id bigint, ad_id bigint, province string, city string, event_time timestamp"
BAD_LINE_SCHEMA = "arrival_id bigint, value string, error string"
WARNING_SCHEMA = "user_id bigint, ad_id bigint, day date, event_time timestamp, arrival_id bigint, message string"
RESTATEMENT_SCHEMA = ("file_id bigint, day date, clicks_before bigint, clicks_after bigint, passed_before bigint, "
                      "passed_after bigint")
COUNT_SCHEMA = "user_id bigint, ad_id bigint, clicks bigint, day date"


def parsed_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.parse_ad_clicks(read_table(spark, data_dir, TABLE))


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.good_rows(parsed_clicks(spark, data_dir))


def ingest_ad_clicks(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed clicks. Lines with too few fields, bad ids or fractional times are written with their id
    and reason to ``quarantine`` (a new run folder by default)."""
    use_utc(spark)
    parsed = parsed_clicks(spark, data_dir)
    ingest.set_aside(parsed, "arrival_id", quarantine or f"{run_folder(spark, 'ingest_ad_clicks')}/quarantine")
    return ingest.good_rows(parsed)


def filter_first_field(spark: SparkSession, data_dir: str, needle: str = "123") -> DataFrame:
    """Raw click lines whose first comma field (untrimmed) contains ``needle``."""
    lines = read_table(spark, data_dir, TABLE)
    first = F.substring_index(F.col("value"), ",", 1)
    return lines.filter(first.contains(needle)).select("arrival_id", "value")


def numbered_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.number_clicks(clicks(spark, data_dir))


def ad_click_fraud_guard(spark: SparkSession, data_dir: str, n: int = 100, root: str | None = None) -> DataFrame:
    """Clicks under the daily cap of ``n`` per user, ad and UTC day.

    Under ``root`` (a new run folder by default), ``quarantine`` gets the unparsable lines, ``clicks`` the
    passing clicks and ``warnings`` one row per offender and day. The clicks are numbered once: those that raise a
    warning are written beside the passing ones, in a partition of their own.
    """
    use_utc(spark)
    root = root or run_folder(spark, "ad_click_fraud_guard")
    parsed = parsed_clicks(spark, data_dir)
    ingest.set_aside(parsed, "arrival_id", f"{root}/quarantine")
    numbered = fraud.number_clicks(ingest.good_rows(parsed)).filter(F.col(fraud.CLICK_NO) <= n + 1)
    numbered.withColumn("over", F.col(fraud.CLICK_NO) > n).write.mode("errorifexists").partitionBy("over").parquet(f"{root}/clicks")
    written = spark.read.schema(f"{numbered._jdf.schema().toDDL()}, over boolean").parquet(f"{root}/clicks")
    fraud.warnings(written.filter("over"), n).write.mode("errorifexists").parquet(f"{root}/warnings")
    return written.filter("NOT over").select(*CLICK_COLUMNS)


def click_blacklist(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """One warning per user, ad and day, raised by click ``n + 1``."""
    use_utc(spark)
    return fraud.warnings(numbered_clicks(spark, data_dir), n)


def repeat_click_offenders(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Users and ads with more than ``n`` clicks on two or more UTC days: ``user_id, ad_id, days, warnings``.

    Reads the landing files' lines. Only the number of a day's clicks matters, so they are counted, not numbered.
    """
    use_utc(spark)
    rows = ingest.good_rows(ingest.parse_ad_clicks(read_table(spark, data_dir, "ad_click_files")))
    over = rows.groupBy("user_id", "ad_id", utc_day(F.col("event_time")).alias("day")).count().filter(F.col("count") > n)
    out = over.groupBy("user_id", "ad_id").agg(F.sort_array(F.collect_list("day")).alias("days"), F.count("*").alias("warnings"))
    return out.filter(F.col("warnings") >= 2)


def click_traffic_daily_summary(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Per UTC day: parsed, passed, dropped and warned clicks, and capped pairs."""
    use_utc(spark)
    return fraud.daily_summary(numbered_clicks(spark, data_dir), n)


def passed_clicks_by_province_hourly(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Passing clicks and distinct users per province and UTC hour."""
    use_utc(spark)
    passed = fraud.passing(numbered_clicks(spark, data_dir), n)
    w = F.window("event_time", "3600 seconds")
    return passed.groupBy("province", w.alias("_w")).agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("user_id").alias("users")
    ).select("province", F.col("_w.end").alias("window_end"), "clicks", "users")


def click_cap_by_arrival_day(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The daily cap with the day taken from the wall clock when the clicks are ingested.

    Counters reset on the ingestion day rather than the click's own day, so a replay of old
    files counts all of them as one day. Returns the passing clicks with their ``ingest_day``.
    """
    use_utc(spark)
    numbered = fraud.number_clicks(clicks(spark, data_dir), day=utc_day(F.current_timestamp()))
    return fraud.passing(numbered, n).select(*CLICK_COLUMNS, F.col("day").alias("ingest_day"))


def _stream_folders(spark: SparkSession, job: str, root: str | None) -> str:
    return root or run_folder(spark, job)


def resumable_click_ingest(spark: SparkSession, data_dir: str, root: str | None = None, source: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Incremental ingestion of raw click lines into a typed table and a quarantine.

    The lines are read as a file stream. Each micro-batch is parsed once; its good rows go to
    ``<root>/clicks/batch_id=<n>`` and its bad lines, with the reason, to
    ``<root>/quarantine/batch_id=<n>``. A batch replayed after a failure replaces its own
    folders, and the checkpoint in ``<root>/checkpoint`` records which files are done, so
    running the job again with the same ``root`` resumes without writing any line twice.
    Returns the typed table as written so far.
    """
    use_utc(spark)
    root = _stream_folders(spark, "resumable_click_ingest", root)
    stream = read_table_stream(spark, source or table_path(data_dir, TABLE), max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_ad_clicks(batch.select("arrival_id", "value"), keep_value=True).persist()
        try:
            ingest.good_rows(parsed).select(*CLICK_COLUMNS).write.mode("overwrite").parquet(
                os.path.join(root, "clicks", f"batch_id={batch_id}"))
            parsed.filter(F.col(ingest.ERROR).isNotNull()).select("arrival_id", "value", ingest.ERROR).write.mode(
                "overwrite").parquet(os.path.join(root, "quarantine", f"batch_id={batch_id}"))
        finally:
            parsed.unpersist()

    run_available(stream, os.path.join(root, "checkpoint"), sink=each_batch)
    return read_batches(spark, os.path.join(root, "clicks"), CLICK_SCHEMA)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of per-batch folders written by a streaming job, without the batch column."""
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    return spark.read.schema(schema).parquet(path).select(*names)


def total_clicks(counts: DataFrame) -> DataFrame:
    """Clicks per user, ad and day from the counts of several batches or files."""
    return counts.groupBy("user_id", "ad_id", "day").agg(F.sum("clicks").alias("clicks"))


def ad_click_fraud_stream(spark: SparkSession, data_dir: str, n: int = 100, root: str | None = None,
                          source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The daily click cap and blacklist as a restartable stream.

    Each micro-batch numbers its clicks per user, ad and UTC day in arrival order and adds the counts
    that earlier batches left for those days. Clicks 1 to ``n`` are written to ``<root>/passed``, the
    warning raised by click ``n + 1`` to ``<root>/warnings`` and the batch's own counts to ``<root>/counts``,
    all per batch, so that a replayed batch replaces its output. Counts are partitioned by day and only
    the days of a batch are read, so a click counts however late it comes. Returns the passing clicks.
    """
    use_utc(spark)
    root = _stream_folders(spark, "ad_click_fraud_stream", root)
    stream = read_table_stream(spark, source or table_path(data_dir, TABLE), max_files_per_trigger)
    keys = ["user_id", "ad_id", "day"]
    counts = BatchTable(spark, f"{root}/counts", COUNT_SCHEMA, "day")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        numbered = fraud.number_clicks(ingest.good_rows(ingest.parse_ad_clicks(batch))).persist()
        try:
            days = [r["day"] for r in numbered.select("day").distinct().collect()]
            earlier = total_clicks(counts.before(batch_id).filter(F.col("day").isin(days))).withColumnRenamed("clicks", "earlier")
            number = F.col(fraud.CLICK_NO) + F.coalesce("earlier", F.lit(0))
            total = numbered.join(earlier, keys, "left").withColumn(fraud.CLICK_NO, number)
            for name, rows in (("passed", fraud.passing(total, n).select(*CLICK_COLUMNS)), ("warnings", fraud.warnings(total, n))):
                rows.write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")
            counts.add(numbered.groupBy(*keys).agg(F.count("*").alias("clicks")), batch_id, total_clicks)
        finally:
            numbered.unpersist()

    run_available(stream, os.path.join(root, "checkpoint"), sink=each_batch)
    return read_batches(spark, os.path.join(root, "passed"), CLICK_SCHEMA)


def click_day_restatements(spark: SparkSession, data_dir: str, n: int = 100, root: str | None = None, source: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """For each landing file, the UTC days whose click totals it changes, with the totals before and after.

    ``passed_*`` counts at most ``n`` clicks per user, ad and day. A file changes only the pairs it holds, so each
    micro-batch needs the counts of earlier ones for its own days alone. They are kept in ``<root>/counts``, the
    result in ``<root>/restatements`` and bad lines in ``<root>/quarantine``, all per batch id. Returns the result so far.
    """
    use_utc(spark)
    root = _stream_folders(spark, "click_day_restatements", root)
    stream = read_table_stream(spark, source or table_path(data_dir, "ad_click_files"), max_files_per_trigger)
    known = BatchTable(spark, f"{root}/counts", COUNT_SCHEMA, "day")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_ad_clicks(batch, keep_value=True).persist()
        ingest.set_aside(parsed, "arrival_id", f"{root}/quarantine/batch_id={batch_id}", "overwrite")
        files = batch.select("arrival_id", "file_id")
        rows = ingest.good_rows(parsed).join(files, "arrival_id").withColumn("day", utc_day(F.col("event_time")))
        counts = rows.groupBy("file_id", "day", "user_id", "ad_id").agg(F.count("*").alias("clicks")).persist()
        try:
            days = [r["day"] for r in counts.select("day").distinct().collect()]
            earlier = known.before(batch_id).filter(F.col("day").isin(days))
            fraud.restated_days(counts, earlier, n).write.mode("overwrite").parquet(f"{root}/restatements/batch_id={batch_id}")
            known.add(total_clicks(counts), batch_id, total_clicks)
        finally:
            counts.unpersist()
            parsed.unpersist()

    run_available(stream, f"{root}/checkpoint", sink=each_batch)
    return read_batches(spark, f"{root}/restatements", RESTATEMENT_SCHEMA)


def fraud_stream_warnings(spark: SparkSession, root: str) -> DataFrame:
    """The warnings written by :func:`ad_click_fraud_stream` under ``root``."""
    return read_batches(spark, os.path.join(root, "warnings"), WARNING_SCHEMA)


# Reference SQL (DuckDB).

INGEST_AD_CLICKS_SQL = AD_CLICKS

RESUMABLE_CLICK_INGEST_SQL = AD_CLICKS

FILTER_FIRST_FIELD_SQL = "SELECT arrival_id, value FROM ad_click_lines WHERE contains(split_part(value, ',', 1), '123')"

_NUMBERED = f"""
SELECT *, event_time::DATE AS day,
       row_number() OVER (PARTITION BY user_id, ad_id, event_time::DATE ORDER BY arrival_id) AS click_no
FROM ({AD_CLICKS})
"""

AD_CLICK_FRAUD_GUARD_SQL = f"SELECT arrival_id, user_id, ad_id, province, city, event_time FROM ({_NUMBERED}) WHERE click_no <= 100"

AD_CLICK_FRAUD_STREAM_SQL = AD_CLICK_FRAUD_GUARD_SQL

CLICK_BLACKLIST_SQL = f"""
SELECT user_id, ad_id, day, event_time, arrival_id,
       '用户' || user_id::VARCHAR || ' 对广告：' || ad_id::VARCHAR || ' 点击超过 100 次' AS message
FROM ({_NUMBERED}) WHERE click_no = 101
"""

REPEAT_CLICK_OFFENDERS_SQL = f"""
WITH over AS (SELECT user_id, ad_id, event_time::DATE AS day FROM ({AD_CLICKS.replace("ad_click_lines", "ad_click_files")})
              GROUP BY ALL HAVING count(*) > 100)
SELECT user_id, ad_id, list(day ORDER BY day) AS days, count(*) AS warnings FROM over GROUP BY ALL HAVING count(*) >= 2
"""

CLICK_TRAFFIC_DAILY_SUMMARY_SQL = f"""
SELECT day, count(*) AS clicks, count(*) FILTER (WHERE click_no <= 100) AS passed,
       count(*) FILTER (WHERE click_no > 100) AS dropped, count(*) FILTER (WHERE click_no = 101) AS warnings,
       count(DISTINCT (user_id, ad_id)) FILTER (WHERE click_no = 101) AS capped_pairs
FROM ({_NUMBERED}) GROUP BY day
"""

PASSED_CLICKS_BY_PROVINCE_HOURLY_SQL = f"""
SELECT province, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end, count(*) AS clicks,
       count(DISTINCT user_id) AS users
FROM ({_NUMBERED}) WHERE click_no <= 100 GROUP BY province, date_trunc('hour', event_time)
"""

CLICK_DAY_RESTATEMENTS_SQL = f"""
WITH c AS (SELECT file_id, event_time::DATE AS day, row_number() OVER (PARTITION BY user_id, ad_id, event_time::DATE ORDER BY file_id) AS click_no
           FROM ({AD_CLICKS.replace("ad_click_lines", "ad_click_files")}) JOIN ad_click_files USING (arrival_id)),
f AS (SELECT file_id, day, count(*) AS clicks, count(*) FILTER (WHERE click_no <= 100) AS passed FROM c GROUP BY ALL)
SELECT file_id, day, (sum(clicks) OVER w - clicks)::BIGINT AS clicks_before, (sum(clicks) OVER w)::BIGINT AS clicks_after,
       (sum(passed) OVER w - passed)::BIGINT AS passed_before, (sum(passed) OVER w)::BIGINT AS passed_after
FROM f WINDOW w AS (PARTITION BY day ORDER BY file_id)
"""
