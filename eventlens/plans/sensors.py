"""Jobs over JSON temperature readings: parsing, thresholds, minima and maxima, window counts,
and publishing to relational tables, key-value hashes, search indexes and files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import bucket_end
from eventlens.operators import ingest, lateness, sensors, windows
from eventlens.plans.sqlparts import SENSOR_DT, SENSOR_EPOCH, SITE_SIGNS
from eventlens.session import run_folder, use_utc
from eventlens.sinks import jdbc
from eventlens.sinks.kv import FileKeyValueStore, publish_hash
from eventlens.sinks.search import FileSearchIndex, index_documents
from eventlens.sources.tables import read_table, read_table_stream, table_path
from eventlens.streaming import keyed
from eventlens.streaming.final_windows import FinalWindowJob, with_watermark_from
from eventlens.streaming.runner import run_available
from eventlens.streaming.timed_counts import run_tick_counts

DT_TABLE = "sensor_dt_json"
EPOCH_TABLE = "sensor_epoch_json"
READING = ["record_id", "event_time", "country", "temperature"]


def readings_dt(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    return ingest.good_rows(ingest.parse_sensor_datetime(read_table(spark, data_dir, DT_TABLE), zone))


def readings_epoch(spark: SparkSession, data_dir: str, local_offset: str = "+08:00") -> DataFrame:
    return ingest.good_rows(ingest.parse_sensor_epoch(read_table(spark, data_dir, EPOCH_TABLE), local_offset))


def ingest_sensor_datetime(spark: SparkSession, data_dir: str, zone: str = "UTC", quarantine: str | None = None) -> DataFrame:
    """Typed readings ``record_id, event_time, country, temperature`` from date-time JSON; bad messages go to ``quarantine``."""
    use_utc(spark)
    parsed = ingest.parse_sensor_datetime(read_table(spark, data_dir, DT_TABLE), zone)
    ingest.set_aside(parsed, "record_id", quarantine or f"{run_folder(spark, 'ingest_sensor_datetime')}/quarantine")
    return ingest.good_rows(parsed)


def ingest_sensor_epoch(spark: SparkSession, data_dir: str, local_offset: str = "+08:00", quarantine: str | None = None) -> DataFrame:
    """Typed readings from epoch-millisecond JSON, with the wall clock at ``local_offset``; bad messages go to ``quarantine``."""
    use_utc(spark)
    parsed = ingest.parse_sensor_epoch(read_table(spark, data_dir, EPOCH_TABLE), local_offset)
    ingest.set_aside(parsed, "record_id", quarantine or f"{run_folder(spark, 'ingest_sensor_epoch')}/quarantine")
    return ingest.good_rows(parsed)


def threshold_split(spark: SparkSession, data_dir: str, threshold: float = sensors.THRESHOLD) -> DataFrame:
    """Every reading tagged ``high`` (strictly above, not NaN) or ``low``."""
    use_utc(spark)
    return sensors.threshold_split(readings_dt(spark, data_dir), threshold).select("record_id", "branch", "country", "temperature")


def sensor_threshold_alerts(spark: SparkSession, data_dir: str, threshold: float = sensors.THRESHOLD) -> DataFrame:
    """High readings with the same country's latest earlier low temperature."""
    use_utc(spark)
    out = sensors.prior_low(readings_dt(spark, data_dir), ["country"], "record_id", threshold)
    return out.select("record_id", "country", "temperature", "last_low")


def sensor_alert_episodes(spark: SparkSession, data_dir: str, threshold: float = sensors.THRESHOLD) -> DataFrame:
    """Runs of consecutive high readings per country, so that one heat spell raises one alert."""
    use_utc(spark)
    return sensors.alert_episodes(readings_dt(spark, data_dir), ["country"], "record_id", threshold)


def running_min_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading, its country's coldest whole reading so far."""
    use_utc(spark)
    out = sensors.running_min(readings_dt(spark, data_dir))
    return out.select("record_id", "country", "min_record_id", "min_event_time", "min_temperature")


def sliding_min_reading(spark: SparkSession, data_dir: str, size: str = "60 seconds", slide: str = "15 seconds") -> DataFrame:
    """Coldest whole reading per country and sliding window; the earliest wins a tie."""
    use_utc(spark)
    return windows.window_pick(readings_dt(spark, data_dir), ["country"], "event_time", size, slide,
                               windows.coldest_rank("temperature", "record_id"), ["record_id", "event_time", "temperature"])


def sliding_max_reading(spark: SparkSession, data_dir: str, size: str = "180 seconds", slide: str = "60 seconds") -> DataFrame:
    """Hottest whole reading per country and sliding window; the latest wins a tie."""
    use_utc(spark)
    return windows.window_pick(readings_dt(spark, data_dir), ["country"], "event_time", size, slide,
                               windows.hottest_rank("temperature", "record_id"), ["record_id", "event_time", "temperature"],
                               lowest=False)


def tumbling_min_reduce(spark: SparkSession, data_dir: str, size: str = "60 seconds") -> DataFrame:
    """Per country and minute: the lowest temperature and the time of the window's first reading."""
    use_utc(spark)
    w = F.window("event_time", size)
    return readings_epoch(spark, data_dir).groupBy("country", w.alias("_w")).agg(
        F.min_by("event_time", "record_id").alias("first_time"), F.min("temperature").alias("min_temperature")
    ).select("country", F.col("_w.end").alias("window_end"), "first_time", "min_temperature")


def window_running_count(spark: SparkSession, data_dir: str, size: str = "1 hour", every: str | None = None) -> DataFrame:
    """After each reading, its country's count so far in its hour (or, with ``every``, per tick)."""
    use_utc(spark)
    rows = readings_epoch(spark, data_dir)
    if every:
        return sensors.window_tick_count(rows, ["country"], size, every)
    return sensors.window_running_count(rows, ["country"], "record_id", size).select("record_id", "country", "window_end", "count")


def merge_sensor_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sensor forms as one typed stream, duplicates kept, tagged with their side."""
    use_utc(spark)
    left = readings_dt(spark, data_dir).select(F.lit("datetime").alias("side"), *READING)
    right = readings_epoch(spark, data_dir).select(F.lit("epoch").alias("side"), *READING)
    return left.unionByName(right)


def sensor_high_share_hourly(spark: SparkSession, data_dir: str, threshold: float = sensors.THRESHOLD) -> DataFrame:
    """Per country and UTC hour: readings, high readings and their share."""
    use_utc(spark)
    rows = sensors.threshold_split(readings_dt(spark, data_dir), threshold)
    out = rows.groupBy("country", bucket_end(F.col("event_time"), 3600).alias("window_end")).agg(
        F.count(F.lit(1)).alias("readings"), F.count(F.when(F.col("branch") == "high", 1)).alias("high")
    )
    return out.withColumn("high_share", F.col("high") / F.col("readings"))


def _derby(spark: SparkSession, job: str, url: str | None) -> str:
    return url or jdbc.derby_url(os.path.join(run_folder(spark, job), "db"))


def sensor_min_upsert(spark: SparkSession, data_dir: str, url: str | None = None, table: str = "SENSOR_MIN") -> DataFrame:
    """Coldest temperature per country, upserted into ``table``; returns the table's rows.

    The minimum is computed in Spark and merged with the rows already stored, so a rerun or
    a replayed batch leaves the same table.
    """
    use_utc(spark)
    url = _derby(spark, "sensor_min_upsert", url)
    batch_min = readings_dt(spark, data_dir).groupBy("country").agg(F.min("temperature").alias("temperature"))
    upsert_min(batch_min, url, table)
    return jdbc.from_storable(jdbc.read(spark, url, table), ["temperature"])


def upsert_min(batch_min: DataFrame, url: str, table: str) -> None:
    """Merge per-country minima into ``table`` (temperature stored as exact text, NaN allowed)."""
    spark = batch_min.sparkSession
    try:
        stored = jdbc.from_storable(jdbc.read(spark, url, table), ["temperature"])
        both = batch_min.unionByName(stored.join(batch_min.select("country"), "left_semi"))
        batch_min = both.groupBy("country").agg(F.min("temperature").alias("temperature"))
    except Exception as err:  # the table does not exist before the first write
        if "does not exist" not in str(err) and "TABLE_OR_VIEW_NOT_FOUND" not in str(err):
            raise
    jdbc.upsert(jdbc.to_storable(batch_min, ["temperature"]), url, table, ["country"],
                column_types="country VARCHAR(16000), temperature VARCHAR(32)")


def sensor_latest_upsert(spark: SparkSession, data_dir: str, url: str | None = None, table: str = "SENSOR_LATEST") -> DataFrame:
    """Each country's newest reading (greatest event time, then record id) merged into ``table``."""
    use_utc(spark)
    url = _derby(spark, "sensor_latest_upsert", url)
    rows = readings_epoch(spark, data_dir)
    latest = rows.groupBy("country").agg(F.max_by(F.struct("record_id", "event_time", "temperature"),
                                                  F.struct("event_time", "record_id")).alias("_r"))
    latest = latest.select("country", "_r.record_id", "_r.event_time", "_r.temperature")
    jdbc.upsert(jdbc.to_storable(latest, ["temperature"]), url, table, ["country"],
                column_types="country VARCHAR(16000), temperature VARCHAR(32)", newer_by=["event_time", "record_id"])
    return jdbc.from_storable(jdbc.read(spark, url, table), ["temperature"])


def sensor_reading_append(spark: SparkSession, data_dir: str, url: str | None = None, table: str = "SENSOR_READING") -> DataFrame:
    """Append typed epoch readings to ``table``; returns the table's rows."""
    use_utc(spark)
    url = _derby(spark, "sensor_reading_append", url)
    rows = readings_epoch(spark, data_dir).select("record_id", "event_time", "local_time", "country", "temperature")
    jdbc.append(jdbc.to_storable(rows, ["temperature"]), url, table,
                column_types="country VARCHAR(16000), temperature VARCHAR(32)")
    back = jdbc.from_storable(jdbc.read(spark, url, table), ["temperature"])
    return back.withColumn("local_time", F.col("local_time").cast("timestamp_ntz"))


def sensor_min_hash_publish(spark: SparkSession, data_dir: str, store=None, hash_name: str = "sensor_min") -> DataFrame:
    """Publish each running minimum as ``HSET hash country temperature``; returns the final hash.

    Every row of the running minimum is a write in record-id order; the last write of a
    country holds its overall minimum, so replays leave the same hash.
    """
    use_utc(spark)
    store = store or FileKeyValueStore(run_folder(spark, "sensor_min_hash_publish"))
    mins = sensors.running_min(readings_dt(spark, data_dir))
    writes = mins.select(F.col("country").alias("field"), F.col("min_temperature").cast("string").alias("value"),
                         F.col("record_id").alias("version"))
    publish_hash(writes, store, hash_name)
    return store.read_hash(spark, hash_name)


def sensor_search_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    mins = sensors.running_min(readings_dt(spark, data_dir))
    return mins.select(F.col("record_id").alias("doc_id"), "country",
                       F.col("min_temperature").cast("string").alias("temperature"),
                       F.date_format("min_event_time", "yyyy-MM-dd HH:mm:ss").alias("dt"))


def sensor_search_index_docs(spark: SparkSession, data_dir: str, client=None, index: str = "sensor") -> DataFrame:
    """Index each running-minimum row as a document of three strings, ID = the reading's record id."""
    use_utc(spark)
    client = client or FileSearchIndex(run_folder(spark, "sensor_search_index_docs"))
    index_documents(sensor_search_docs(spark, data_dir), index, client)
    if isinstance(client, FileSearchIndex):
        return client.read(spark, index, ["country", "temperature", "dt"])
    return sensor_search_docs(spark, data_dir)


# Keeps empty texts apart from nulls (a trimmed field is never a lone control character), and quotes, line breaks and outer spaces as they are.
CSV_FORMAT = {"header": "false", "nullValue": "\x00", "emptyValue": "", "quoteAll": "true", "escape": '"', "multiLine": "true",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def sensor_csv_archive(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write readings as header-less CSV into a new folder and read them back with their schema."""
    use_utc(spark)
    path = path or os.path.join(run_folder(spark, "sensor_csv_archive"), "csv")
    readings_dt(spark, data_dir).select(*READING).write.mode("errorifexists").options(**CSV_FORMAT).csv(path)
    return spark.read.schema("record_id bigint, event_time timestamp, country string, temperature double").options(**CSV_FORMAT).csv(path)


def sensor_threshold_stream(spark: SparkSession, data_dir: str, threshold: float = sensors.THRESHOLD,
                            root: str | None = None, source: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """High-reading alerts with the country's prior low, as a restartable stream.

    Each country's last low reading is kept in ``<root>/checkpoint`` and the alerts go to
    ``<root>/alerts``, so a resumed run neither loses the stored low nor repeats an alert.
    Returns the alerts written so far.
    """
    use_utc(spark)
    root = root or run_folder(spark, "sensor_threshold_stream")
    stream = read_table_stream(spark, source or table_path(data_dir, DT_TABLE), max_files_per_trigger)
    keyed.run_carried(spark, stream, keyed.prior_lows(threshold), lambda b: ingest.good_rows(ingest.parse_sensor_datetime(b)),
                      f"{root}/checkpoint", f"{root}/alerts")
    return spark.read.schema(f"{keyed.LOW_OUT}, batch_id long").parquet(f"{root}/alerts").drop("batch_id")


def hourly_count_ticks(spark: SparkSession, data_dir: str, delay: str = "1 hour", root: str | None = None, source: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A country's readings so far in the hour, reported by a restartable stream every 10 seconds of event time that bring readings.

    Ticks that end within ``delay`` of the latest reading are still open and not reported yet. Equals
    ``window_running_count(every="10 seconds")`` for the others.
    """
    use_utc(spark)
    root = root or run_folder(spark, "hourly_count_ticks")
    stream = read_table_stream(spark, source or table_path(data_dir, EPOCH_TABLE), max_files_per_trigger)
    readings = ingest.good_rows(ingest.parse_sensor_epoch(stream)).select("country", "event_time")
    run_tick_counts(readings, "country", f"{root}/checkpoint", f"{root}/counts", delay)
    return spark.read.schema("key string, window_end timestamp, tick_end timestamp, count long").parquet(f"{root}/counts").withColumnRenamed("key", "country")


def sensor_site_outages(spark: SparkSession, data_dir: str, hours: int = 6, root: str | None = None, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Sites that sent nothing for more than ``hours``, as a restartable stream over messages in order of publishing.

    ``<root>/reports`` gets a row without an end while a site is silent and one with its end when it sends again.
    Returns one row per outage with what is known of it so far.
    """
    use_utc(spark)
    root = root or run_folder(spark, "sensor_site_outages")
    stream = read_table_stream(spark, source or table_path(data_dir, EPOCH_TABLE), max_files_per_trigger)
    keyed.run_carried(spark, stream, keyed.silences(hours), ingest.parse_site_signs, f"{root}/checkpoint", f"{root}/reports")
    reports = spark.read.schema(f"{keyed.SILENCE_OUT}, batch_id long").parquet(f"{root}/reports")
    return reports.groupBy("site", "silent_from").agg(F.max("silent_until").alias("silent_until"))


HOUR_FOLDER = "yyyy-MM-dd--HH"


def archive_line(readings: DataFrame) -> DataFrame:
    """``bucket`` (UTC hour folder) and one line per reading: a JSON object, so no text can break the line."""
    time = F.date_format("event_time", "yyyy-MM-dd HH:mm:ss").alias("event_time")
    line = F.to_json(F.struct("record_id", time, "country", F.col("temperature").cast("string").alias("temperature")))
    return readings.select(F.date_format("event_time", HOUR_FOLDER).alias("bucket"), line.alias("value"))


def sensor_hourly_text_archive(spark: SparkSession, data_dir: str, root: str | None = None, source: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive readings as text lines in hourly folders, exactly once across restarts.

    Each line is a JSON object with record_id, event_time, country and temperature. A file-stream sink partitioned
    by ``bucket`` writes ``<root>/text/bucket=<yyyy-MM-dd--HH>/`` and keeps a log of committed
    files, so a replayed micro-batch never leaves a second copy. Returns one row per line read
    back from the folders: ``bucket`` and the line's ``record_id``.
    """
    use_utc(spark)
    root = root or run_folder(spark, "sensor_hourly_text_archive")
    stream = read_table_stream(spark, source or table_path(data_dir, DT_TABLE), max_files_per_trigger)
    lines = archive_line(ingest.good_rows(ingest.parse_sensor_datetime(stream)))
    out = os.path.join(root, "text")
    query = (lines.writeStream.format("text").partitionBy("bucket").option("path", out)
             .option("checkpointLocation", os.path.join(root, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    back = spark.read.schema("value string, bucket string").text(out)
    return back.select("bucket", F.get_json_object("value", "$.record_id").cast("bigint").alias("record_id"))


def sensor_hourly_count_upsert(spark: SparkSession, data_dir: str, delay: str = "1 second", url: str | None = None,
                               table: str = "SENSOR_HOURLY", root: str | None = None, source: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings per country and UTC hour, counted as a stream and upserted into ``table`` after every micro-batch.

    Rows behind the arrival-order watermark, which goes on from earlier batches, are dropped. A later call with
    the same ``root`` resumes. Returns the table's rows.
    """
    use_utc(spark)
    job = FinalWindowJob(root or run_folder(spark, "sensor_hourly_count_upsert"))
    url = url or jdbc.derby_url(f"{job.root}/db")
    stream = read_table_stream(spark, source or table_path(data_dir, EPOCH_TABLE), max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = ingest.good_rows(ingest.parse_sensor_epoch(batch)).select("record_id", "event_time", "country").persist()
        try:
            prior = job.prior_mark(spark, batch_id)
            counts = hourly_counts(with_watermark_from(prior, rows, "event_time", "record_id", delay))
            add_counts(counts, url, table, job.root, batch_id)
            job.keep_mark(rows, "event_time", prior, batch_id)
        finally:
            rows.unpersist()

    run_available(stream, job.checkpoint, sink=each_batch)
    return jdbc.read(spark, url, table).select("window_start", "window_end", "country", "count")


def hourly_counts(marked: DataFrame) -> DataFrame:
    """Rows per hour and country that their ``watermark`` has not passed."""
    ends = lateness.counted_window_ends("event_time", "watermark", "1 hour", "1 hour")
    out = marked.filter(F.size(ends) > 0).groupBy(bucket_end(F.col("event_time"), 3600).alias("window_end"), "country").agg(
        F.count(F.lit(1)).alias("count"))
    return out.select((F.col("window_end") - F.expr("INTERVAL 1 HOUR")).alias("window_start"), "window_end", "country", "count")


def add_counts(counts: DataFrame, url: str, table: str, stream: str, batch_id: int) -> None:
    """Add a micro-batch's counts to those in ``table``, once however often the batch is replayed.

    Each row keeps which batch of which stream changed it last and its count before. A stream that starts anew counts anew.
    """
    types = "country VARCHAR(16000), counted_by VARCHAR(4000)"
    keys = ["window_end", "country"]
    counts = counts.select("*", F.lit(0).cast("bigint").alias("count_before"), F.lit(batch_id).cast("bigint").alias("last_batch"),
                           F.lit(stream).alias("counted_by"))
    jdbc.append(counts.limit(0), url, table, column_types=types)
    before = F.when(F.col("last_batch") < batch_id, F.col("count")).otherwise(F.col("count_before"))
    stored = jdbc.read(counts.sparkSession, url, table).filter(F.col("counted_by") == stream).select(*keys, before.alias("before"))
    base = F.coalesce("before", F.lit(0))
    added = counts.join(stored, keys, "left").withColumns({"count": F.col("count") + base, "count_before": base})
    jdbc.upsert(added.select(*counts.columns), url, table, keys, column_types=types)


# Reference SQL (DuckDB).

INGEST_SENSOR_DATETIME_SQL = SENSOR_DT
INGEST_SENSOR_EPOCH_SQL = SENSOR_EPOCH
SENSOR_CSV_ARCHIVE_SQL = SENSOR_DT
SENSOR_HOURLY_TEXT_ARCHIVE_SQL = f"SELECT strftime(event_time, '%Y-%m-%d--%H') AS bucket, record_id FROM ({SENSOR_DT})"
SENSOR_READING_APPEND_SQL = SENSOR_EPOCH

_HIGH = "(temperature > 38 AND NOT isnan(temperature))"

THRESHOLD_SPLIT_SQL = f"SELECT record_id, CASE WHEN {_HIGH} THEN 'high' ELSE 'low' END AS branch, country, temperature FROM ({SENSOR_DT})"

SENSOR_THRESHOLD_ALERTS_SQL = f"""
SELECT record_id, country, temperature, last_low FROM (
  SELECT *, {_HIGH} AS high,
         last(CASE WHEN NOT {_HIGH} THEN temperature END IGNORE NULLS)
           OVER (PARTITION BY country ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_low
  FROM ({SENSOR_DT})) WHERE high
"""

SENSOR_THRESHOLD_STREAM_SQL = SENSOR_THRESHOLD_ALERTS_SQL

RUNNING_MIN_READING_SQL = f"""
SELECT record_id, country, m.o AS min_record_id, m.e AS min_event_time, m.t AS min_temperature FROM (
  SELECT record_id, country,
         min({{'t': temperature, 'o': record_id, 'e': event_time}}) OVER (PARTITION BY country ORDER BY record_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
  FROM ({SENSOR_DT}))
"""


def _pick_sql(size: int, slide: int, agg: str, rank: str) -> str:
    return f"""
SELECT country, make_timestamp(e_us) AS window_end, r.record_id, r.event_time, r.temperature FROM (
  SELECT country, e_us, {agg}({{'record_id': record_id, 'event_time': event_time, 'temperature': temperature}}, {rank}) AS r
  FROM (SELECT *, ((epoch_us(event_time) // {slide * 1000000}) + 1 + k) * {slide * 1000000} AS e_us
        FROM ({SENSOR_DT}) s, LATERAL (SELECT unnest(generate_series(0, {size // slide - 1})) AS k) g)
  GROUP BY country, e_us)
"""


SLIDING_MIN_READING_SQL = _pick_sql(60, 15, "arg_min", "{'t': temperature, 'o': record_id}")
SLIDING_MAX_READING_SQL = _pick_sql(180, 60, "arg_max", "{'n': NOT isnan(temperature), 't': temperature, 'o': record_id}")

TUMBLING_MIN_REDUCE_SQL = f"""
SELECT country, date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       arg_min(event_time, record_id) AS first_time, min(temperature) AS min_temperature
FROM ({SENSOR_EPOCH}) GROUP BY country, date_trunc('minute', event_time)
"""

WINDOW_RUNNING_COUNT_SQL = f"""
SELECT record_id, country, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       count(*) OVER (PARTITION BY country, date_trunc('hour', event_time) ORDER BY record_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM ({SENSOR_EPOCH})
"""

MERGE_SENSOR_STREAMS_SQL = f"""
SELECT 'datetime' AS side, record_id, event_time, country, temperature FROM ({SENSOR_DT})
UNION ALL SELECT 'epoch' AS side, record_id, event_time, country, temperature FROM ({SENSOR_EPOCH})
"""

SENSOR_HIGH_SHARE_HOURLY_SQL = f"""
SELECT country, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end, count(*) AS readings,
       count(*) FILTER (WHERE {_HIGH}) AS high, (count(*) FILTER (WHERE {_HIGH}))::DOUBLE / count(*) AS high_share
FROM ({SENSOR_DT}) GROUP BY country, date_trunc('hour', event_time)
"""

SENSOR_MIN_UPSERT_SQL = f"SELECT country, min(temperature) AS temperature FROM ({SENSOR_DT}) GROUP BY country"

SENSOR_LATEST_UPSERT_SQL = f"""
SELECT country, r.record_id, r.event_time, r.temperature FROM (
  SELECT country, arg_max({{'record_id': record_id, 'event_time': event_time, 'temperature': temperature}},
                          {{'e': event_time, 'o': record_id}}) AS r
  FROM ({SENSOR_EPOCH}) GROUP BY country)
"""

SENSOR_MIN_HASH_PUBLISH_SQL = f"SELECT country AS field, min(temperature)::VARCHAR AS value FROM ({SENSOR_DT}) GROUP BY country"

SENSOR_SEARCH_INDEX_DOCS_SQL = f"""
SELECT record_id AS doc_id, country, min_temperature::VARCHAR AS temperature, strftime(min_event_time, '%Y-%m-%d %H:%M:%S') AS dt
FROM ({RUNNING_MIN_READING_SQL})
"""

SENSOR_HOURLY_COUNT_UPSERT_SQL = f"""
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       country, count(*) AS count
FROM (SELECT *, max(event_time) OVER (ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 SECOND AS wm
      FROM ({SENSOR_EPOCH}))
WHERE wm IS NULL OR epoch_us(wm) < epoch_us(date_trunc('hour', event_time) + INTERVAL 1 HOUR) - 1000
GROUP BY 1, 2, 3
"""

SENSOR_SITE_OUTAGES_SQL = f"""
SELECT site, sent AS silent_from, next_sent AS silent_until
FROM (SELECT site, sent, lead(sent) OVER (PARTITION BY site ORDER BY sent) AS next_sent FROM ({SITE_SIGNS}) WHERE site <> '')
WHERE epoch_us(coalesce(next_sent, (SELECT max(sent) FROM ({SITE_SIGNS})))) - epoch_us(sent) > 6 * 3600000000
"""

SENSOR_ALERT_EPISODES_SQL = f"""
SELECT country, min(record_id) AS first_record_id, arg_min(event_time, record_id) AS first_event_time,
       arg_min(temperature, record_id) AS first_temperature, max(record_id) AS last_record_id,
       arg_max(event_time, record_id) AS last_event_time, arg_max(temperature, record_id) AS last_temperature,
       count(*) AS readings, any_value(prior_low) AS prior_low
FROM (
  SELECT *, count(*) FILTER (WHERE NOT high) OVER w AS run,
         last_value(CASE WHEN NOT high THEN temperature END IGNORE NULLS) OVER w AS prior_low
  FROM (SELECT *, temperature > 38 AND NOT isnan(temperature) AS high FROM ({SENSOR_DT}))
  WINDOW w AS (PARTITION BY country ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE high GROUP BY country, run
"""
