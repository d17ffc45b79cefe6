"""Data-quality report over the raw input tables: rows parsed, rows rejected and repeated rows."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import ingest, lateness
from eventlens.plans.sqlparts import ACCESS_LOG, AD_CLICKS, ENVELOPES, SENSOR_DT, SENSOR_EPOCH, USER_BEHAVIOR
from eventlens.session import run_folder, stored, use_utc
from eventlens.sources.tables import read_table

# Each raw table with its id column and the parser of its ingestion job.
SOURCES: list[tuple[str, str, Callable[..., DataFrame]]] = [
    ("ad_click_lines", "arrival_id", ingest.parse_ad_clicks),
    ("access_log_lines", "arrival_id", ingest.parse_access_log),
    ("behavior_lines", "arrival_id", ingest.parse_user_behavior),
    ("score_envelopes", "record_id", ingest.parse_envelopes),
    ("sensor_dt_json", "record_id", ingest.parse_sensor_datetime),
    ("sensor_epoch_json", "record_id", ingest.parse_sensor_epoch),
]


def source_quality(raw: DataFrame, source: str, parse: Callable[..., DataFrame]) -> DataFrame:
    """``source, total, good, bad, repeated`` of one raw table.

    Rows are grouped by their content first (nulls form one group), with map-side partial
    counts, so a value repeated by a third of the rows costs one group. Each distinct value
    is parsed once, and its verdict counts for all its copies; ``repeated`` is every copy
    after the first of its value.
    """
    groups = raw.groupBy("value").agg(F.count(F.lit(1)).alias("copies"))
    judged = parse(groups, id_col="copies")
    ok = F.col(ingest.ERROR).isNull()
    out = judged.agg(
        F.sum("copies").alias("total"),
        F.sum(F.when(ok, F.col("copies")).otherwise(0)).alias("good"),
        F.sum(F.col("copies") - 1).alias("repeated"),
    )
    return out.select(F.lit(source).alias("source"), F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                      F.coalesce("good", F.lit(0)).cast("bigint").alias("good"),
                      (F.coalesce("total", F.lit(0)) - F.coalesce("good", F.lit(0))).cast("bigint").alias("bad"),
                      F.coalesce("repeated", F.lit(0)).cast("bigint").alias("repeated"))


def raw_input_quality_report(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """One row per raw input table: total rows, rows its ingestion accepts, rejected rows and
    rows repeating an earlier row's content.

    The rejected rows of each table, with their id and reason, are written to
    ``<quarantine>/<table>`` (a new run folder by default).
    """
    use_utc(spark)
    quarantine = quarantine or os.path.join(run_folder(spark, "raw_input_quality_report"), "quarantine")
    reports = []
    for name, id_col, parse in SOURCES:
        raw = read_table(spark, data_dir, name)
        ingest.bad_rows(parse(raw, id_col=id_col), id_col).write.mode("overwrite").parquet(os.path.join(quarantine, name))
        reports.append(source_quality(raw.select("value"), name, parse))
    return reduce(DataFrame.unionByName, reports)


def input_quarantine(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every raw row that ingestion rejects, from all tables: ``source, row_id, value, reason``.

    Written as one table to ``path`` (a new run folder by default), partitioned by source, and read back.
    """
    use_utc(spark)
    path = path or os.path.join(run_folder(spark, "input_quarantine"), "rows")
    for name, id_col, parse in SOURCES:
        raw = read_table(spark, data_dir, name)
        bad = ingest.bad_rows(parse(raw, id_col=id_col), id_col)
        rows = raw.select(id_col, "value").join(bad, id_col).select(F.col(id_col).alias("row_id"), "value", F.col(ingest.ERROR).alias("reason"))
        rows.write.mode("errorifexists").parquet(f"{path}/source={name}")
    return spark.read.schema("row_id bigint, value string, reason string, source string").parquet(path).select("source", "row_id", "value", "reason")


def watermark_delay_tuning(spark: SparkSession, data_dir: str, delays: tuple[int, ...] = (1, 2, 10, 60, 900)) -> DataFrame:
    """Per event source and watermark delay in seconds: rows parsed, and rows that would arrive behind the watermark.

    Each source is read and parsed once: how far a row lies behind the newest earlier one decides for all delays.
    """
    use_utc(spark)
    reports = []
    for name, id_col, parse in SOURCES:
        if name == "score_envelopes":
            continue  # its rows carry an arrival time only
        # The watermark takes two passes over the rows, the second one without parsing.
        rows = stored(ingest.good_rows(parse(read_table(spark, data_dir, name), id_col=id_col)).select(id_col, "event_time"))
        marked = lateness.with_row_watermark(rows, "event_time", id_col, "0 seconds")
        behind = F.unix_micros("watermark") - F.unix_micros("event_time")
        counts = marked.agg(F.count("*").alias("parsed"), *[F.count(F.when(behind > d * 1_000_000, 1)).alias(f"d{d}") for d in delays])
        each = F.explode(F.array(*[F.struct(F.lit(d).alias("delay_seconds"), F.col(f"d{d}").alias("behind")) for d in delays]))
        reports.append(counts.filter("parsed > 0").select("parsed", each.alias("_d")).select(
            F.lit(name).alias("source"), "_d.delay_seconds", "parsed", "_d.behind"))
    return reduce(DataFrame.unionByName, reports)


# Reference SQL (DuckDB).


def _quality_sql(table: str, id_col: str, good_sql: str) -> str:
    return f"""
SELECT '{table}' AS source, count(*) AS total, (SELECT count(*) FROM ({good_sql})) AS good,
       count(*) - (SELECT count(*) FROM ({good_sql})) AS bad,
       count(*) - count(DISTINCT value) - max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS repeated
FROM {table}
"""


RAW_INPUT_QUALITY_REPORT_SQL = " UNION ALL ".join(
    _quality_sql(t, i, q) for t, i, q in [
        ("ad_click_lines", "arrival_id", AD_CLICKS),
        ("access_log_lines", "arrival_id", ACCESS_LOG),
        ("behavior_lines", "arrival_id", USER_BEHAVIOR),
        ("score_envelopes", "record_id", ENVELOPES),
        ("sensor_dt_json", "record_id", SENSOR_DT),
        ("sensor_epoch_json", "record_id", SENSOR_EPOCH),
    ]
)


def _delay_sql(table: str, id_col: str, good_sql: str) -> str:
    return f"""
SELECT '{table}' AS source, delay_seconds, count(*) AS parsed,
       count(*) FILTER (WHERE epoch_us(event_time) < epoch_us(newest) - delay_seconds * 1000000) AS behind
FROM (SELECT event_time, max(event_time) OVER (ORDER BY {id_col} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM ({good_sql})), (SELECT unnest([1, 2, 10, 60, 900])::INTEGER AS delay_seconds)
GROUP BY delay_seconds
"""


WATERMARK_DELAY_TUNING_SQL = " UNION ALL ".join(
    _delay_sql(t, i, q) for t, i, q in [
        ("ad_click_lines", "arrival_id", AD_CLICKS),
        ("access_log_lines", "arrival_id", ACCESS_LOG),
        ("behavior_lines", "arrival_id", USER_BEHAVIOR),
        ("sensor_dt_json", "record_id", SENSOR_DT),
        ("sensor_epoch_json", "record_id", SENSOR_EPOCH),
    ]
)
