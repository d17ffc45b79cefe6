"""Jobs that join two live streams: messages with the readings or the area lookup that were current when they came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import enrich, ingest
from eventlens.plans import envelopes
from eventlens.plans.envelopes import ENVELOPES_TABLE, SNAPSHOTS_TABLE, as_of_area
from eventlens.plans.sensors import DT_TABLE
from eventlens.plans.sqlparts import ENVELOPES, SENSOR_DT
from eventlens.session import run_folder, use_utc
from eventlens.sources.tables import read_table_stream, table_path
from eventlens.streaming.live_join import AT, LiveJoin, run_live_join


def score_reading_live_join(spark: SparkSession, data_dir: str, root: str | None = None, messages: str | None = None,
                            readings: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every good score message with the latest reading of its country that had arrived by then.

    Returns ``record_id, country_code, reading_id, temperature``, the last two null without such a reading. ``messages`` and
    ``readings`` are folders where files of the two tables land. A call with the same ``root`` resumes.
    """
    use_utc(spark)
    scores = read_table_stream(spark, messages or table_path(data_dir, ENVELOPES_TABLE), max_files_per_trigger)
    scores = ingest.good_rows(ingest.parse_envelopes(scores)).select("record_id", "country_code", F.unix_micros("published_at").alias(AT))
    sent = read_table_stream(spark, readings or table_path(data_dir, DT_TABLE), max_files_per_trigger)
    sent = ingest.good_rows(ingest.parse_sensor_datetime(sent.withColumn("record", F.struct("record_id", "published_at")), id_col="record"))
    sent = sent.select(F.col("country").alias("country_code"), F.col("record.record_id").alias("reading_id"), "temperature",
                       F.unix_micros("record.published_at").alias(AT))

    def resolve(facts: DataFrame, versions: DataFrame) -> DataFrame:
        found = enrich.latest_before(facts, versions, ["country_code"], AT, F.struct(AT, "reading_id", "temperature"), "latest")
        return found.select("record_id", "country_code", "latest.reading_id", "latest.temperature")

    join = LiveJoin(resolve, lambda versions, since: enrich.still_current(versions, ["country_code"], AT, since))
    return run_live_join(scores, sent, join, root or run_folder(spark, "score_reading_live_join"),
                         "record_id long, country_code string, reading_id long, temperature double")


def area_enrich_live(spark: SparkSession, data_dir: str, root: str | None = None, messages: str | None = None,
                     lookups: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every element with the area of its country in the snapshot current at arrival, from a live stream of snapshots.

    The rows of a snapshot may come in several micro-batches. A message waits until a later snapshot has begun, so it
    never meets part of one. Returns ``record_id, pos, country_code, snapshot_id, area``; a call with the same ``root`` resumes.
    """
    use_utc(spark)
    facts = read_table_stream(spark, messages or table_path(data_dir, ENVELOPES_TABLE), max_files_per_trigger)
    facts = facts.select("record_id", "published_at", "value", F.unix_micros("published_at").alias(AT))
    # A snapshot without entries replaces nothing.
    versions = read_table_stream(spark, lookups or table_path(data_dir, SNAPSHOTS_TABLE), max_files_per_trigger).filter("field IS NOT NULL")
    versions = versions.select("snapshot_id", "snapshot_at", "field", "value", F.unix_micros("snapshot_at").alias(AT))

    def resolve(messages: DataFrame, snapshots: DataFrame) -> DataFrame:
        rows = ingest.explode_elements(as_of_area(ingest.parse_envelopes(messages), snapshots))
        return rows.select("record_id", F.col("pos").cast("int").alias("pos"), "country_code", "snapshot_id", "area")

    join = LiveJoin(resolve, lambda snapshots, since: enrich.still_current(snapshots, [], AT, since), first_counts=True)
    return run_live_join(facts, versions, join, root or run_folder(spark, "area_enrich_live"),
                         "record_id long, pos int, country_code string, snapshot_id long, area string")


# Reference SQL (DuckDB).

SCORE_READING_LIVE_JOIN_SQL = f"""
WITH r AS (SELECT record_id, country, temperature, timezone('UTC', published_at) AS at FROM ({SENSOR_DT}) JOIN sensor_dt_json USING (record_id))
SELECT m.record_id, any_value(m.country_code) AS country_code, arg_max(r.record_id, (r.at, r.record_id)) AS reading_id,
       arg_max(r.temperature, (r.at, r.record_id)) AS temperature
FROM ({ENVELOPES}) m LEFT JOIN r ON r.country = m.country_code AND r.at <= m.published_at
GROUP BY m.record_id
"""

AREA_ENRICH_LIVE_SQL = envelopes.REFRESHING_AREA_ENRICH_SQL
