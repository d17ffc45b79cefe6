"""Cleaning ETL over JSON score envelopes: flatten each envelope's elements, tag them with an
area or site from a changing lookup, serialise them and publish them to a topic or list."""

from __future__ import annotations

import os
import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import bucket_end, utc_day
from eventlens.operators import enrich, ingest, redelivery
from eventlens.plans.sqlparts import ELEMENTS, ENVELOPES, FLAT_ELEMENTS
from eventlens.session import run_folder, saved, use_utc
from eventlens.sinks import jdbc
from eventlens.sinks.kv import FileKeyValueStore, push_list
from eventlens.sinks.topic import FileTopic
from eventlens.sources.partitioned_topic import MESSAGES, read_topic_stream
from eventlens.sources.tables import read_table, read_table_stream, table_path
from eventlens.streaming.batch_table import BatchTable
from eventlens.streaming.runner import run_available

ENVELOPES_TABLE = "score_envelopes"
SNAPSHOTS_TABLE = "area_snapshots"
SITES_TABLE = "scope_sites"
RECORD_SCHEMA = "record_id bigint, pos int, value string"


def envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.parse_envelopes(read_table(spark, data_dir, ENVELOPES_TABLE))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SNAPSHOTS_TABLE)


def flatten_score_envelopes(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """One typed row per element: ``record_id, pos, dt, country_code, type, score, level``.

    Bad messages (null, invalid JSON, ``data`` missing or not an array) are written with
    their ``record_id`` and reason to ``quarantine`` (a new run folder by default).
    """
    use_utc(spark)
    parsed = envelopes(spark, data_dir)
    ingest.set_aside(parsed, "record_id", quarantine or os.path.join(run_folder(spark, "flatten_score_envelopes"), "quarantine"))
    return ingest.typed_elements(ingest.explode_elements(parsed))


def invert_area_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """``snapshot_id, snapshot_at, country, area``: one row per snapshot and listed country."""
    use_utc(spark)
    return enrich.invert_lists(snapshots(spark, data_dir))


def area_hash_snapshot_scan(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """The latest non-empty area snapshot as ``field, value`` rows (optionally as of a time)."""
    use_utc(spark)
    snaps = snapshots(spark, data_dir)
    latest = enrich.latest_version(snaps, as_of)
    # ``latest`` is a single row, so broadcasting it is always safe.
    return snaps.filter(F.col("field").isNotNull()).join(F.broadcast(latest), "snapshot_id").select("field", "value")


def site_lookup_scan(spark: SparkSession, data_dir: str, url: str | None = None, table: str = SITES_TABLE) -> DataFrame:
    """``data_scope_key, site_display_name`` with one name per non-null key (the greatest).

    Reads the relational table over JDBC when ``url`` is given, else the table of that name.
    """
    sites = jdbc.read_in_ranges(spark, url, table, "data_scope_key") if url else read_table(spark, data_dir, table)
    return (sites.filter(F.col("data_scope_key").isNotNull()).groupBy("data_scope_key")
            .agg(F.max("site_display_name").alias("site_display_name")))


def _latest_lookup(snaps: DataFrame, snapshot_id: int | None) -> DataFrame:
    inverted = enrich.invert_lists(snaps)
    if snapshot_id is None:
        chosen = enrich.latest_version(snaps)
    else:
        chosen = snaps.sparkSession.range(1).select(F.lit(snapshot_id).cast("bigint").alias("snapshot_id"))
    # ``chosen`` is a single row, so broadcasting it is always safe.
    return inverted.join(F.broadcast(chosen), "snapshot_id").select("country", "area")


def broadcast_area_enrich(spark: SparkSession, data_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """Every element row with the ``area`` of its country in one fixed snapshot (or null)."""
    use_utc(spark)
    good = ingest.good_rows(envelopes(spark, data_dir))
    lookup = _latest_lookup(snapshots(spark, data_dir), snapshot_id)
    tagged = enrich.lookup_join(good, lookup, [("country_code", "country")])
    rows = ingest.typed_elements(ingest.explode_elements(tagged), extra=["area"])
    return rows.select("record_id", "pos", "country_code", "type", "score", "level", "area")


def as_of_area(envs: DataFrame, snaps: DataFrame) -> DataFrame:
    """Good envelopes with ``snapshot_id`` current at ``published_at`` and its ``area``.

    The lookup is joined once per envelope, before the elements are exploded.
    """
    good = envs if ingest.ERROR not in envs.columns else ingest.good_rows(envs)
    versioned = enrich.pick_version(good, snaps, "published_at")
    lookup = enrich.invert_lists(snaps).select(F.col("snapshot_id").alias("_sid"), F.col("country").alias("_cc"), "area")
    cond = [versioned["snapshot_id"] == lookup["_sid"], versioned["country_code"] == lookup["_cc"]]
    return versioned.join(lookup, cond, "left").drop("_sid", "_cc")


def refreshing_area_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element row with the snapshot current when its message arrived and its ``area``."""
    use_utc(spark)
    tagged = as_of_area(envelopes(spark, data_dir), snapshots(spark, data_dir))
    rows = ingest.explode_elements(tagged)
    return rows.select("record_id", F.col("pos").cast("int").alias("pos"), "country_code", "snapshot_id", "area")


def clean_records(tagged: DataFrame) -> DataFrame:
    """``record_id, pos, value``: each element's JSON with ``dt`` and ``area`` merged in."""
    rows = ingest.explode_elements(tagged)
    value = enrich.merge_fields(F.col("element"), {"dt": F.col("dt"), "area": F.col("area")})
    return rows.select("record_id", F.col("pos").cast("int").alias("pos"), value.alias("value"))


def enriched_element_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element JSON with its own fields plus ``dt`` and the as-of ``area``, null fields dropped."""
    use_utc(spark)
    return clean_records(as_of_area(envelopes(spark, data_dir), snapshots(spark, data_dir)))


def envelope_area_clean(spark: SparkSession, data_dir: str, topic=None, quarantine: str | None = None,
                        checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The cleaning ETL as a restartable stream: read messages, tag each with the area
    snapshot current at its arrival, quarantine bad ones and publish the JSON records.

    Each micro-batch reads the snapshot table again, so snapshots loaded while the stream runs
    are swapped in; the lookup is in place before the first message. Quarantine and topic
    folders are written per batch id and replaced on replay, so a run resumed from
    ``checkpoint`` delivers each record once. Returns what the topic holds.
    """
    use_utc(spark)
    run = run_folder(spark, "envelope_area_clean")
    topic = topic or FileTopic(os.path.join(run, "topic"), "clean_records")
    _clean_stream(spark, data_dir, topic, quarantine or os.path.join(run, "quarantine"),
                  checkpoint or os.path.join(run, "checkpoint"), max_files_per_trigger, keyed=False)
    return topic.read(spark, RECORD_SCHEMA)


def _clean_stream(spark: SparkSession, data_dir: str, topic, quarantine: str, checkpoint: str,
                  max_files_per_trigger: int | None, keyed: bool, source: str | None = None) -> None:
    stream = read_table_stream(spark, source or table_path(data_dir, ENVELOPES_TABLE), max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_envelopes(batch).persist()
        try:
            ingest.set_aside(parsed, "record_id", os.path.join(quarantine, f"batch_id={batch_id}"), "overwrite")
            records = clean_records(as_of_area(parsed, snapshots(spark, data_dir)))
            if keyed:
                records = records.select(message_key().alias("key"), "value")
            topic.publish(records, batch_id)
        finally:
            parsed.unpersist()

    run_available(stream, checkpoint, sink=each_batch)


def message_key():
    """``<record_id>:<pos>``: the same for every delivery of a record, so consumers can drop replays."""
    return F.concat_ws(":", F.col("record_id").cast("string"), F.col("pos").cast("string"))


def enriched_queue_delivery(spark: SparkSession, data_dir: str, topic=None, root: str | None = None,
                            source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliver the area-tagged element records to an output topic, each exactly once.

    Messages are read as a stream; every micro-batch is cleaned as in the cleaning ETL and
    published with a key ``<record_id>:<pos>``. On the default file topic a batch replayed
    after a failure replaces its own delivery, so resuming from ``<root>/checkpoint`` neither
    loses nor repeats a record; on a Kafka topic delivery is at least once and the key lets a
    consumer drop the repeats. Returns the delivered ``key, value`` messages.
    """
    use_utc(spark)
    root = root or run_folder(spark, "enriched_queue_delivery")
    topic = topic or FileTopic(os.path.join(root, "topic"), "enriched_records")
    _clean_stream(spark, data_dir, topic, os.path.join(root, "quarantine"), os.path.join(root, "checkpoint"),
                  max_files_per_trigger, keyed=True, source=source)
    return topic.read(spark, "key string, value string")


class PolledLookup:
    """An area lookup reloaded from its store when it is older than the polling interval.

    The store is the snapshot table; a load takes the newest non-empty snapshot loaded at or
    before the clock. The loaded country-to-area table is small and broadcast when its size
    allows. ``clock`` maps a micro-batch to the time of the poll: the wall clock by default,
    or, when replaying recorded messages, the newest arrival time in the batch.
    """

    def __init__(self, spark: SparkSession, data_dir: str, interval_s: float = 60.0, clock=None):
        self.spark, self.data_dir, self.interval_s = spark, data_dir, interval_s
        self.clock = clock or (lambda batch: time.time())
        self.loaded_at: float | None = None
        self.snapshot_id: int | None = None
        self.table: DataFrame | None = None

    def current(self, batch: DataFrame) -> DataFrame:
        now = self.clock(batch)
        if now is None:
            now = self.loaded_at if self.loaded_at is not None else 0.0
        if self.loaded_at is None or now - self.loaded_at >= self.interval_s:
            self._load(now)
        return self.table

    def _load(self, now: float) -> None:
        as_of = datetime.fromtimestamp(now, tz=timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
        snaps = snapshots(self.spark, self.data_dir)
        chosen = enrich.latest_version(snaps, as_of).first()
        if chosen is not None or self.table is None:
            sid = chosen["snapshot_id"] if chosen is not None else -1
            lookup = enrich.invert_lists(snaps).filter(F.col("snapshot_id") == sid).select(
                F.col("country").alias("_cc"), "area", F.lit(sid).cast("bigint").alias("snapshot_id"))
            if self.table is not None:
                self.table.unpersist()
            self.table = lookup.persist()
            self.snapshot_id = sid
        self.loaded_at = now


def replay_clock(batch: DataFrame):
    """The newest ``published_at`` of a batch in epoch seconds, or None for an empty batch."""
    newest = batch.agg(F.max("published_at").alias("t")).first()["t"]
    return None if newest is None else newest.timestamp()


def area_lookup_polling(spark: SparkSession, data_dir: str, interval_s: float = 60.0, clock=replay_clock,
                        root: str | None = None, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Tag live messages' elements with the area from a lookup polled every ``interval_s``.

    Each micro-batch uses whatever snapshot was loaded when it was processed (reloaded when
    the last load is ``interval_s`` old by ``clock``), not the snapshot current at each
    message's own arrival. Rows go per batch id to ``<root>/tagged``. Returns
    ``record_id, pos, country_code, area, snapshot_id`` for every element written.
    """
    use_utc(spark)
    root = root or run_folder(spark, "area_lookup_polling")
    poller = PolledLookup(spark, data_dir, interval_s, clock)
    stream = read_table_stream(spark, source or table_path(data_dir, ENVELOPES_TABLE), max_files_per_trigger)
    out = os.path.join(root, "tagged")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        lookup = poller.current(batch)
        good = ingest.good_rows(ingest.parse_envelopes(batch))
        tagged = good.join(lookup, good["country_code"] == lookup["_cc"], "left").drop("_cc")
        tagged = tagged.withColumn("snapshot_id", F.lit(poller.snapshot_id).cast("bigint"))
        rows = ingest.explode_elements(tagged).select(
            "record_id", F.col("pos").cast("int").alias("pos"), "country_code", "area", "snapshot_id")
        rows.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))

    run_available(stream, os.path.join(root, "checkpoint"), sink=each_batch)
    return spark.read.schema("record_id bigint, pos int, country_code string, area string, snapshot_id bigint").parquet(
        out).select("record_id", "pos", "country_code", "area", "snapshot_id")


def envelope_site_clean(spark: SparkSession, data_dir: str, topic=None, quarantine: str | None = None,
                        url: str | None = None) -> DataFrame:
    """Element JSON tagged with the site name of the sender's country, published to a topic."""
    use_utc(spark)
    run = run_folder(spark, "envelope_site_clean")
    topic = topic or FileTopic(os.path.join(run, "topic"), "site_records")
    parsed = envelopes(spark, data_dir)
    ingest.set_aside(parsed, "record_id", quarantine or os.path.join(run, "quarantine"))
    sites = site_lookup_scan(spark, data_dir, url).select(F.col("data_scope_key").alias("_key"),
                                                           F.col("site_display_name").alias("area"))
    tagged = enrich.lookup_join(ingest.good_rows(parsed), sites, [("country_code", "_key")])
    topic.publish(clean_records(tagged), 0)
    return topic.read(spark, RECORD_SCHEMA)


def envelope_scores_by_area_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, score type and UTC hour of arrival: elements, scored elements, mean score."""
    use_utc(spark)
    rows = ingest.typed_elements(ingest.explode_elements(as_of_area(envelopes(spark, data_dir), snapshots(spark, data_dir))),
                                 extra=["area", "published_at"])
    return rows.groupBy("area", "type", bucket_end(F.col("published_at"), 3600).alias("window_end")).agg(
        F.count(F.lit(1)).alias("elements"), F.count("score").alias("scored"), F.avg("score").alias("avg_score"))


def envelope_unmatched_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements whose country has no area in the snapshot current at arrival: ``country_code, window_end, elements``.

    Shows gaps in the area lookup. Messages are counted by the size of their data, without unfolding it.
    """
    use_utc(spark)
    rows = as_of_area(envelopes(spark, data_dir), snapshots(spark, data_dir)).filter(F.col("area").isNull() & (F.size("elements") > 0))
    return rows.groupBy("country_code", bucket_end(F.col("published_at"), 3600).alias("window_end")).agg(
        F.sum(F.size("elements")).alias("elements"))


def area_backfill_corrections(spark: SparkSession, data_dir: str, topic=None) -> DataFrame:
    """Delivered elements whose area is outdated under the latest lookup: ``record_id, pos, country_code, old_area, new_area``.

    Each one's record, with the new area or without any, is published to ``topic`` (files in a new run
    folder by default). Areas are compared per message, before its elements are unfolded.
    """
    use_utc(spark)
    topic = topic or FileTopic(os.path.join(run_folder(spark, "area_backfill_corrections"), "topic"), "corrected_records")
    snaps = snapshots(spark, data_dir)
    latest = _latest_lookup(snaps, None).select(F.col("country").alias("_cc"), F.col("area").alias("new_area"))
    tagged = as_of_area(envelopes(spark, data_dir), snaps)
    outdated = tagged.join(latest, tagged["country_code"] == latest["_cc"], "left").drop("_cc").filter(
        F.col("country_code").isNotNull() & ~F.col("area").eqNullSafe(F.col("new_area")))
    value = enrich.merge_fields(F.col("element"), {"dt": F.col("dt"), "area": F.col("new_area")})
    found = saved(ingest.explode_elements(outdated).select(
        "record_id", F.col("pos").cast("int").alias("pos"), "country_code", F.col("area").alias("old_area"), "new_area", value.alias("value")))
    topic.publish(found.select("record_id", "pos", "value"), 0)
    return found.drop("value")


SEEN_SCHEMA = "value_hash binary, sent_us bigint, record_id bigint, day date"


def score_topic_landing(spark: SparkSession, data_dir: str, root: str | None = None, source: str | None = None,
                        max_files_per_trigger: int | None = None, minutes: int = 15) -> DataFrame:
    """Land the raw messages of the score topic in a table by UTC day, without re-deliveries.

    A message is left out if an earlier one has the same value and was published within ``minutes`` of
    it. Each micro-batch is compared with itself and with the hashes that earlier ones left in
    ``<root>/seen`` for the days around it; its messages go to ``<root>/messages``. Both are written per batch
    id, so a replayed batch replaces its own. Returns the landed table.
    """
    use_utc(spark)
    root = root or run_folder(spark, "score_topic_landing")
    stream = read_table_stream(spark, source or table_path(data_dir, ENVELOPES_TABLE), max_files_per_trigger)
    day = utc_day(F.col("published_at")).alias("day")
    seen = BatchTable(spark, f"{root}/seen", SEEN_SCHEMA, "day")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("record_id", "published_at", day, "value").persist()
        try:
            own = rows.filter(F.col("value").isNotNull()).select(
                F.unhex(F.sha2("value", 256)).alias("value_hash"), F.unix_micros("published_at").alias("sent_us"), "record_id", "day")
            first, last = rows.agg(F.min("day"), F.max("day")).first()
            around = F.col("day").between(F.date_sub(F.lit(first), 1), F.date_add(F.lit(last), 1))
            known = own.unionByName(seen.before(batch_id).filter(around))
            again = redelivery.repeated_within(known, "value_hash", "sent_us", "record_id", minutes * 60_000_000)
            rows.join(again, "record_id", "left_anti").repartition("day").write.mode("overwrite").partitionBy("day").parquet(
                f"{root}/messages/batch_id={batch_id}")
            seen.add(own, batch_id)
        finally:
            rows.unpersist()

    run_available(stream, f"{root}/checkpoint", sink=each_batch)
    landed = spark.read.schema("record_id bigint, published_at timestamp, value string, batch_id bigint, day date").parquet(f"{root}/messages")
    return landed.select("record_id", "published_at", "day", "value")


def area_lookup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries added, removed or moved between consecutive non-empty snapshots."""
    use_utc(spark)
    snaps = snapshots(spark, data_dir)
    inverted = enrich.invert_lists(snaps).select("snapshot_id", "country", "area")
    ids = enrich.non_empty_versions(snaps).select("snapshot_id")
    # The version list is a lookup's history, small enough for one ordered pass.
    nxt = ids.select(F.col("snapshot_id").alias("_prev"),
                     F.lead("snapshot_id").over(_by_id()).alias("snapshot_id")).filter(F.col("snapshot_id").isNotNull())
    before = inverted.join(nxt, inverted["snapshot_id"] == nxt["_prev"]).select(
        nxt["snapshot_id"], inverted["country"], inverted["area"].alias("old_area"))
    after = inverted.join(nxt.select("snapshot_id"), "snapshot_id").select(
        "snapshot_id", "country", F.col("area").alias("new_area"))
    both = before.join(after, ["snapshot_id", "country"], "full_outer")
    return both.filter(~F.col("old_area").eqNullSafe(F.col("new_area"))).select("snapshot_id", "country", "old_area", "new_area")


def _by_id():
    from pyspark.sql import Window

    return Window.orderBy("snapshot_id")


def queue_replay_from_offset(spark: SparkSession, data_dir: str, start: str = "earliest", checkpoint: str | None = None,
                             output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw messages from ``start`` (``earliest`` or a timestamp) on, read as a restartable stream.

    Messages go to a file sink under ``output``; a restart from ``checkpoint`` continues
    after the last delivered message. Returns everything delivered.
    """
    use_utc(spark)
    run = run_folder(spark, "queue_replay_from_offset")
    checkpoint = checkpoint or os.path.join(run, "checkpoint")
    output = output or os.path.join(run, "messages")
    source = read_table_stream(spark, table_path(data_dir, ENVELOPES_TABLE), max_files_per_trigger)
    if start != "earliest":
        source = source.filter(F.col("published_at") >= F.to_timestamp(F.lit(start)))
    run_available(source.select("record_id", "published_at", "value"), checkpoint, path=output)
    return spark.read.schema("record_id bigint, published_at timestamp, value string").parquet(output)


def partitioned_topic_read(spark: SparkSession, topic: str, start: str | datetime | dict[int, int] = "earliest",
                           root: str | None = None) -> DataFrame:
    """Messages of a partitioned topic from ``start`` on, each delivered once to ``<root>/messages``.

    A later call with the same ``root`` goes on from the offset reached in each partition, and takes in partitions
    that have appeared since. Returns everything delivered: ``partition, offset, record_id, published_at, value``.
    """
    use_utc(spark)
    root = root or run_folder(spark, "partitioned_topic_read")
    run_available(read_topic_stream(spark, topic, start), f"{root}/checkpoint", path=f"{root}/messages")
    return spark.read.schema(MESSAGES).parquet(f"{root}/messages")


def queue_to_list_store(spark: SparkSession, data_dir: str, key: str = "f", store=None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Push each non-null message, in record id order, to the head of list ``key``.

    The read position is kept in ``checkpoint``. Returns the final list as
    ``list_key, position, value`` (position 0 is the head, the newest message).
    """
    run = run_folder(spark, "queue_to_list_store")
    store = store or FileKeyValueStore(os.path.join(run, "store"))
    checkpoint = checkpoint or os.path.join(run, "checkpoint")
    source = read_table_stream(spark, table_path(data_dir, ENVELOPES_TABLE), max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        push_list(batch.filter(F.col("value").isNotNull()).select("value", F.col("record_id").alias("version")), store, key,
                  batch_id=batch_id)

    run_available(source, checkpoint, sink=each_batch)
    return store.read_list(spark, key)


# Reference SQL (DuckDB).

FLATTEN_SCORE_ENVELOPES_SQL = FLAT_ELEMENTS

_PIECES = ("CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] "
           "ELSE string_split(regexp_replace(value, ',+$', ''), ',') END")

INVERT_AREA_LISTS_SQL = f"""
SELECT snapshot_id, timezone('UTC', snapshot_at) AS snapshot_at, country, max(field) AS area FROM (
  SELECT snapshot_id, snapshot_at, field, unnest({_PIECES}) AS country
  FROM area_snapshots WHERE field IS NOT NULL AND value IS NOT NULL)
GROUP BY snapshot_id, snapshot_at, country
"""

_LATEST_ID = "(SELECT max(snapshot_id) FROM area_snapshots WHERE field IS NOT NULL)"

AREA_HASH_SNAPSHOT_SCAN_SQL = f"SELECT field, value FROM area_snapshots WHERE field IS NOT NULL AND snapshot_id = {_LATEST_ID}"

SITE_LOOKUP_SCAN_SQL = """
SELECT data_scope_key, max(site_display_name) AS site_display_name FROM scope_sites
WHERE data_scope_key IS NOT NULL GROUP BY data_scope_key
"""

BROADCAST_AREA_ENRICH_SQL = f"""
SELECT f.record_id, f.pos, f.country_code, f.type, f.score, f.level, l.area
FROM ({FLAT_ELEMENTS}) f LEFT JOIN (SELECT country, area FROM ({INVERT_AREA_LISTS_SQL}) WHERE snapshot_id = {_LATEST_ID}) l
  ON f.country_code = l.country
"""

_VERSIONS = """
SELECT snapshot_id, max(snapshot_at) AS snapshot_at FROM area_snapshots WHERE field IS NOT NULL GROUP BY snapshot_id
"""

_CURRENT = f"""
SELECT e.record_id, coalesce(
    (SELECT arg_max(v.snapshot_id, (v.snapshot_at, v.snapshot_id)) FROM ({_VERSIONS}) v WHERE v.snapshot_at <= e.published_at),
    (SELECT arg_min(v.snapshot_id, (v.snapshot_at, v.snapshot_id)) FROM ({_VERSIONS}) v)) AS snapshot_id
FROM ({ENVELOPES}) e
"""

_TAGGED = f"""
SELECT el.*, c.snapshot_id, l.area FROM ({ELEMENTS}) el JOIN ({_CURRENT}) c ON el.record_id = c.record_id
LEFT JOIN ({INVERT_AREA_LISTS_SQL}) l ON l.snapshot_id = c.snapshot_id AND l.country = el.country_code
"""

REFRESHING_AREA_ENRICH_SQL = f"SELECT record_id, pos, country_code, snapshot_id, area FROM ({_TAGGED})"

# Element fields without nulls (merge-patching the element onto an empty object drops them),
# then dt and area set on top; a null dt or area removes the field.
_MERGED = "json_merge_patch(json_merge_patch('{}', element), json_object('dt', dt, 'area', AREA))::VARCHAR"

ENRICHED_ELEMENT_JSON_SQL = f"SELECT record_id, pos, {_MERGED.replace('AREA', 'area')} AS value FROM ({_TAGGED})"

ENVELOPE_AREA_CLEAN_SQL = ENRICHED_ELEMENT_JSON_SQL

ENRICHED_QUEUE_DELIVERY_SQL = f"SELECT record_id::VARCHAR || ':' || pos::VARCHAR AS key, value FROM ({ENRICHED_ELEMENT_JSON_SQL})"

ENVELOPE_SITE_CLEAN_SQL = f"""
SELECT el.record_id, el.pos, {_MERGED.replace('AREA', 's.site_display_name')} AS value
FROM ({ELEMENTS}) el LEFT JOIN ({SITE_LOOKUP_SCAN_SQL}) s ON s.data_scope_key = el.country_code
"""

ENVELOPE_SCORES_BY_AREA_HOURLY_SQL = f"""
SELECT t.area, f.type, date_trunc('hour', t.published_at) + INTERVAL 1 HOUR AS window_end, count(*) AS elements,
       count(f.score) AS scored, avg(f.score) AS avg_score
FROM ({_TAGGED}) t JOIN ({FLAT_ELEMENTS}) f ON t.record_id = f.record_id AND t.pos = f.pos
GROUP BY 1, 2, 3
"""

ENVELOPE_UNMATCHED_COUNTRIES_SQL = f"""
SELECT country_code, date_trunc('hour', published_at) + INTERVAL 1 HOUR AS window_end, count(*) AS elements
FROM ({_TAGGED}) WHERE area IS NULL GROUP BY 1, 2
"""

AREA_LOOKUP_CHANGES_SQL = f"""
WITH inv AS (SELECT snapshot_id, country, area FROM ({INVERT_AREA_LISTS_SQL})),
ids AS (SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS prev FROM ({_VERSIONS})),
pairs AS (SELECT snapshot_id, prev FROM ids WHERE prev IS NOT NULL),
cur AS (SELECT p.snapshot_id, i.country, i.area FROM pairs p JOIN inv i ON i.snapshot_id = p.snapshot_id),
old AS (SELECT p.snapshot_id, i.country, i.area FROM pairs p JOIN inv i ON i.snapshot_id = p.prev)
SELECT coalesce(cur.snapshot_id, old.snapshot_id) AS snapshot_id, coalesce(cur.country, old.country) AS country,
       old.area AS old_area, cur.area AS new_area
FROM cur FULL OUTER JOIN old ON cur.snapshot_id = old.snapshot_id AND cur.country = old.country
WHERE old.area IS DISTINCT FROM cur.area
"""

QUEUE_REPLAY_FROM_OFFSET_SQL = "SELECT record_id, timezone('UTC', published_at) AS published_at, value FROM score_envelopes"

QUEUE_TO_LIST_STORE_SQL = """
SELECT 'f' AS list_key, (row_number() OVER (ORDER BY record_id DESC) - 1) AS position, value
FROM score_envelopes WHERE value IS NOT NULL
"""

AREA_BACKFILL_CORRECTIONS_SQL = f"""
WITH latest AS (SELECT country, area FROM ({INVERT_AREA_LISTS_SQL})
                WHERE snapshot_id = (SELECT max(snapshot_id) FROM area_snapshots WHERE field IS NOT NULL))
SELECT record_id, pos, country_code, e.area AS old_area, l.area AS new_area
FROM ({REFRESHING_AREA_ENRICH_SQL}) e LEFT JOIN latest l ON l.country = e.country_code
WHERE country_code IS NOT NULL AND e.area IS DISTINCT FROM l.area
"""

SCORE_TOPIC_LANDING_SQL = """
SELECT record_id, timezone('UTC', published_at) AS published_at, timezone('UTC', published_at)::DATE AS day, value FROM score_envelopes m
WHERE NOT EXISTS (SELECT 1 FROM score_envelopes o WHERE o.value = m.value AND o.record_id < m.record_id
                  AND abs(epoch_us(o.published_at) - epoch_us(m.published_at)) <= 900000000)
"""
