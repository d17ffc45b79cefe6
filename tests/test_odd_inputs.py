"""Lines, messages and tables that real inputs hold now and then. All rows here are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from eventlens.operators import enrich, ingest, visitors
from eventlens.operators.prefix import running_aggregate
from eventlens.plans import access, behavior, clicks, quality, sensors
from eventlens.session import run_folder, use_utc
from eventlens.sinks.kv import FileKeyValueStore


def parsed(spark, parse, values, id_col):
    use_utc(spark)
    rows = spark.createDataFrame(list(enumerate(values)), f"{id_col} long, value string")
    return {r[id_col]: r for r in parse(rows).collect()}


def test_times_out_of_range_are_bad_lines(spark):
    got = parsed(spark, ingest.parse_ad_clicks, ["1,2,p,c,1709510670", "1,2,p,c,1709510670292000000"], "arrival_id")
    assert [got[i].error for i in (0, 1)] == [None, "bad time"]
    got = parsed(spark, ingest.parse_user_behavior, ["1,2,3,P,1709510670292000000,s"], "arrival_id")
    assert got[0].error == "bad time"
    message = '{"timestamp":"%s","countryCode":"TW","temperature":"1"}'
    got = parsed(spark, ingest.parse_sensor_epoch, [message % 1709510670292, message % 1709510670292000000], "record_id")
    assert [got[i].error for i in (0, 1)] == [None, "bad timestamp"]


def test_messages_must_be_one_json_object_with_real_numbers(spark):
    good = '{"dt":"2024-03-04 00:00:00","countryCode":"US","temperature":%s}'
    temperatures = {"30.5": 30.5, '"30.5"': 30.5, "3e1": 30.0, '"NaN"': "nan", "true": None, '"30.5d"': None, '"Infinity"': None, "null": None}
    values = [good % t for t in temperatures]
    values += [good % 1 + " trailing", "[" + good % 1 + "]", good % 1 + "," + good % 1, "", good.replace("{", '{"note":1,"note":2,') % 7]
    got = parsed(spark, ingest.parse_sensor_datetime, values, "record_id")
    for i, wanted in enumerate(temperatures.values()):
        assert (got[i].error is None) == (wanted is not None)
        assert wanted is None or str(got[i].temperature) == str(wanted)
    assert [got[i].error for i in range(8, 13)] == ["not json"] * 4 + [None] and got[12].temperature == 7


def test_bad_lines_late_rows_and_warnings_are_written(spark, small_dir):
    jobs = {
        access.ingest_access_log: access.parsed_access_log(spark, small_dir),
        clicks.ingest_ad_clicks: clicks.parsed_clicks(spark, small_dir),
    }
    for job, rows in jobs.items():
        path = run_folder(spark, "test_quarantine")
        good = job(spark, small_dir, quarantine=path)
        bad = {r.arrival_id for r in spark.read.parquet(path).collect()}
        assert bad and bad == {r.arrival_id for r in rows.where("error IS NOT NULL").collect()}
        assert good.count() + len(bad) == rows.count()
    path = run_folder(spark, "test_late")
    routed = access.late_data_routing(spark, small_dir, side_output=path)
    late = sorted(r.arrival_id for r in routed.where("status = 'late'").collect())
    assert late and late == sorted(r.arrival_id for r in spark.read.parquet(path).collect())
    root = run_folder(spark, "test_cap")
    clicks.ad_click_fraud_guard(spark, small_dir, n=5, root=root)
    warned = spark.read.parquet(f"{root}/warnings")
    assert warned.count() and sorted(warned.collect()) == sorted(clicks.click_blacklist(spark, small_dir, n=5).select(*warned.columns).collect())
    store = FileKeyValueStore(run_folder(spark, "test_store"))
    report = behavior.hourly_uv_bitmap_report(spark, small_dir, store=store)
    hours = report.select(F.date_format("window_end", "yyyy-MM-dd HH:mm:ss"), F.col("uv").cast("string"))
    assert sorted(map(tuple, store.read_hash(spark, "uv").collect())) == sorted(map(tuple, hours.collect()))


def odd_readings(spark, folder):
    names = ["", "a\nb", 'say "x", y', "\\N", "line\r\nend"]
    rows = [(i, json.dumps({"dt": "2024-03-04 00:00:00", "countryCode": n, "temperature": "NaN"})) for i, n in enumerate(names)]
    spark.createDataFrame(rows, "record_id long, value string").coalesce(1).write.parquet(f"{folder}/sensor_dt_json.parquet")
    return names


def test_archives_keep_any_text(spark):
    folder = run_folder(spark, "test_text")
    names = odd_readings(spark, folder)
    back = {r.record_id: r.country for r in sensors.sensor_csv_archive(spark, folder).collect()}
    assert back == {i: n for i, n in enumerate(names)}
    lines = sensors.sensor_hourly_text_archive(spark, folder).collect()
    assert sorted((r.bucket, r.record_id) for r in lines) == [("2024-03-04--00", i) for i in range(len(names))]


def test_snapshot_choice_ignores_the_machine_clock_zone(spark, monkeypatch):
    import time

    use_utc(spark)
    snaps = spark.createDataFrame([(1, 0, "A", "US"), (2, 6, "A", "US"), (3, 12, "A", "US")], "snapshot_id long, h long, field string, value string")
    snaps = snaps.select("*", F.timestamp_seconds(F.col("h") * 3600).alias("snapshot_at"))
    facts = spark.range(1).select(F.timestamp_seconds(F.lit(13 * 3600)).alias("t"))
    monkeypatch.setenv("TZ", "America/Los_Angeles")
    time.tzset()
    try:
        assert enrich.pick_version(facts, snaps, "t").first().snapshot_id == 3
    finally:
        monkeypatch.undo()
        time.tzset()


def test_estimates_do_not_depend_on_row_order(spark):
    views = spark.range(5000).select("id", F.lit(0).cast("timestamp").alias("event_time"))
    found = set()
    for order in (F.col("id"), -F.col("id"), F.xxhash64("id")):
        rows = views.repartition(3, "id").sortWithinPartitions(order)
        found.add(visitors.sliding_distinct_approx(rows, F.col("id"), size="2 minutes").first().uv)
    assert len(found) == 1 and found.pop() == pytest.approx(5000, rel=0.05)


def test_visits_a_century_apart_cost_no_rows_between(spark):
    views = spark.createDataFrame([(1, 0), (2, 30), (1, 3_155_760_000)], "user long, s long").select("user", F.timestamp_seconds("s").alias("event_time"))
    got = visitors.sliding_distinct(views, F.col("user"), size="5 minutes", slide="60 seconds").collect()
    assert sorted(r.uv for r in got) == [1] * 5 + [2] * 5


def test_running_count_orders_ties_by_further_columns(spark):
    rows = spark.createDataFrame([(line, pos) for line in (1, 2**40) for pos in range(50)], "line long, pos long")
    got = running_aggregate(rows, [], "line", F.lit(1), "n", width=4, then=["pos"]).orderBy("line", "pos").collect()
    assert [r.n for r in got] == list(range(1, 101))


def test_every_raw_row_is_good_or_in_quarantine(spark, small_dir):
    bad = quality.input_quarantine(spark, small_dir).groupBy("source").count().collect()
    assert {r.source: r["count"] for r in bad} == {r.source: r.bad for r in quality.raw_input_quality_report(spark, small_dir).collect() if r.bad}
