"""Streams that stop after the first of several files and resume give the result of one run over all input."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlens.plans import  sensors


def split_by(table, column, parts):
    """``parts`` stretches of ``table`` in order of ``column``; equal values stay together."""
    table = table.sort_by(column)
    values = table[column].to_pylist()
    limits = [values[i * len(values) // parts] for i in range(1, parts)]
    edges = [None, *limits, None]
    for low, high in zip(edges[:-1], edges[1:]):
        keep = pc.greater_equal(table[column], values[0] if low is None else low)
        yield table.filter(keep if high is None else pc.and_(keep, pc.less(table[column], high)))


def test_ticks_of_a_resumed_stream_equal_the_batch_counts(spark, small_dir):
    work = tempfile.mkdtemp(prefix="ticks-")
    os.makedirs(f"{work}/landing")
    latest = sensors.readings_epoch(spark, small_dir).agg(F.max("event_time")).first()[0]
    for i, part in enumerate(split_by(pq.read_table(os.path.join(small_dir, "sensor_epoch_json.parquet")), "record_id", 3)):
        pq.write_table(part, f"{work}/landing/part-{i}.parquet")
        found = sensors.hourly_count_ticks(spark, small_dir, "2 days", f"{work}/job", f"{work}/landing", 1)
    columns = ["country", "window_end", "tick_end", "count"]
    wanted = sensors.window_running_count(spark, small_dir, every="10 seconds").select(columns)
    wanted = wanted.filter(F.col("tick_end") <= F.lit(latest) - F.expr("INTERVAL 2 DAYS"))
    assert sorted(map(tuple, found.select(columns).collect())) == sorted(map(tuple, wanted.collect())) != []
