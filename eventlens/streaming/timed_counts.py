"""Counts that a stream reports at every tick of event time, with state that a timer removes."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from eventlens.functions.time import bucket_end, interval_seconds
from eventlens.streaming.runner import run_available

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class CountSoFar(StatefulProcessor):
    """Adds a window's finished ticks to its count so far; a timer at the window's end drops the count."""

    def init(self, handle) -> None:
        self.handle = handle
        self.count = handle.getValueState("count", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        ticks = pd.concat(list(rows)).sort_values("tick_end")
        before = self.count.get()[0] if self.count.exists() else 0
        totals = before + ticks["n"].cumsum()
        self.count.update((int(totals.iloc[-1]),))
        self.handle.registerTimer(int(pd.Timestamp(key[1]).timestamp() * 1000))
        yield pd.DataFrame({"key": key[0], "window_end": key[1], "tick_end": ticks["tick_end"], "count": totals})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.count.clear()
        return iter(())

    def close(self) -> None:
        pass


def run_tick_counts(rows: DataFrame, key: str, checkpoint: str, output: str, delay: str, size: str = "1 hour", every: str = "10 seconds") -> None:
    """Append ``key, window_end, tick_end, count`` to ``output`` for each tick with rows of the stream ``rows(key, event_time)``.

    A tick is reported once the watermark, ``delay`` behind the latest event, has passed its end. Rows are counted
    per tick by an ordinary streaming aggregate first, so a busy key hands on one row per tick.
    """
    ticks = rows.withWatermark("event_time", delay).groupBy(F.col(key).alias("key"), F.window("event_time", every).alias("tick")).agg(
        F.count("*").alias("n"))
    at = F.window_time("tick")
    ticks = ticks.select("key", at.alias("at"), F.col("tick.end").alias("tick_end"), "n")
    ticks = ticks.withColumn("window_end", bucket_end(F.col("at"), interval_seconds(size)))
    counts = ticks.groupBy("key", "window_end").transformWithStateInPandas(
        CountSoFar(), "key string, window_end timestamp, tick_end timestamp, count long", "Append", "EventTime")
    conf = rows.sparkSession.conf
    before = conf.get(PROVIDER)
    conf.set(PROVIDER, ROCKSDB)
    try:
        run_available(counts, checkpoint, path=output)
    finally:
        conf.set(PROVIDER, before)
