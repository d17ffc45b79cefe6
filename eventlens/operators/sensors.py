"""Sensor-reading operators: threshold branches, running minima, prior lows and window counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import bucket_end, interval_seconds
from eventlens.operators.prefix import DEFAULT_WIDTH, running_aggregate

THRESHOLD = 38.0


def is_high(temp: str = "temperature", threshold: float = THRESHOLD):
    """Strictly above the threshold and not NaN (Spark orders NaN above every number)."""
    return (F.col(temp) > F.lit(threshold)) & ~F.isnan(temp)


def threshold_split(readings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    return readings.withColumn("branch", F.when(is_high("temperature", threshold), "high").otherwise("low"))


def prior_low(readings: DataFrame, keys: Sequence[str] = ("country",), order_col: str = "record_id",
              threshold: float = THRESHOLD, width: int = DEFAULT_WIDTH) -> DataFrame:
    """High readings with ``last_low``: the temperature of the latest earlier low of the same keys."""
    low = F.when(~is_high("temperature", threshold), F.struct(F.col(order_col).alias("o"), F.col("temperature").alias("t")))
    out = running_aggregate(readings, list(keys), order_col, low, "_low", "max", inclusive=False, width=width)
    return out.filter(is_high("temperature", threshold)).withColumn("last_low", F.col("_low.t")).drop("_low")


def alert_episodes(readings: DataFrame, keys: Sequence[str] = ("country",), order_col: str = "record_id",
                   threshold: float = THRESHOLD, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Longest runs of high readings of the same keys: first and last reading, their number and the prior low.

    The readings of a run are those that share their latest earlier low.
    """
    low = F.when(~is_high("temperature", threshold), F.struct(F.col(order_col).alias("o"), F.col("temperature").alias("t")))
    rows = running_aggregate(readings, list(keys), order_col, low, "_low", "max", inclusive=False, width=width)
    row = F.struct(order_col, "event_time", "temperature")
    runs = rows.filter(is_high("temperature", threshold)).groupBy(*keys, F.col("_low.o").alias("_run")).agg(
        F.min(row).alias("first"), F.max(row).alias("last"), F.count("*").alias("readings"), F.max("_low.t").alias("prior_low"))
    ends = [F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("first", "last") for c in (order_col, "event_time", "temperature")]
    return runs.select(*keys, *ends, "readings", "prior_low")


def running_min(readings: DataFrame, keys: Sequence[str] = ("country",), order_col: str = "record_id",
                width: int = DEFAULT_WIDTH) -> DataFrame:
    """For each reading, the coldest whole reading of its keys so far; NaN ranks above every
    number and the earliest wins a tie."""
    row = F.struct(F.col("temperature").alias("t"), F.col(order_col).alias("o"), F.col("event_time").alias("e"))
    out = running_aggregate(readings, list(keys), order_col, row, "_min", "min", inclusive=True, width=width)
    return out.select(*readings.columns, F.col("_min.o").alias("min_record_id"), F.col("_min.e").alias("min_event_time"),
                      F.col("_min.t").alias("min_temperature"))


def window_running_count(readings: DataFrame, keys: Sequence[str] = ("country",), order_col: str = "record_id",
                         size: str = "1 hour", width: int = DEFAULT_WIDTH) -> DataFrame:
    """For each reading, the readings of its keys and window so far, in ``order_col`` order."""
    secs = interval_seconds(size)
    w = readings.withColumn("window_end", bucket_end(F.col("event_time"), secs))
    return running_aggregate(w, [*keys, "window_end"], order_col, F.lit(1).cast("bigint"), "count", "sum", True, width)


def window_tick_count(readings: DataFrame, keys: Sequence[str] = ("country",), size: str = "1 hour",
                      every: str = "10 seconds") -> DataFrame:
    """Per keys, window and tick of event time: readings of the window before the tick's end.

    This is the periodic trigger: one output per tick holding data, instead of one per row.
    """
    secs, tick = interval_seconds(size), interval_seconds(every)
    w = readings.withColumn("window_end", bucket_end(F.col("event_time"), secs))
    w = w.withColumn("tick_end", bucket_end(F.col("event_time"), tick))
    per_tick = w.groupBy(*keys, "window_end", "tick_end").agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window

    run = Window.partitionBy(*keys, "window_end").orderBy("tick_end").rowsBetween(Window.unboundedPreceding, 0)
    return per_tick.withColumn("count", F.sum("_n").over(run)).drop("_n")
