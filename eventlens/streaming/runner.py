"""Run a streaming query over everything available, from and into a checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_available(stream: DataFrame, checkpoint: str, *, sink: Callable[[DataFrame, int], None] | None = None,
                  path: str | None = None, fmt: str = "parquet", output_mode: str = "append",
                  query_name: str | None = None, no_data_batches: bool = True) -> None:
    """Process all input available now, then stop; a later call resumes from ``checkpoint``.

    Either ``sink`` (called per micro-batch with the batch and its id, which repeats when a
    batch is replayed after a failure) or a file ``path`` in ``fmt`` receives the rows. The
    file sink and an idempotent ``sink`` give exactly-once output across restarts.

    A stateful stream with processing-time timeouts asks for another batch after every batch,
    so an ``availableNow`` run would never end; pass ``no_data_batches=False`` for those, and
    the timeouts are then handled in the next batch that brings data.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if query_name:
        writer = writer.queryName(query_name)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format(fmt).option("path", path)
    conf = stream.sparkSession.conf
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = conf.get(key, "true")
    conf.set(key, "true" if no_data_batches else "false")
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        conf.set(key, before)
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
