"""Tables that streams write per batch, and the long sliding windows kept in one."""

import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from eventlens.streaming.batch_table import BatchTable, stretches

START = datetime(2024, 3, 4, tzinfo=timezone.utc)


def test_few_folders_hold_all_batches():
    for end in (0, 1, 9, 10, 99, 100, 237, 1000, 98_765):
        parts = stretches(end)
        assert [first for first, _ in parts] == [0, *(last for _, last in parts)][: len(parts)]
        assert (parts[-1][1] if parts else 0) == end
        assert len(parts) <= 9 * len(str(end))


def test_replayed_batches_replace_their_rows_also_after_merging(spark, monkeypatch):
    monkeypatch.setattr("eventlens.streaming.batch_table.MERGED", 2)
    table = BatchTable(spark, tempfile.mkdtemp(prefix="batches-") + "/rows", "n bigint, day string", "day")
    assert table.all().count() == 0

    def total(rows):
        return rows.groupBy("day").agg(F.sum("n").alias("n"))

    for batch, n in [(0, 1), (1, 10), (1, 100), (2, 1_000), (3, 5), (3, 10_000), (4, 0)]:
        # The fifth batch is empty.
        table.add(spark.range(1 if n else 0).select(F.lit(n).cast("bigint").alias("n"), F.lit("a").alias("day")), batch, total)
    assert [tuple(r) for r in table.all().collect()] == [(11_101, "a")]
    assert total(table.before(3)).first()["n"] == 1_101
