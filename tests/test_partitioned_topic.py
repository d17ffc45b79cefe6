"""Topics with an offset per partition: starting points, stops, new partitions and files that arrive out of order."""

import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from eventlens.plans.envelopes import partitioned_topic_read
from eventlens.sources.partitioned_topic import MESSAGES, read_topic, write_topic

NOON = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)


def message(partition, offset, minutes=None):
    """A message made up for the test, by default published a minute after the one before."""
    sent = NOON + timedelta(minutes=offset if minutes is None else minutes)
    return partition, offset, 10 * offset + partition, sent, None if offset % 5 == 3 else f"text {offset}\n"


def put(spark, topic, rows):
    write_topic(spark.createDataFrame(rows, MESSAGES), topic)


def places(rows):
    return sorted((r.partition, r.offset) for r in rows.collect())


@pytest.fixture
def topic():
    return tempfile.mkdtemp(prefix="topic-") + "/scores"


def test_each_message_comes_once_across_stops(spark, topic):
    root = tempfile.mkdtemp(prefix="reader-")
    rows = [message(p, o) for p in range(3) for o in range(20)]
    late = [message(7, o) for o in range(4)]
    put(spark, topic, rows[:10] + rows[20:25])
    assert places(partitioned_topic_read(spark, topic, root=root)) == [r[:2] for r in rows[:10] + rows[20:25]]
    # Offset 25 of the second partition is there before 5 to 9 are, so nothing after 4 can be read yet.
    put(spark, topic, rows[30:40] + late)
    assert places(partitioned_topic_read(spark, topic, root=root)) == [r[:2] for r in rows[:10] + rows[20:25] + late]
    # An export that is repeated adds the same offsets again.
    put(spark, topic, rows[20:30] + rows[10:20] + rows[40:])
    found = partitioned_topic_read(spark, topic, root=root)
    assert sorted((r.partition, r.offset, r.record_id, r.published_at.timestamp(), r.value) for r in found.collect()) == [
        (p, o, i, t.timestamp(), v) for p, o, i, t, v in rows + late]
    assert places(partitioned_topic_read(spark, topic, root=root)) == [r[:2] for r in rows + late]


def test_starting_points(spark, topic):
    # The third message of partition 1 was published long before the others.
    put(spark, topic, [message(0, o) for o in range(10)] + [message(1, o, 2 if o == 7 else None) for o in range(10)] + [message(2, 0)])
    every = [(0, o) for o in range(10)] + [(1, o) for o in range(10)] + [(2, 0)]
    assert places(read_topic(spark, topic)) == every
    assert places(read_topic(spark, topic, "latest")) == []
    assert places(read_topic(spark, topic, {0: 8, 1: 10})) == [(0, 8), (0, 9), (2, 0)]
    assert places(read_topic(spark, topic, NOON + timedelta(minutes=6))) == [p for p in every if p[0] < 2 and p[1] >= 6]
    assert places(read_topic(spark, topic, "2024-03-04 12:08:30")) == [(0, 9), (1, 9)]


def test_later_runs_do_not_start_again(spark, topic):
    put(spark, topic, [message(0, o) for o in range(5)])
    latest, ahead = tempfile.mkdtemp(prefix="reader-"), tempfile.mkdtemp(prefix="reader-")
    assert places(partitioned_topic_read(spark, topic, "latest", latest)) == []
    assert places(partitioned_topic_read(spark, topic, {0: 7}, ahead)) == []
    put(spark, topic, [message(0, o) for o in range(5, 9)] + [message(1, 0)])
    assert places(partitioned_topic_read(spark, topic, "latest", latest)) == [(0, 5), (0, 6), (0, 7), (0, 8), (1, 0)]
    assert places(partitioned_topic_read(spark, topic, {0: 7}, ahead)) == [(0, 7), (0, 8), (1, 0)]
