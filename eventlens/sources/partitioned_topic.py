"""An exported message topic as a Spark data source, read from an offset in each of its partitions.

A topic is a folder with one folder ``partition=<n>`` per partition, which hold parquet files of messages with a
column ``offset``, counted from 0 without gaps. A stream keeps the offset reached in each partition in
its checkpoint and goes on from there after a stop; partitions that appear later are read from 0. Files may be added
at any time and in any order: a partition is read up to the first offset that is still missing, and an offset that
several files hold is read once. One task reads a stretch of offsets, so a large partition is spread over many.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

MESSAGES = "partition int, offset bigint, record_id bigint, published_at timestamp, value string"
TIME = "published_at"
# Files whose footers are read at once when a topic is first listed.
FOOTERS_AT_ONCE = 16


@dataclass
class Stretch(InputPartition):
    """Offsets ``first`` to ``last`` of a topic partition, in one row group of a file."""

    partition: int
    path: str
    group: int
    first: int
    last: int
    newest: datetime | None = None


class Topic:
    """The files of a topic. Each file's footer is read once."""

    def __init__(self, path: str):
        self.path = path
        self.footers: dict[str, list[Stretch]] = {}

    def read_footer(self, path: str) -> list[Stretch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        partition = int(path.rsplit("/", 2)[1].removeprefix("partition="))
        with store.open_input_file(path) as file:
            footer = pq.read_metadata(file)
        found = []
        for group in range(footer.num_row_groups):
            columns = {c.path_in_schema: c.statistics for c in map(footer.row_group(group).column, range(footer.num_columns))}
            times, offsets = columns.get(TIME), columns["offset"]
            if footer.row_group(group).num_rows:
                newest = times.max if times is not None and times.has_min_max else None
                found.append(Stretch(partition, path, group, offsets.min, offsets.max, newest))
        return found

    def partitions(self) -> dict[int, list[Stretch]]:
        """Gapless stretches from offset 0 on, by partition; no offset is in two of them."""
        store, top = fs.FileSystem.from_uri(self.path)
        listed = store.get_file_info(fs.FileSelector(top, recursive=True, allow_not_found=True))
        paths = [i.path for i in listed if i.path.endswith(".parquet") and i.path.rsplit("/", 2)[1].startswith("partition=")
                 and "/_temporary/" not in i.path]
        fresh = [p for p in paths if p not in self.footers]
        with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
            self.footers.update(zip(fresh, pool.map(self.read_footer, fresh)))
        found: dict[int, list[Stretch]] = {}
        for s in sorted((s for p in paths for s in self.footers[p]), key=lambda s: (s.partition, s.first, -s.last, s.path)):
            ready = found.setdefault(s.partition, [])
            end = ready[-1].last + 1 if ready else 0
            if s.first <= end <= s.last:
                ready.append(Stretch(s.partition, s.path, s.group, end, s.last, s.newest))
        return found

    def ends(self) -> dict[str, int]:
        """The offset that follows the last message of each partition."""
        return {str(p): stretches[-1].last + 1 for p, stretches in self.partitions().items() if stretches}

    def offsets_at(self, time: datetime) -> dict[str, int]:
        """Each partition's lowest offset published at ``time`` or later, or its end if there is none yet."""
        found = self.ends()
        for partition, stretches in self.partitions().items():
            for s in stretches:
                if s.newest is not None and s.newest.astimezone(timezone.utc) < time:
                    continue
                rows = self.messages(s, ["offset", TIME])
                rows = rows.filter(pc.greater_equal(rows[TIME].cast(pa.timestamp("us", "UTC")), pa.scalar(time, pa.timestamp("us", "UTC"))))
                if rows.num_rows:
                    found[str(partition)] = pc.min(rows["offset"]).as_py()
                    break
        return found

    def messages(self, stretch: Stretch, columns: list[str]) -> pa.Table:
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(stretch.path) as file:
            rows = pq.ParquetFile(file).read_row_group(stretch.group, columns=columns)
        inside = pc.and_(pc.greater_equal(rows["offset"], stretch.first), pc.less_equal(rows["offset"], stretch.last))
        return rows.filter(inside)


class TopicStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        self.topic = Topic(options["path"])
        self.start = options.get("start", "earliest")
        self.given = json.loads(self.start) if self.start.startswith("{") else {}
        self.fields = [(f.name, to_arrow_type(f.dataType)) for f in schema]

    def initialOffset(self) -> dict[str, int]:
        if self.start == "latest":
            return self.topic.ends()
        if self.start == "earliest" or self.given:
            return self.given
        time = datetime.fromisoformat(self.start)
        return self.topic.offsets_at(time if time.tzinfo else time.replace(tzinfo=timezone.utc))

    def latestOffset(self) -> dict[str, int]:
        ends = self.topic.ends()
        # An offset may be given that its partition has not reached yet.
        return {p: max(ends.get(p, 0), self.given.get(p, 0)) for p in sorted({*ends, *self.given})}

    def partitions(self, start: dict[str, int], end: dict[str, int]) -> list[Stretch]:
        tasks = []
        for partition, stretches in self.topic.partitions().items():
            low, high = start.get(str(partition), 0), end.get(str(partition), 0)
            tasks += [Stretch(partition, s.path, s.group, max(s.first, low), min(s.last, high - 1))
                      for s in stretches if s.last >= low and s.first < high]
        return tasks

    def read(self, partition: Stretch) -> Iterator[pa.RecordBatch]:
        rows = self.topic.messages(partition, [name for name, _ in self.fields if name != "partition"])
        rows = rows.append_column("partition", pa.repeat(pa.scalar(partition.partition, pa.int32()), rows.num_rows))
        yield from rows.select([name for name, _ in self.fields]).cast(pa.schema(self.fields)).to_batches(max_chunksize=10_000)


class TopicReader(DataSourceReader):
    """Reads once what a stream would read that starts now."""

    def __init__(self, options: dict[str, str], schema: StructType):
        self.stream = TopicStreamReader(options, schema)

    def partitions(self) -> list[Stretch]:
        return self.stream.partitions(self.stream.initialOffset(), self.stream.latestOffset())

    def read(self, partition: Stretch | None) -> Iterator[pa.RecordBatch]:
        # Without any partition Spark still reads once.
        return self.stream.read(partition) if partition is not None else iter(())


class PartitionedTopic(DataSource):
    @classmethod
    def name(cls) -> str:
        return "partitioned_topic"

    def schema(self) -> str:
        return MESSAGES

    def reader(self, schema: StructType) -> TopicReader:
        return TopicReader(self.options, schema)

    def streamReader(self, schema: StructType) -> TopicStreamReader:
        return TopicStreamReader(self.options, schema)


def start_option(start: str | datetime | dict[int, int]) -> str:
    if isinstance(start, dict):
        return json.dumps({str(p): o for p, o in sorted(start.items())}) if start else "earliest"
    return start.isoformat() if isinstance(start, datetime) else start


def read_topic(spark: SparkSession, path: str, start: str | datetime | dict[int, int] = "earliest") -> DataFrame:
    """The messages of a topic from ``start`` on: ``earliest``, ``latest``, a time or one offset per partition.

    From a time, a partition starts at its lowest offset published then or later. Without a zone, the time is UTC.
    """
    spark.dataSource.register(PartitionedTopic)
    return spark.read.format("partitioned_topic").option("start", start_option(start)).load(path)


def read_topic_stream(spark: SparkSession, path: str, start: str | datetime | dict[int, int] = "earliest") -> DataFrame:
    """The same as a stream. ``start`` counts when the stream first runs; later runs go on where the last one ended."""
    spark.dataSource.register(PartitionedTopic)
    return spark.readStream.format("partitioned_topic").option("start", start_option(start)).load(path)


def write_topic(messages: DataFrame, path: str) -> None:
    """Add ``messages``, which have columns ``partition`` and ``offset``, to the topic in folder ``path``."""
    conf, key = messages.sparkSession.conf, "spark.sql.parquet.outputTimestampType"
    before = conf.get(key)
    # Only this form of time has bounds in the footers, which a start at a time looks up.
    conf.set(key, "TIMESTAMP_MICROS")
    try:
        ordered = messages.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
        ordered.write.mode("append").partitionBy("partition").parquet(path)
    finally:
        conf.set(key, before)
