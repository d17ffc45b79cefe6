"""Web archives (WARC) as a Spark data source, read and written by executors.

``spark.read.format("warc")`` plans one task for about 64 MB of archive files. Filters on header fields,
such as record type or address, are checked as soon as a record's headers are parsed, and the payload of
a record that fails them is skipped, not decoded; so is every payload with option ``payload=false``.
Reading needs ``spark.sql.python.filterPushdown.enabled=true``, which ``read_archives`` sets.

Defined results for odd input: a null page is written with an empty payload; pages without an address have no
target; repeated rows give a record each; an empty table gives archives without records.
"""

from __future__ import annotations

import base64
import gzip
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith, WriterCommitMessage,
)
from pyspark.sql.types import StructType

SCHEMA = ("record_type string, record_id string, target_uri string, payload_digest string, refers_to string, "
          "payload_bytes long, payload binary")
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "refers_to": "warc-refers-to"}
TASK_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
# Payloads of this size or more are stored once; later equal ones refer to the first stored.
LEAST_SHARED = 1000


def parse_headers(file: BinaryIO) -> dict[str, str]:
    """Header fields, names in lower case, up to the blank line that ends them."""
    headers = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


def header_fields(headers: dict[str, str]) -> dict[str, Any]:
    row: dict[str, Any] = {column: headers.get(name) for column, name in HEADERS.items()}
    for column in ("record_id", "target_uri", "refers_to"):
        row[column] = row[column].strip("<>") if row[column] else None
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    row["payload_digest"] = base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower() or None
    return row


def records(file: BinaryIO, wanted: list[Filter], with_payload: bool) -> Iterator[dict[str, Any]]:
    """The records whose header fields pass all ``wanted`` filters."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = parse_headers(file)
        length = int(headers.get("content-length", 0))
        row = header_fields(headers)
        if not all(passes(f, row) for f in wanted):
            file.seek(length, 1)
            continue
        end = file.tell() + length
        answer = parse_headers(file) if headers.get("content-type", "").startswith("application/http") else {}
        stored = int(answer.get("content-length", end - file.tell()))
        row |= {"payload_bytes": int(headers.get("warc-payload-length", stored)), "payload": None}
        if with_payload and row["record_type"] != "revisit":
            payload = file.read(end - file.tell())
            row["payload"] = gzip.decompress(payload) if answer.get("content-encoding") == "gzip" else payload
        file.seek(end)
        yield row


def passes(test: Filter, row: dict[str, Any]) -> bool:
    value = row[test.attribute[0]]
    if isinstance(test, EqualTo):
        return value == test.value
    if isinstance(test, In):
        return value in test.value
    return value is not None and value.startswith(test.value)


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.wanted: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for test in filters:
            if isinstance(test, (EqualTo, In, StringStartsWith)) and test.attribute[0] in (*HEADERS, "payload_digest"):
                self.wanted.append(test)
            else:
                yield test

    def partitions(self) -> list[Files]:
        store, top = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(top, recursive=True))
        tasks, size = [Files([])], 0
        for info in sorted((i for i in found if i.path.endswith((".warc", ".warc.gz"))), key=lambda i: i.path):
            if size and size + info.size > TASK_BYTES:
                tasks.append(Files([]))
                size = 0
            tasks[-1].paths.append(info.path)
            size += info.size
        return tasks

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                file = gzip.open(raw) if path.endswith(".gz") else io.BufferedReader(raw, 1 << 20)
                for row in records(file, self.wanted, self.with_payload):
                    rows.append(row)
                    size += 500 + len(row["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield as_batch(rows)
                        rows, size = [], 0
        if rows:
            yield as_batch(rows)


def as_batch(rows: list[dict[str, Any]]) -> pa.RecordBatch:
    text = ("record_type", "record_id", "target_uri", "payload_digest", "refers_to")
    fields = [*[(c, pa.string()) for c in text], ("payload_bytes", pa.int64()), ("payload", pa.binary())]
    return pa.RecordBatch.from_pylist([{c: r[c] for c, _ in fields} for r in rows], schema=pa.schema(fields))


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    """One file per task, written aside and moved into place when all tasks are done, so a retried task leaves no second copy."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.aside = f"_writing-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, top = fs.FileSystem.from_uri(self.path)
        store.create_dir(f"{top}/{self.aside}", recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc"
        with store.open_output_stream(f"{top}/{self.aside}/{name}", buffer_size=1 << 20) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(as_record(row))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, top = fs.FileSystem.from_uri(self.path)
        store.create_dir(f"{top}/{self.aside}", recursive=True)
        for message in messages:
            if message is not None:
                store.move(f"{top}/{self.aside}/{message.name}", f"{top}/{message.name}")
        store.delete_dir(f"{top}/{self.aside}")

    def abort(self, messages: list[Written | None]) -> None:
        store, top = fs.FileSystem.from_uri(self.path)
        if store.get_file_info(f"{top}/{self.aside}").type == fs.FileType.Directory:
            store.delete_dir(f"{top}/{self.aside}")


def as_record(row: dict[str, Any]) -> bytes:
    """A response, or a revisit that holds the response's headers alone, in WARC 1.1.

    Payloads are compressed one by one, as servers send them, so a reader can still jump over them.
    """
    payload = gzip.compress(row["payload"] or b"", 6, mtime=0)
    answer = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Encoding: gzip", f"Content-Length: {len(payload)}", "", ""]
    block = "\r\n".join(answer).encode() + (payload if row["record_type"] == "response" else b"")
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{row['record_id']}>"]
    if row["target_uri"]:
        # A line break in an address would end the header.
        lines.append(f"WARC-Target-URI: {' '.join(row['target_uri'].split())}")
    lines += [f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Payload-Length: {row['payload_bytes']}"]
    if row["refers_to"]:
        lines += [f"WARC-Refers-To: <{row['refers_to']}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """All records of the archives in a folder; filters on header fields skip payloads unread."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload)).load(path)


def as_records(pages: DataFrame, id_prefix: str = "urn:page:") -> DataFrame:
    """Archive records of ``pages(page_id, url, html)``.

    Of equal payloads of at least ``LEAST_SHARED`` bytes the one with the largest page_id is stored as
    response and the others become revisits of it.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.select("*", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    large = rows.where(F.col("payload_bytes") >= LEAST_SHARED)
    stored = large.groupBy("payload_digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(stored, "payload_digest", "left")
    revisit = F.col("page_id") < F.col("stored")
    return rows.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.concat(F.lit(id_prefix), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.col("url").alias("target_uri"), "payload_digest",
        F.when(revisit, F.concat(F.lit(id_prefix), "stored")).alias("refers_to"), "payload_bytes",
        F.when(revisit, F.lit(None)).otherwise(F.col("payload")).alias("payload"),
    )


def write_archives(records: DataFrame, path: str) -> None:
    records.sparkSession.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(path)
