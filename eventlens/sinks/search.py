"""Search-index sink: bulk documents with explicit IDs, so a retried bulk overwrites."""

from __future__ import annotations

import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def bulk_lines(docs: DataFrame, index: str, id_col: str = "doc_id") -> DataFrame:
    """Action and source lines of the bulk API, one pair per document."""
    fields = [c for c in docs.columns if c != id_col]
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col(id_col).cast("string").alias("_id")).alias("index")))
    source = F.to_json(F.struct(*fields))
    return docs.select(F.col(id_col), action.alias("action"), source.alias("source"))


class FileSearchIndex:
    """Documents kept as JSON-lines files under ``root``, one line per document; reading
    back keeps one document per ID, as an index does when a retry overwrites."""

    def __init__(self, root: str):
        self.root = root

    def append(self, lines: DataFrame, index: str) -> None:
        document = F.struct(F.get_json_object("action", "$.index._id").alias("_id"), F.col("source").alias("_source"))
        lines.select(F.to_json(document)).write.mode("append").text(f"{self.root}/{index}")

    def read(self, spark: SparkSession, index: str, fields: list[str]) -> DataFrame:
        rows = spark.read.schema("_id string, _source string").json(f"{self.root}/{index}")
        schema = ", ".join(f"{f} string" for f in fields)
        docs = rows.select(F.col("_id").cast("bigint").alias("doc_id"), F.from_json("_source", schema).alias("_s"))
        return docs.select("doc_id", *[F.col(f"_s.{f}").alias(f) for f in fields]).dropDuplicates(["doc_id"])


class HttpSearchIndex:
    """POSTs bulk requests to ``<url>/_bulk``."""

    def __init__(self, url: str):
        self.url = url.rstrip("/")

    def bulk(self, index: str, lines: list[tuple[str, str]]) -> None:
        if not lines:
            return
        body = "".join(a + "\n" + s + "\n" for a, s in lines).encode("utf-8")
        req = urllib.request.Request(self.url + "/_bulk", data=body, headers={"Content-Type": "application/x-ndjson"})
        with urllib.request.urlopen(req) as resp:
            resp.read()


def index_documents(docs: DataFrame, index: str, client, id_col: str = "doc_id", batch: int = 5000) -> None:
    """Send every document to ``client`` in bulk requests of ``batch`` documents per task."""
    lines = bulk_lines(docs, index, id_col)
    if isinstance(client, FileSearchIndex):
        client.append(lines, index)
        return

    def send(rows):
        buf = []
        for r in rows:
            buf.append((r["action"], r["source"]))
            if len(buf) >= batch:
                client.bulk(index, buf)
                buf = []
        client.bulk(index, buf)

    lines.foreachPartition(send)
