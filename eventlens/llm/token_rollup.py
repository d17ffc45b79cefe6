"""Token totals by source, language and tokenizer, kept up to date from document changes.

Changes carry a type as change feeds name it: ``insert``, ``delete``, ``update_preimage`` and
``update_postimage``. Old images count negative, new ones positive, so each batch of changes adds up
to a small table of signed totals. A batch is committed once: a replay finds its commit and changes nothing.

Defined results for odd input: a null or empty text counts as a document without tokens; null sources and
languages are groups of their own; repeated rows count each time; an empty batch commits no change.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import path_exists

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUPS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def load_ranks(path: str) -> dict[bytes, int]:
    """The byte-pair ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def count_changes(changes: DataFrame, ranks: dict[bytes, int], tokenizer: str) -> DataFrame:
    """Signed totals of ``changes(change_type, source, lang, text)``, counted with one tokenizer."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding(tokenizer, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            tokens = pa.array([len(encoding.encode_ordinary(t or "")) for t in batch.column(3).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], tokens], names=["change_type", "source", "lang", "tokens"])

    counted = changes.select("change_type", "source", "lang", "text").mapInArrow(
        apply, "change_type string, source string, lang string, tokens long")
    sign = F.when(F.col("change_type").isin("insert", "update_postimage"), 1).when(
        F.col("change_type").isin("delete", "update_preimage"), -1)
    rows = counted.withColumn("sign", F.coalesce(sign, F.raise_error(F.concat(F.lit("unknown change type "), "change_type")).cast("int")))
    return rows.groupBy("source", "lang", F.lit(tokenizer).alias("tokenizer")).agg(
        F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))


class TokenRollup:
    """Totals in a shared folder: a table of signed totals per attempt, and one small file per committed batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def commit(self, batch_id: int, totals: DataFrame) -> bool:
        """Add the signed ``totals`` of a batch; False if that batch is already in."""
        if path_exists(self.spark, f"{self.folder}/commits/{batch_id}.txt"):
            return False
        attempt = f"batch-{batch_id}-{uuid.uuid4().hex}"
        totals.coalesce(1).write.parquet(f"{self.folder}/{attempt}")
        jvm = self.spark.sparkContext._jvm
        mark, draft = (jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}") for name in (f"commits/{batch_id}.txt", f"{attempt}/_commit"))
        store = mark.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        out = store.create(draft)
        out.writeBytes(attempt)
        out.close()
        # Renaming fails if the name is taken, so of two attempts at a batch one counts.
        store.mkdirs(mark.getParent())
        return store.rename(draft, mark)

    def totals(self) -> DataFrame:
        """Current totals of every group that has or had documents."""
        if not path_exists(self.spark, f"{self.folder}/commits"):
            return self.spark.createDataFrame([], TOTALS)
        attempts = [r.value for r in self.spark.read.text(f"{self.folder}/commits").collect()]
        rows = self.spark.read.schema(TOTALS).parquet(*[f"{self.folder}/{a}" for a in attempts])
        return rows.groupBy(*GROUPS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
