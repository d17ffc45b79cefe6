"""Jobs over comma-separated word lines: tokens, running word counts, streaming totals, labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import split_tokens
from eventlens.operators.prefix import running_aggregate
from eventlens.session import run_folder
from eventlens.sources.tables import read_table, read_table_stream, table_path
from eventlens.streaming.runner import run_available

TABLE = "word_lines"
# Lines per bucket of the running count.
LINES_PER_BUCKET = 4096


def tokens(lines: DataFrame, sep: str = ",") -> DataFrame:
    """``line_id, pos, word`` for every token of every line (see :func:`split_tokens`)."""
    return lines.select("line_id", F.posexplode(split_tokens(F.col("value"), sep)).alias("pos", "word")).select(
        "line_id", F.col("pos").cast("int").alias("pos"), "word")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per comma token: ``line_id, pos, word``; no trimming or case folding."""
    return tokens(read_table(spark, data_dir, TABLE))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every occurrence in line and position order, the word's count so far."""
    occ = tokens(read_table(spark, data_dir, TABLE))
    out = running_aggregate(occ, ["word"], "line_id", F.lit(1).cast("bigint"), "count", "sum", True,
                            width=LINES_PER_BUCKET, then=["pos"])
    return out.select("line_id", "pos", "word", "count")


def word_count_totals(spark: SparkSession, data_dir: str, source: str | None = None, checkpoint: str | None = None,
                      output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Final count of every word, as a streaming word count reaches it once all lines are read.

    The running counts live in the checkpoint's state store; each micro-batch writes the
    counts it changed into ``output/batch_id=<n>`` (replaced on replay), and the final count
    of a word is the one of its latest batch.
    """
    run = run_folder(spark, "word_count_totals")
    checkpoint = checkpoint or os.path.join(run, "checkpoint")
    output = output or os.path.join(run, "counts")
    lines = read_table_stream(spark, source or table_path(data_dir, TABLE), max_files_per_trigger)
    counts = tokens(lines).groupBy("word").count()

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(output, f"batch_id={batch_id}"))

    run_available(counts, checkpoint, sink=each_batch, output_mode="update")
    written = spark.read.schema("word string, count long, batch_id long").parquet(output)
    return written.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))


def label_records(spark: SparkSession, data_dir: str, key: str = "line", prefix: str = "line_") -> DataFrame:
    """``line_id, key, value``: each line paired with a constant key and prefixed with ``prefix``."""
    lines = read_table(spark, data_dir, TABLE)
    return lines.select("line_id", F.lit(key).alias("key"), F.concat(F.lit(prefix), F.col("value")).alias("value"))


# Reference SQL (DuckDB).

_TOKENS = """
SELECT line_id, (g.i - 1)::INTEGER AS pos, t[g.i] AS word FROM (
  SELECT line_id, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS t
  FROM word_lines) s, LATERAL (SELECT unnest(generate_series(1, len(s.t))) AS i) g
"""

TOKENIZE_LINES_SQL = _TOKENS

RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM ({_TOKENS})
"""

WORD_COUNT_TOTALS_SQL = f"SELECT word, count(*) AS count FROM ({_TOKENS}) GROUP BY word"

LABEL_RECORDS_SQL = "SELECT line_id, 'line' AS key, 'line_' || value AS value FROM word_lines"
