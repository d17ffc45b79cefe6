"""From raw documents to sharded training data, in five stages.

Each stage takes the documents that the one before it kept, and its result is written before the next
begins; so a stage can be rerun alone, and a lost executor costs no more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm.contamination import without_contamination
from eventlens.llm.language_id import keep_identified, train_language_model
from eventlens.llm.mixing import mixed_documents
from eventlens.llm.resharding import plan_resharding, reshard
from eventlens.llm.shingle_join import one_of_each
from eventlens.session import run_folder
from eventlens.sources.tables import read_table


def identify(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return keep_identified(docs, train_language_model(docs, foreign=True))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that copy test items of the benchmark."""
    return without_contamination(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard and slot of every document, in shards of near equal bytes."""
    return reshard(docs, plan_resharding(spark, docs))


STAGES = [
    ("language", identify),
    ("near_copies", deduplicate),
    ("benchmark", decontaminate),
    ("mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
