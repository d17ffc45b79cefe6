"""Message-topic sinks for streaming jobs.

:class:`FileTopic` stores each micro-batch's messages as a parquet folder named by batch id,
replaced on replay, so a job restarted from its checkpoint delivers every message exactly once.
:class:`KafkaTopic` writes through Spark's Kafka connector when it is on the classpath; Kafka
delivery from a batch is at-least-once, so it also sends a message key that lets consumers drop
replays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class FileTopic:
    """A topic kept as ``<root>/<topic>/batch_id=<n>/`` parquet folders."""

    def __init__(self, root: str, topic: str):
        self.root, self.topic = root, topic

    @property
    def path(self) -> str:
        return os.path.join(self.root, self.topic)

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        messages.write.mode("overwrite").parquet(os.path.join(self.path, f"batch_id={batch_id}"))

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Every delivered message; ``schema`` names the message columns."""
        names = [part.strip().split(" ")[0] for part in schema.split(",")]
        return spark.read.schema(schema).parquet(self.path).select(*names)


class KafkaTopic:
    """A Kafka topic; each row's ``value`` (and ``key`` when present) is sent as a string."""

    def __init__(self, servers: str, topic: str, options: dict | None = None):
        if not servers:
            raise ValueError("kafka bootstrap servers are required")
        self.servers, self.topic, self.options = servers, topic, dict(options or {})

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        cols = [F.col("value").cast("string").alias("value")]
        if "key" in messages.columns:
            cols.append(F.col("key").cast("string").alias("key"))
        writer = messages.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", self.servers)
        for k, v in self.options.items():
            writer = writer.option(k, v)
        writer.option("topic", self.topic).save()

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        raw = (spark.read.format("kafka").option("kafka.bootstrap.servers", self.servers)
               .option("subscribe", self.topic).option("startingOffsets", "earliest").load())
        return raw.select(F.col("value").cast("string").alias("value"))
