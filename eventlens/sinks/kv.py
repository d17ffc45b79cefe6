"""Key-value store sinks: hash fields (last write wins) and lists (push to the head).

Executors write; nothing is collected. A store is any object with ``hset(hash, items)`` and
``lpush(key, items)`` taking ``(field, value, version)`` and ``(value, version)`` tuples, or a
:class:`FileKeyValueStore`, which keeps the writes as tables in a shared folder so that a run can
be checked without a server; :class:`RedisKeyValueStore`
sends pipelined commands when the ``redis`` client is installed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.prefix import row_number_by


class FileKeyValueStore:
    """Hash and list writes as tables under ``root``, a folder that all executors share."""

    def __init__(self, root: str):
        self.root = root

    def append(self, rows: DataFrame, kind: str, name: str) -> None:
        rows.write.mode("append").parquet(f"{self.root}/{kind}/{name}")

    def put_batch(self, rows: DataFrame, key: str, batch_id: int) -> None:
        """Push a micro-batch of a stream to a list; one that is replayed takes the place of its first try."""
        rows.write.mode("overwrite").parquet(f"{self.root}/list/{key}/batch_id={batch_id}")

    def read_hash(self, spark: SparkSession, hash_name: str) -> DataFrame:
        """The hash as it stands: per field, the value of the write with the highest version."""
        rows = spark.read.schema("field string, value string, version bigint").parquet(f"{self.root}/hash/{hash_name}")
        return rows.groupBy("field").agg(F.max_by("value", "version").alias("value"))

    def read_list(self, spark: SparkSession, key: str) -> DataFrame:
        """The list head first: ``position`` 0 is the most recent push."""
        rows = spark.read.schema("value string, version bigint").parquet(f"{self.root}/list/{key}")
        rows = rows.withColumn("_desc", -F.col("version")).withColumn("list_key", F.lit(key))
        numbered = row_number_by(rows, ["list_key"], "_desc", "_pos")
        return numbered.select("list_key", (F.col("_pos") - 1).alias("position"), "value")


class RedisKeyValueStore:
    """Pipelined ``HSET`` / ``LPUSH`` to a Redis server (needs the ``redis`` package)."""

    def __init__(self, host: str = "localhost", port: int = 6379, db: int = 0, batch: int = 1000):
        self.host, self.port, self.db, self.batch = host, port, db, batch

    def _client(self):
        import redis

        return redis.Redis(host=self.host, port=self.port, db=self.db)

    def hset(self, hash_name: str, items) -> None:
        pipe = self._client().pipeline(transaction=False)
        for i, (f, v, _) in enumerate(items, 1):
            pipe.hset(hash_name, f, v)
            if i % self.batch == 0:
                pipe.execute()
        pipe.execute()

    def lpush(self, key: str, items) -> None:
        pipe = self._client().pipeline(transaction=False)
        for i, (v, _) in enumerate(items, 1):
            pipe.lpush(key, v)
            if i % self.batch == 0:
                pipe.execute()
        pipe.execute()


def publish_hash(df: DataFrame, store, hash_name: str) -> None:
    """``HSET hash field value`` with the last value, by ``version``, of each field of ``field, value, version``.

    Earlier values would be overwritten at once, so they are dropped before anything is sent; a field
    with most of the rows then costs no more than any other.
    """
    last = df.groupBy("field").agg(F.max_by("value", "version").alias("value"), F.max("version").alias("version"))
    if isinstance(store, FileKeyValueStore):
        store.append(last, "hash", hash_name)
        return
    last.foreachPartition(lambda rows: store.hset(hash_name, ((r["field"], r["value"], r["version"]) for r in rows)))


def push_list(df: DataFrame, store, key: str, order_col: str = "version", batch_id: int = 0) -> None:
    """``LPUSH key value`` for each row of ``value, version`` in version order.

    A Redis list is one key, so the pushes are ordered by version: rows are range-partitioned
    and partitions are sent one after another, each in order.
    """
    rows = df.select("value", F.col(order_col).alias("version"))
    if isinstance(store, FileKeyValueStore):
        store.put_batch(rows, key, batch_id)
        return
    ordered = rows.repartitionByRange("version").sortWithinPartitions("version")
    rdd = ordered.rdd
    for i in range(rdd.getNumPartitions()):
        # One job per range, in order, so pushes reach the list oldest first.
        only = rdd.mapPartitionsWithIndex(lambda j, rows, i=i: rows if j == i else iter(()))
        only.foreachPartition(lambda rows: store.lpush(key, ((r["value"], r["version"]) for r in rows)))

