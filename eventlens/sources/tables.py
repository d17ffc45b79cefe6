"""Parquet tables of raw lines and messages, read in batch or as a file stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a parquet table or a landing folder of parquet files as a stream.

    The schema is taken from the files already present. Each new file is read once; with
    ``max_files_per_trigger`` the files are taken oldest first, a few per micro-batch.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path) or not os.path.isdir(path) and path.endswith(".parquet"):
        # A single file is streamed through a glob that matches only it.
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)
