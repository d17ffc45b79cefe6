"""Folders of text files, whose lines are numbered by file and place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.session import saved


def numbered_lines(spark: SparkSession, path: str, file_order: str = "file_id") -> DataFrame:
    """``line_no, <file_order>, value`` for all lines of the text files in ``path``, numbered from 1 without gaps.

    Files lie in folders ``<file_order>=<n>`` and count by ascending n, then by name. Only line feeds end a line. Large files
    are read in several pieces: each piece's lines are counted, and the counts before it say where it goes on.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    # A task reads the lines of a piece one after the other, so their ids rise by one.
    lines = saved(lines.select(F.col(file_order).cast("bigint").alias(file_order), "value", F.col("_metadata.file_path").alias("_file"),
                               F.col("_metadata.file_block_start").alias("_piece"), F.monotonically_increasing_id().alias("_id")))
    piece = [file_order, "_file", "_piece"]
    pieces = lines.groupBy(*piece).agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    # One small row per piece, so a single ordered pass is short.
    before = F.coalesce(F.sum("_n").over(Window.orderBy(*piece).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = pieces.select(*piece, (before - F.col("_first") + 1).alias("_start"))
    return lines.join(starts, piece).select((F.col("_id") + F.col("_start")).alias("line_no"), file_order, "value")
