"""Tables that a stream adds to in every batch and reads again in later ones.

Each batch writes one folder. Every tenth batch merges the last ten folders into one, every hundredth merges ten of
those, and so on, so a reader opens at most nine folders for each digit of the number of batches. A merged folder holds
no batch later than the one that writes it; a batch that is replayed therefore writes the same folders again, and none
that earlier batches rely on. Folders that were merged are no longer read but stay in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.session import child_names, path_exists

MERGED = 10


def stretches(end: int) -> list[tuple[int, int]]:
    """The folders, each from a first batch up to the next folder's first, that hold the batches before ``end``."""
    found, first, size = [], 0, 1
    while size * MERGED <= end:
        size *= MERGED
    while size:
        while first + size <= end:
            found.append((first, first + size))
            first += size
        size //= MERGED
    return found


class BatchTable:
    """Rows of ``schema`` under ``path``, in folders by the columns ``by`` inside each batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType, *by: str):
        self.spark, self.path, self.schema, self.by = spark, path, schema, by

    def add(self, rows: DataFrame, batch_id: int, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Write the rows of a batch; ``merge`` may combine rows of several batches and leave out those no longer needed."""
        end = batch_id + 1
        self._write(rows, batch_id, end)
        size = MERGED
        while end % size == 0:
            step = size // MERGED
            self._write(merge(self._read([(first, first + step) for first in range(end - size, end, step)])), end - size, end)
            size *= MERGED

    def before(self, batch_id: int) -> DataFrame:
        """The rows of all batches before ``batch_id``."""
        return self._read(stretches(batch_id))

    def all(self) -> DataFrame:
        """The rows of all batches so far."""
        names = child_names(self.spark, self.path) if path_exists(self.spark, self.path) else []
        return self.before(max((int(name.rpartition("-")[2]) for name in names), default=0))

    def _folder(self, first: int, end: int) -> str:
        return f"{self.path}/batches={first}-{end}"

    def _write(self, rows: DataFrame, first: int, end: int) -> None:
        # Rebalancing keeps the files of small folders few and splits large ones.
        rows.hint("rebalance", *map(F.col, self.by)).write.mode("overwrite").partitionBy(*self.by).parquet(self._folder(first, end))

    def _read(self, parts: list[tuple[int, int]]) -> DataFrame:
        empty = self.spark.createDataFrame([], self.schema)
        if not parts:
            return empty
        found = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*[self._folder(*part) for part in parts])
        return found.select(*empty.columns)
