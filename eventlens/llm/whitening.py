"""Whitening of embeddings with distributed block matrices.

Centred vectors are indexed and cut into blocks of a matrix. The matrix times its own transpose gives the scatter of
all dimensions, whose eigenvectors are found locally; it is as small as the vectors are long. Multiplying the blocks by
the scaled eigenvectors projects every row.

Defined results for odd input: vectors that are null or hold a null, NaN or infinite entry are left out, and so are those
of another length than most; repeated rows count each time; a component without variance has no whitened
value; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import saved

BLOCK = 1024
# Rows of a partition are numbered below this, and partitions in steps of it.
PARTITION_ROWS = 1 << 33


@dataclass
class Whitening:
    """Whitened rows and what the fit found.

    ``rows`` has the columns of the input, ``values`` and ``whitened``, an array with a value per component;
    ``sums`` are the totals of the ``count`` fitted vectors, ``explained`` the share of the variance per component.
    """

    rows: DataFrame
    count: int
    sums: list[int]
    explained: list[float]
    identity_error: float


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``index``, gapless from 0. Only one count per partition is gathered."""
    rows = saved(rows.withColumn("_id", F.monotonically_increasing_id()))
    part = F.floor(F.col("_id") / PARTITION_ROWS).alias("_part")
    counts = sorted(rows.groupBy(part).count().collect())
    starts = np.cumsum([0, *(c for _, c in counts)]).tolist()
    starts = rows.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(counts, starts)], "_part long, _start long")
    return rows.withColumn("_part", part).join(starts, "_part").withColumn(
        "index", F.col("_start") + F.col("_id") % PARTITION_ROWS).drop("_part", "_start", "_id")


def transposed_product(blocks: BlockMatrix) -> np.ndarray:
    """The matrix times itself transposed, as a local matrix; rows are summed up in many parts, not in one task."""
    model = blocks._java_matrix_wrapper._java_model
    product = model.transpose().multiply(model, max(1, min(blocks.numRowBlocks, 4096)))
    return BlockMatrix(product, BLOCK, BLOCK).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Fit and apply a whitening of ``vectors(values, ...)``, arrays of integers; None if there is none.

    Components are ordered by falling variance. The covariance of the fitted rows is divided by their number.
    """
    spark = vectors.sparkSession
    lengths = vectors.groupBy(F.size("values").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return None
    length, count = lengths
    rows = numbered(vectors.where(F.size("values") == length))
    entries = rows.select(F.posexplode("values").alias("place", "value"))
    sums = [s for _, s in sorted(entries.groupBy("place").agg(F.sum("value")).collect())]
    means = F.lit([s / count for s in sums])
    centred = rows.select("index", array_to_vector(F.zip_with("values", means, lambda v, m: v - m)).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), count, length)
    blocks = matrix.toBlockMatrix(BLOCK, BLOCK)
    covariance = transposed_product(blocks) / count
    variance, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    variance, directions = variance[::-1][:components], directions[:, ::-1][:, :components]
    spread = variance > length * np.finfo(float).eps * max(np.trace(covariance), 1e-300)
    scaled = directions / np.where(spread, np.sqrt(np.where(spread, variance, 1)), np.inf)
    parts = [((i // BLOCK, 0), DenseMatrix(*scaled[i : i + BLOCK].shape, scaled[i : i + BLOCK].ravel(order="F")))
             for i in range(0, length, BLOCK)]
    projected = blocks.multiply(BlockMatrix(spark.sparkContext.parallelize(parts, 1), BLOCK, BLOCK, length, len(variance)))
    found = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    found = saved(found.select("index", vector_to_array("vector").alias("whitened")))
    error = identity_error(found, np.flatnonzero(spread).tolist())
    shown = F.transform("whitened", lambda w, i: F.when(F.lit([bool(s) for s in spread])[i], w))
    trace = float(np.trace(covariance))
    return Whitening(rows.join(found.withColumn("whitened", shown), "index").drop("index"), count, sums,
                     [float(v) / trace if trace else 0.0 for v in variance], error)


def identity_error(rows: DataFrame, components: list[int]) -> float:
    """How far the covariance of ``whitened`` is from the identity at most, over ``components``."""
    if not components:
        return 0.0
    means = rows.agg(*[F.avg(F.col("whitened")[i]) for i in components]).first()
    value = {i: F.col("whitened")[i] - m for i, m in zip(components, means)}
    pairs = [(i, j) for i in components for j in components if i <= j]
    found = rows.agg(*[F.avg(value[i] * value[j]) for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))
