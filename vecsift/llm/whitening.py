"""Whiten vectors: turn them onto the axes of their covariance and give every axis unit variance.

The centred rows become a distributed ``BlockMatrix``. Its transpose times itself
is the scatter matrix, as wide and high as one vector is long. Only that small
matrix is decomposed on the driver. Another block product then projects all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecsift.llm.staging import stage

BLOCK_ROWS = 1024
_ROW_BITS = 33  # monotonically_increasing_id counts a partition's rows in its low 33 bits


def finite(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite entries."""
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v.cast("double")) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


@dataclass
class Moments:
    """Number of vectors and the sum of each dimension, exact for whole numbers."""

    n: int
    sums: list


def moments(vectors: DataFrame, vector_col: str = "vector") -> Moments:
    """Moments of the vectors that have the most frequent length (of several such lengths, the greatest)."""
    sums = (
        vectors.select(F.size(vector_col).alias("size"), F.posexplode(vector_col).alias("at", "value"))
        .groupBy("size", "at")
        .agg(F.count("*").alias("n"), F.sum("value").alias("sum"))
    )
    best = sums.groupBy().agg(F.max(F.struct("n", "size")).alias("best"))
    rows = sums.join(F.broadcast(best), sums["size"] == F.col("best.size")).orderBy("at").select("n", "sum").collect()
    return Moments(rows[0]["n"] if rows else 0, [r["sum"] for r in rows])


def _number(rows: DataFrame) -> DataFrame:
    """Add ``row``, 0, 1, 2, ... over the whole table, from the rows' places in their stored partitions."""
    rows = stage(rows.withColumn("_place", F.monotonically_increasing_id()), "numbered-rows")
    part = F.shiftright("_place", _ROW_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One narrow row per partition.
    firsts = rows.groupBy(part.alias("_part")).count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    inside = F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return rows.join(F.broadcast(firsts), part == F.col("_part")).withColumn("row", F.col("_first") + inside).drop("_place", "_part", "_first")


def _scatter(rows: BlockMatrix) -> np.ndarray:
    """rows' x rows. The sum over row blocks is split, so that no single task gets them all."""
    java = rows.transpose()._java_matrix_wrapper
    splits = max(1, rows.numRowBlocks)
    product = java.call("multiply", rows._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def whiten(
    vectors: DataFrame, components: int | None = None, vector_col: str = "vector", block_rows: int = BLOCK_ROWS
) -> tuple[DataFrame, Moments]:
    """All rows and columns with ``whitened`` and ``explained`` (arrays by component) and ``identity_error``.

    Components are unit eigenvectors of the covariance (divisor n), the largest
    eigenvalue first; ``components`` says how many, all by default. One whose
    variance is zero up to rounding has no whitened form and is left out.
    ``explained`` is each component's share of the total variance.
    ``identity_error`` is how far the covariance of the result is from the
    identity matrix at most. Rows whose vector is null, has null or non-finite
    entries, or isn't as long as most others are left out. An empty table, or
    one of equal vectors, gives no rows or no components.
    """
    usable = vectors.where(finite(F.col(vector_col)))
    found = moments(usable, vector_col)
    n, dim = found.n, len(found.sums)
    none = F.array().cast("array<double>")
    if not n:
        empty = vectors.where(F.lit(False))
        return empty.withColumns({"whitened": none, "explained": none, "identity_error": F.lit(0.0)}), found

    rows = _number(usable.where(F.size(vector_col) == dim).select(F.struct("*").alias("given")))
    # n * x - sum is exact for whole numbers; the division rounds once.
    sums = F.array(*[F.lit(s) for s in found.sums])
    centred = F.zip_with(F.col("given")[vector_col], sums, lambda x, s: (x * F.lit(n) - s).cast("double") / F.lit(float(n)))
    indexed = rows.select(F.col("row").alias("index"), array_to_vector(centred).alias("vector"))
    blocks = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "vector"), n, dim).toBlockMatrix(block_rows, dim)

    values, axes = np.linalg.eigh(_scatter(blocks) / n)
    values, axes = values[::-1], axes[:, ::-1]
    keep = min(components or dim, int((values > max(values[0], 0) * dim * np.finfo(float).eps).sum()))
    if not keep:
        plain = rows.select("given.*").withColumns({"whitened": none, "explained": none, "identity_error": F.lit(0.0)})
        return plain, found
    projection = axes[:, :keep] / np.sqrt(values[:keep])
    context = vectors.sparkSession.sparkContext
    matrix = DenseMatrix(dim, keep, projection.ravel(order="F"))
    whitened = blocks.multiply(BlockMatrix(context.parallelize([((0, 0), matrix)], 1), dim, keep))
    result = whitened.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    result = result.toDF("_row long, whitened array<double>")
    error = np.abs(_scatter(whitened) / n - np.eye(keep)).max()
    shares = F.array(*[F.lit(float(v)) for v in values[:keep] / values.clip(0).sum()])
    return (
        rows.join(result, F.col("row") == F.col("_row"))
        .select("given.*", "whitened")
        .withColumns({"explained": shares, "identity_error": F.lit(float(error))})
    ), found

