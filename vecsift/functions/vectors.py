"""Vector checks and similarity formulas.

A stored or query vector is usable when it is present, has the index's
length, holds only finite values and is not all zero. The check is one pass
over the array: the sum of squares is NaN or infinite exactly when an element
is, and zero exactly when all elements are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a vector is refused, in the order they are checked.
NULL_VECTOR = "null_vector"
WRONG_LENGTH = "wrong_length"
NON_FINITE = "non_finite"
ZERO_VECTOR = "zero_vector"

# Supported similarity metrics.
COSINE = "cosine"
L2 = "l2"
INNER_PRODUCT = "inner_product"
METRICS = (COSINE, L2, INNER_PRODUCT)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_norm(vector: Column | str) -> Column:
    """Sum of squares in double; NULL when an element is NULL."""
    return F.aggregate(
        _col(vector),
        F.lit(0.0),
        lambda acc, x: acc + x.cast("double") * x.cast("double"),
    )


def vector_problem(vector: Column | str, dim: int) -> Column:
    """The first problem of a vector, or NULL when it is usable."""
    v = _col(vector)
    sq = squared_norm(v)
    return (
        F.when(v.isNull(), F.lit(NULL_VECTOR))
        .when(F.size(v) != F.lit(dim), F.lit(WRONG_LENGTH))
        .when(sq.isNull() | F.isnan(sq) | (sq == F.lit(float("inf"))), F.lit(NON_FINITE))
        .when(sq == F.lit(0.0), F.lit(ZERO_VECTOR))
    )


def is_valid_vector(vector: Column | str, dim: int) -> Column:
    """True when the vector has length ``dim``, only finite values and is not all zero."""
    return vector_problem(vector, dim).isNull()


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product in double of two arrays of equal length (NULL otherwise)."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def cosine_similarity_score(a: Column | str, b: Column | str) -> Column:
    """Index similarity ``(1 + cos) / 2`` of two valid vectors, as a column."""
    cos = dot(a, b) / (F.sqrt(squared_norm(a)) * F.sqrt(squared_norm(b)))
    return (F.lit(1.0) + cos) / F.lit(2.0)


def similarity_from_raw(metric: str, raw: np.ndarray) -> np.ndarray:
    """Map the raw metric value to the reported similarity.

    cosine: ``(1 + cos) / 2``; l2 (raw is the squared distance): ``1 / (1 + d)``;
    inner product: ``1 + p`` for ``p >= 0``, else ``1 / (1 - p)``.
    """
    if metric == COSINE:
        return (1.0 + raw) / 2.0
    if metric == L2:
        return 1.0 / (1.0 + raw)
    if metric == INNER_PRODUCT:
        return np.where(raw >= 0, 1.0 + raw, 1.0 / (1.0 - np.minimum(raw, 0.0)))
    raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")


def usable_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared norms and a mask of rows that are finite and not all zero."""
    with np.errstate(over="ignore", invalid="ignore"):
        sq = np.einsum("ij,ij->i", matrix, matrix)
    ok = np.isfinite(sq) & (sq > 0)
    return sq, ok
