"""Checks applied before data reaches the index or the search.

Each check yields the first reason that applies, or NULL for a row that
passes; accepted and refused rows are then two filters of one DataFrame, so
the input is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecsift.functions.text import trim_query
from vecsift.functions.times import parse_time, time_is_invalid
from vecsift.functions.vectors import vector_problem

DEFAULT_N = 10
MAX_N = 50

# Reasons a search request is refused, in the order they are checked.
EMPTY_QUERY = "empty_query"
BAD_N = "bad_n"
NO_VECTOR = "no_vector"
OTHER_ENCODER = "other_encoder"
BAD_VECTOR = "bad_vector"

# Reasons a document write is refused, before the vector checks.
NULL_ID = "null_id"
NULL_DOCUMENT = "null_document"
BAD_TIME = "bad_time"


def request_problem(query: Column, n: Column, has_vector: Column, model: Column, bad_vector: Column,
                    encoder: str, max_n: int = MAX_N) -> Column:
    """First reason a search request cannot be answered, or NULL."""
    trimmed = trim_query(query)
    return (
        F.when(query.isNull() | (trimmed == F.lit("")), F.lit(EMPTY_QUERY))
        .when(n.isNotNull() & ((n < 1) | (n > max_n)), F.lit(BAD_N))
        .when(~has_vector, F.lit(NO_VECTOR))
        .when(model.isNull() | (model != F.lit(encoder)), F.lit(OTHER_ENCODER))
        .when(bad_vector, F.lit(BAD_VECTOR))
    )


def check_requests(requests: DataFrame, request_vectors: DataFrame, *, encoder: str, dim: int,
                   max_n: int = MAX_N, default_n: int = DEFAULT_N) -> DataFrame:
    """Requests joined to their vectors, with ``reason`` (NULL when answerable).

    Columns: query_id, query (trimmed), k, embedding, reason. ``k`` is ``n``,
    or ``default_n`` when ``n`` is NULL. Vectors are judged before the join, so
    that they only move when ``embedding`` is used.
    """
    vecs = request_vectors.select(
        "request_id", "model", F.col("embedding").alias("_vec"), F.lit(True).alias("_has"),
        vector_problem("embedding", dim).isNotNull().alias("_bad"),
    )
    joined = requests.select("request_id", "query", "n").join(vecs, "request_id", "left")
    reason = request_problem(
        F.col("query"), F.col("n"), F.coalesce(F.col("_has"), F.lit(False)), F.col("model"),
        F.col("_bad"), encoder, max_n,
    )
    return joined.select(
        F.col("request_id").alias("query_id"),
        trim_query("query").alias("query"),
        F.coalesce(F.col("n"), F.lit(default_n)).alias("k"),
        F.col("_vec").alias("embedding"),
        reason.alias("reason"),
    )


def check_text_requests(requests: DataFrame, max_n: int = MAX_N, default_n: int = DEFAULT_N) -> DataFrame:
    """Requests embedded later from their own text: query_id, query, raw_query, k, reason."""
    trimmed = trim_query("query")
    reason = (
        F.when(F.col("query").isNull() | (trimmed == F.lit("")), F.lit(EMPTY_QUERY))
        .when(F.col("n").isNotNull() & ((F.col("n") < 1) | (F.col("n") > max_n)), F.lit(BAD_N))
    )
    return requests.select(
        F.col("request_id").alias("query_id"),
        trimmed.alias("query"),
        F.col("query").alias("raw_query"),
        F.coalesce(F.col("n"), F.lit(default_n)).alias("k"),
        reason.alias("reason"),
    )


def write_problem(id_col: Column, document: Column, bad_time: Column | None, vector: Column, dim: int) -> Column:
    """First reason a document write is refused, or NULL."""
    out = F.when(id_col.isNull(), F.lit(NULL_ID)).when(document.isNull(), F.lit(NULL_DOCUMENT))
    if bad_time is not None:
        out = out.when(bad_time, F.lit(BAD_TIME))
    problem = vector_problem(vector, dim)
    return out.when(problem.isNotNull(), problem)


def check_writes(writes: DataFrame, dim: int) -> DataFrame:
    """Logged writes with the parsed ``time`` and a ``reason`` (NULL when valid)."""
    reason = write_problem(F.col("id"), F.col("document"), time_is_invalid("time_raw"), F.col("embedding"), dim)
    return writes.withColumn("time", parse_time("time_raw")).withColumn("reason", reason)


def check_documents(rows: DataFrame, dim: int, bad_time: Column | None = None) -> DataFrame:
    """Index rows with a ``reason`` (NULL when the index accepts them)."""
    reason = write_problem(F.col("id"), F.col("document"), bad_time, F.col("embedding"), dim)
    return rows.withColumn("reason", reason)
