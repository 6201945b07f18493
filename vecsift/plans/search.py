"""Batch search: validate requests, find their nearest stories and shape hits.

A whole table of requests is answered in one job. The valid request vectors
meet every part of the index on the executors
(see :mod:`vecsift.operators.knn`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecsift.functions.times import format_time
from vecsift.functions.vectors import COSINE
from vecsift.operators.knn import DEFAULT_REQUEST_BYTES, HIT_PAYLOAD, knn_search
from vecsift.operators.validate import MAX_N, check_requests

HIT_COLUMNS = ("query_id", "rank", "id", "title", "url", "score", "author", "time", "comments", "similarity")


@dataclass
class SearchResult:
    """Ranked hits of the answered requests, and the refused requests with a reason."""

    hits: DataFrame
    rejects: DataFrame


class EmptyIndex(RuntimeError):
    """Search was asked of an index with no rows."""


def refuse_empty(index: DataFrame) -> None:
    """Raise :class:`EmptyIndex` when the index holds no rows (reads one row at most)."""
    if index.isEmpty():
        raise EmptyIndex("the index holds no documents")


def shape_hits(ranked: DataFrame, include_document: bool = False) -> DataFrame:
    """Hits with the time rendered as ISO text."""
    cols = HIT_COLUMNS + (("document",) if include_document else ())
    return ranked.withColumn("time", format_time("time")).select(*cols)


def search_requests(
    index: DataFrame,
    requests: DataFrame,
    request_vectors: DataFrame,
    *,
    encoder: str,
    dim: int,
    metric: str = COSINE,
    max_n: int = MAX_N,
    candidates=None,
    refuse_empty_index: bool = True,
    include_document: bool = False,
    request_bytes: int = DEFAULT_REQUEST_BYTES,
) -> SearchResult:
    """Answer every request with its top ``n`` stories.

    ``candidates`` is an optional predicate on index rows (date range, score,
    author); it is applied before scoring so the scan can push it down.
    With ``include_document`` each hit also carries the embedded text.
    """
    if refuse_empty_index:
        refuse_empty(index)
    checked = check_requests(requests, request_vectors, encoder=encoder, dim=dim, max_n=max_n)
    answerable = checked.where(F.col("reason").isNull())
    rejects = checked.where(F.col("reason").isNotNull()).select(
        F.col("query_id").alias("request_id"), "reason"
    )
    pool = index if candidates is None else index.where(candidates)
    payload = HIT_PAYLOAD + (("document",) if include_document else ())
    ranked = knn_search(
        pool, answerable, dim=dim, metric=metric, max_k=max_n, payload=payload,
        request_bytes=request_bytes,
    )
    return SearchResult(shape_hits(ranked, include_document), rejects)


def answered_requests(requests: DataFrame, request_vectors: DataFrame, *, encoder: str, dim: int,
                      max_n: int = MAX_N) -> DataFrame:
    """The answerable requests: query_id, query (trimmed), k, embedding."""
    checked = check_requests(requests, request_vectors, encoder=encoder, dim=dim, max_n=max_n)
    return checked.where(F.col("reason").isNull()).drop("reason")
