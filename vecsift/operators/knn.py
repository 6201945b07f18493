"""Exact (and cell-pruned) top-k similarity search of many queries over an index.

Plan
----
1. Requests with equal vectors are asked once. Their vectors are stored and stay on
   the executors. They are dealt into shares, and each share goes to every part of the index.
2. The index is dealt into parts by a hash of the id, or by cell. A task holds the rows of
   one part, bounded by ``HELD_BYTES``; then a share of the requests streams by. ``mapInArrow``
   scores each Arrow batch of requests against the rows with float32 NumPy
   matrix products, rescoring in double only the pairs that can still reach
   a request's top k, and keeps per request the ids of the best ``k`` rows seen so far. The
   last of them is the least that later rows must reach. In large parts, a product of shortened
   vectors first rules out rows that can't reach it. Rows are never paired up as Spark rows.
3. The parts' candidates (at most parts x requests x k rows) are
   shuffled by request, and ``row_number`` with a literal bound (planned as
   ``WindowGroupLimit``) keeps the final top k. Only these are joined to the fields of their rows.

Ranking is by similarity, descending, then id ascending as text. The ranking
key is the similarity rounded to ``key_decimals`` places, so that identical
vectors always tie exactly, whatever the summation order of the matrix
product.

Index rows whose vector has the wrong length, a non-finite value or only
zeros never match; neither do such queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecsift.functions.vectors import COSINE, L2, METRICS, similarity_from_raw, usable_rows
from vecsift.operators.blocks import meet
from vecsift.session import fresh_work_dir, write_once

# Upper bound on the bytes of request vectors that one task scores at once.
DEFAULT_REQUEST_BYTES = 128 * 1024 * 1024
# Index rows that one task holds, and the bytes of their vectors, about. Many rows together rule out more of each other.
PART_ROWS, HELD_BYTES = 131_072, 192 * 1024 * 1024
# Parts of the index times shares of the requests, at least, unless each pair of them would have fewer comparisons.
TASKS, TASK_PAIRS = 24, 8_000_000
# Parts with fewer rows are scored without shortened vectors.
SHORTEN_FROM = 16_384
# Index rows scored first, to learn what later ones must reach.
_FIRST_ROWS = 1024
# Index rows converted and scored at once, at most.
_STEP_ROWS = 4096
# Upper bound on score-matrix cells computed at once inside a task.
_SCORE_CELLS = 2_000_000
# Shortened vectors have this share of the dimensions, and one for the length of the rest.
_SHORT = 4
# A request that they leave with more than this share of the rows is scored in full.
_OFTEN = 0.01
# Slack on the squared length of the rest, above the rounding error of single precision.
_REST_SLACK = 1e-5
# Decimal places of what words count for a row.
SHARE_DECIMALS = 12
HIT_PAYLOAD = ("title", "url", "score", "author", "time", "comments")


def _unit_rows(column: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of an Arrow column as a matrix, their squared lengths, and which of them can be compared."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    matrix = np.asarray(flat, dtype=np.float64).reshape(len(column), dim)
    return matrix, *usable_rows(matrix)


class _Requests:
    """Requests that are scored together: keys, wanted hits, vectors, and the words they weigh, if any."""

    def __init__(self, table: pa.Table, dim: int, metric: str, named: bool):
        column = table.column("_vector").combine_chunks()
        raw = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dim)
        steps = [usable_rows(raw[a : a + 4096].astype(np.float64)) for a in range(0, len(raw), 4096)]
        sq, ok = (np.concatenate(p) for p in zip(*steps))
        if not ok.all():
            table, raw, sq = table.filter(pa.array(ok)), raw[ok], sq[ok]
        self.raw, self.sq, self.metric = raw, sq, metric
        self.keys = [table.column(c).combine_chunks() for c in REQUEST_KEY]
        self.ks = table.column("_k").to_numpy().astype(np.int64)
        self.names = np.asarray(table.column("_name").to_pylist(), dtype=str) if named else None
        self.floor = np.full(len(self.ks), -np.inf)
        # Requests that shortened vectors have left with too many rows.
        self.whole = np.zeros(len(self.ks), dtype=bool)
        self.shares = _Shares(table.column("_shares").combine_chunks()) if "_shares" in table.column_names else None

    def vectors(self, at: slice) -> np.ndarray:
        """Some of the vectors in double, of length 1 for cosine."""
        x = self.raw[at].astype(np.float64)
        return x / np.sqrt(self.sq[at])[:, None] if self.metric == COSINE else x


class _Shares:
    """How much each word counts for each request."""

    def __init__(self, column: pa.ListArray):
        flat = column.flatten()
        words = flat.field("word").dictionary_encode()
        self.words, self.word = words.dictionary, words.indices.to_numpy()
        self.share = flat.field("share").to_numpy()
        self.ends = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy())]

    def rows_with(self, words: pa.ListArray) -> list[np.ndarray]:
        """For each known word, the rows that hold it."""
        row = np.repeat(np.arange(len(words)), pc.fill_null(pc.list_value_length(words), 0).to_numpy())
        word = pc.fill_null(pc.index_in(words.flatten(), value_set=self.words), -1).to_numpy()
        order = np.argsort(word, kind="stable")
        bounds = np.searchsorted(word[order], np.arange(len(self.words) + 1))
        return [row[order[a:b]] for a, b in zip(bounds, bounds[1:])]

    def score(self, start: int, end: int, held: list[np.ndarray], n: int) -> np.ndarray:
        """Sum of the shares of the words that each request and row have in common."""
        out = np.zeros((end - start, n))
        for i in range(start, end):
            for at in range(self.ends[i], self.ends[i + 1]):
                out[i - start, held[self.word[at]]] += self.share[at]
        return np.round(out, SHARE_DECIMALS)


class _Rows:
    """Index rows of one batch being scored: float64 and float32 vectors, ids."""

    def __init__(self, x: np.ndarray, sq: np.ndarray, id_rank, id_text, grouped: bool = False):
        self.x64 = x
        self.x32 = _low_precision(x)
        self.sq = sq
        self.sq32 = _low_precision(sq)
        self.id_rank = id_rank
        self.id_text = id_text
        self.norm_max = float(np.sqrt(sq.max())) if len(sq) else 0.0
        # Rows with one id stand together when they are passages of one document.
        self.starts = np.flatnonzero(np.r_[True, id_text[1:] != id_text[:-1]]) if grouped else None
        self.group = np.repeat(np.arange(len(self.starts)), np.diff(np.r_[self.starts, len(sq)])) if grouped else None
        self.axes = self.short = None

    def shorten(self, axes: np.ndarray) -> None:
        """Prepare upper bounds of products by the vectors' parts along ``axes``, which are orthonormal."""
        self.axes, self.short = axes, _shortened(self.x32, axes)

    @cached_property
    def with_squares(self) -> np.ndarray:
        """Vectors followed by their squared length."""
        return np.c_[self.x32, self.sq32]

    def near(self, metric: str, q32: np.ndarray, short: bool = False) -> np.ndarray:
        """Scores of all pairs from one matrix product, larger is better; with ``short``, upper bounds of them."""
        if short:
            q32 = _shortened(q32, self.axes)
        if metric != L2:
            return q32 @ (self.short if short else self.x32).T
        x = np.c_[self.short, self.sq32] if short else self.with_squares
        return np.c_[2 * q32, np.full(len(q32), -1, dtype=q32.dtype)] @ x.T

    @cached_property
    def by_name(self) -> tuple[np.ndarray, np.ndarray]:
        """Row positions in order of their ids, and these ids."""
        text = self.id_text.astype(str)
        order = np.argsort(text, kind="stable")
        return order, text[order]

    def named(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (position in ``names``, row) with equal ids, by one lookup for each name."""
        order, text = self.by_name
        first, last = (np.searchsorted(text, names.astype(str), side=side) for side in ("left", "right"))
        n = last - first
        at = np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)
        return np.repeat(np.arange(len(names)), n), order[at]


def _main_axes(vectors: np.ndarray) -> np.ndarray:
    """The orthonormal directions along which ``vectors`` are longest together."""
    _, axes = np.linalg.eigh(vectors.T @ vectors)
    return axes[:, -max(1, vectors.shape[1] // _SHORT) :].astype(np.float32)


def _shortened(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Coordinates along ``axes`` and the length of the rest: products of two such vectors are never below those of the whole ones."""
    head = vectors @ axes
    whole, along = (np.einsum("ij,ij->i", v, v) for v in (vectors, head))
    return np.c_[head, np.sqrt(np.maximum(whole - along, 0) + _REST_SLACK * whole)]


def _low_precision(a: np.ndarray) -> np.ndarray:
    """float32 copy for pre-selection, or the array itself where float32 products could overflow."""
    if a.size and float(np.abs(a).max()) > _FLOAT32_SAFE:
        return a
    return a.astype(np.float32)


# Largest magnitude pre-selected in float32: products of two such values over
# a few thousand dimensions stay far below the float32 range.
_FLOAT32_SAFE = 1e15
# Relative slack of the float32 pre-selection; float32 dot products of 384
# values err by far less than this share of |q| |x|.
_PRESELECT_SLACK = 1e-4
# Hits returned at once.
_OUT_ROWS = 65_536
# Candidate pairs rescored in double at once.
_RESCORE_PAIRS = 512


def _approximate(
    metric: str, q32: np.ndarray, rows: _Rows, qid_text: np.ndarray | None, shared: np.ndarray | None, short: bool = False
) -> np.ndarray:
    """Scores of requests and rows: larger is better, and pairs with equal ids have none."""
    scores = rows.near(metric, q32, short)
    if qid_text is not None:
        scores[rows.named(qid_text)] = -np.inf
    if shared is not None:
        scores += (2 * shared).astype(scores.dtype)
    return scores


def _reaching(metric: str, q32: np.ndarray, rows: _Rows, cut: np.ndarray, qid_text: np.ndarray | None, shared: np.ndarray | None,
              whole: np.ndarray):
    """All pairs (query, row) that may score ``cut``, by shortened vectors where these rule out most rows.

    Requests for which they don't are marked in ``whole``, and further batches compare them by whole vectors at once.
    """
    cut = cut[:, None].astype(q32.dtype)
    near = np.empty((len(q32), len(rows.sq)), dtype=bool)

    def compare(at: np.ndarray, short: bool) -> None:
        names, words = (None if v is None else v[at] for v in (qid_text, shared))
        near[at] = _approximate(metric, q32[at], rows, names, words, short) >= cut[at]

    tried = np.flatnonzero(~whole)
    if tried.size:
        compare(tried, True)
        whole[tried] = np.count_nonzero(near[tried], axis=1) > near.shape[1] * _OFTEN
    if whole.any():
        compare(np.flatnonzero(whole), False)
    return np.divmod(np.flatnonzero(near), near.shape[1])


def _chunk_candidates(metric: str, q64: np.ndarray, q32: np.ndarray, qsq: np.ndarray, rows: _Rows, kk: int,
                      key_decimals: int, floor: np.ndarray | None, qid_text: np.ndarray | None,
                      shared: np.ndarray | None = None, whole: np.ndarray | None = None):
    """Each query's best ``kk`` rows of ``rows``, as (query, row, key, similarity) arrays.

    A float32 matrix product picks, per query, every row whose approximate
    score is within a safe slack of the k-th best; only those pairs are
    scored again in double, ranked by rounded similarity and then id, and
    cut to ``kk``. Of grouped rows, only the best one of each id counts. Where ``floor``
    holds the key that rows must reach, no k-th best is looked for. With
    ``shared``, what common words count, the key is the mean of it and the cosine similarity.
    """
    # Both sides are unit vectors for cosine; otherwise bound |q| |x| by the batch's largest |x|.
    qnorm = np.sqrt(qsq) if metric != COSINE else np.ones(len(qsq))
    xnorm = rows.norm_max if metric != COSINE else 1.0
    scale = 2.0 * qnorm * xnorm + (xnorm ** 2 if metric == L2 else 0.0)
    slack = _PRESELECT_SLACK * scale + 1e-30
    kk = min(kk, len(rows.sq) if rows.starts is None else len(rows.starts))
    kth = None
    if floor is not None and np.isfinite(floor).all():
        least = floor - 10.0 ** -key_decimals
        kth = 4 * least - 1 if shared is not None else {COSINE: 2 * least - 1, L2: least + qsq}.get(metric, least)
    if kth is not None and rows.short is not None:
        ri, ci = _reaching(metric, q32, rows, kth - slack, qid_text, shared, whole)
    else:
        approx = _approximate(metric, q32, rows, qid_text, shared)
        if kth is None:
            by_id = approx if rows.starts is None else np.maximum.reduceat(approx, rows.starts, axis=1)
            if by_id.shape[1] > kk:
                part = np.argpartition(-by_id, kk - 1, axis=1)[:, :kk]
                kth = np.take_along_axis(by_id, part, axis=1).min(axis=1)
            else:
                kth = by_id.min(axis=1)
        # A query with fewer than kk scorable rows here keeps all of them.
        cut = np.where(np.isfinite(kth), kth - slack, -np.inf)
        ri, ci = np.nonzero((approx >= cut[:, None].astype(approx.dtype)) & np.isfinite(approx))
    if ri.size == 0:
        return None
    raw = np.empty(ri.size)
    for s in range(0, ri.size, _RESCORE_PAIRS):
        e = s + _RESCORE_PAIRS
        q, x = q64[ri[s:e]], rows.x64[ci[s:e]]
        raw[s:e] = np.square(q - x).sum(axis=1) if metric == L2 else np.einsum("ij,ij->i", q, x)
    sims = similarity_from_raw(metric, raw)
    # Similarities of long vectors crowd near 0, so distances and products rank by themselves.
    keys = np.round({COSINE: sims, L2: -raw}.get(metric, raw), key_decimals)
    if shared is not None:
        keys = (keys + shared[ri, ci]) / 2
    if floor is not None:
        keep = keys >= floor[ri]
        ri, ci, keys, sims = ri[keep], ci[keep], keys[keep], sims[keep]
        if ri.size == 0:
            return None
    order = np.lexsort((rows.id_rank()[ci], -keys, ri))
    ri, ci, keys, sims = ri[order], ci[order], keys[order], sims[order]
    if rows.group is not None:
        best = _first_of_each(ri, rows.group[ci])
        ri, ci, keys, sims = ri[best], ci[best], keys[best], sims[best]
    starts = np.r_[0, np.nonzero(np.diff(ri))[0] + 1]
    pos = np.arange(ri.size) - np.repeat(starts, np.diff(np.r_[starts, ri.size]))
    keep = pos < kk
    return ri[keep], ci[keep], keys[keep], sims[keep]


def _first_of_each(q: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Positions, in order, where a pair (q, group) occurs for the first time."""
    return np.sort(np.unique(q.astype(np.int64) * (int(group.max(initial=0)) + 1) + group, return_index=True)[1])


def _first_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, the first few of them in a batch of their own."""
    for first in batches:
        yield first.slice(0, _FIRST_ROWS)
        if first.num_rows > _FIRST_ROWS:
            yield first.slice(_FIRST_ROWS)
        break
    yield from batches


def _score(asked: _Requests, batches: Iterator[pa.RecordBatch], *, metric: str, dim: int, id_col: str,
           kept: Sequence[str], key_decimals: int, out_decimals: int | None, part_col: str | None,
           axes: np.ndarray | None = None) -> pa.Table | None:
    """Each request's best rows among ``batches``, with ``_q``, the request's position."""
    best, waiting = None, []
    for rb in _first_apart(batches):
        xmat, xsq, ok = _unit_rows(rb.column("_vector"), dim)
        sel = np.flatnonzero(ok)
        if not sel.size or not len(asked.ks):
            continue
        ids = np.asarray(rb.column(id_col).cast(pa.string()).to_pylist(), dtype=str)[sel]
        if part_col:
            order = np.lexsort((rb.column(part_col).to_numpy()[sel], ids))
            sel, ids = sel[order], ids[order]

        def id_rank(ids=ids):
            ranks = np.empty(len(ids), dtype=np.int64)
            ranks[np.argsort(ids, kind="stable")] = np.arange(len(ids))
            return ranks

        x = xmat[sel] / np.sqrt(xsq[sel])[:, None] if metric == COSINE else xmat[sel]
        rows = _Rows(x, xsq[sel], id_rank, ids, part_col is not None)
        if axes is not None and np.isfinite(asked.floor).any():
            rows.shorten(axes)
        held = None if asked.shares is None else asked.shares.rows_with(rb.column("_words").take(pa.array(sel)))
        parts = []
        step = max(1, _SCORE_CELLS // sel.size)
        for start in range(0, len(asked.ks), step):
            end = min(start + step, len(asked.ks))
            qs = slice(start, end)
            vectors = asked.vectors(qs)
            found = _chunk_candidates(
                metric, vectors, _low_precision(vectors), asked.sq[qs], rows, int(asked.ks[qs].max()), key_decimals,
                asked.floor[qs], None if asked.names is None else asked.names[qs],
                None if held is None else asked.shares.score(start, end, held, sel.size), asked.whole[qs],
            )
            if found is not None:
                q = found[0] + start
                wanted = np.arange(len(q)) - np.searchsorted(q, q) < asked.ks[q]
                parts.append((q[wanted], *(f[wanted] for f in found[1:])))
        if not parts:
            continue
        qidx, ridx, keys, sims = (np.concatenate(p) for p in zip(*parts))
        taken = rb.select([id_col, *kept]).take(pa.array(sel[ridx]))
        waiting.append(pa.table({
            "_q": pa.array(qidx, type=pa.int64()), "_key": pa.array(keys),
            "similarity": pa.array(sims if out_decimals is None else np.round(sims, out_decimals)),
            **{c: taken.column(c) for c in taken.column_names},
        }))
        if best is not None and sum(map(len, waiting)) < len(best) // 4:
            continue
        best, waiting = _keep_best(pa.concat_tables(waiting if best is None else [best, *waiting]), asked.ks, id_col, part_col), []
        # A request with all its hits takes only rows that reach the last of them.
        q = best.column("_q").to_numpy()
        last = np.flatnonzero(np.r_[q[1:] != q[:-1], True])
        full = np.bincount(q, minlength=len(asked.ks))[q[last]] == asked.ks[q[last]]
        asked.floor[q[last[full]]] = best.column("_key").to_numpy()[last[full]]
    return _keep_best(pa.concat_tables([best, *waiting]), asked.ks, id_col, part_col) if waiting else best


def _keep_best(cand: pa.Table, ks: np.ndarray, id_col: str, part_col: str | None) -> pa.Table:
    parts = [(part_col, "ascending")] if part_col else []
    order = cand.sort_by([("_q", "ascending"), ("_key", "descending"), (id_col, "ascending"), *parts])
    if part_col and order.num_rows:
        ids = order.column(id_col).combine_chunks().dictionary_encode().indices.to_numpy()
        order = order.take(pa.array(_first_of_each(order.column("_q").to_numpy(), ids)))
    q = order.column("_q").to_numpy()
    if q.size == 0:
        return order
    starts = np.r_[0, np.nonzero(np.diff(q))[0] + 1]
    lengths = np.diff(np.r_[starts, q.size])
    pos = np.arange(q.size) - np.repeat(starts, lengths)
    keep = pos < ks[q]
    return order.filter(pa.array(keep))


REQUEST_KEY = ("_a", "_b")


def _parts_and_shares(rows: int, requests: int, held_rows: int) -> tuple[int, int]:
    """Into how many parts the index and into how many shares the requests are dealt.

    Every part meets every share. Of the choices that give enough tasks, this one copies the fewest rows.
    """
    tasks = min(TASKS, math.ceil(rows * requests / TASK_PAIRS))
    least = max(1, math.ceil(rows / held_rows))
    choices = [(parts, max(1, math.ceil(tasks / parts))) for parts in range(least, max(least, tasks) + 1)]
    return min(choices, key=lambda choice: rows * choice[1] + requests * choice[0])


def _nearest_cells(requests: DataFrame, centroids: np.ndarray, sizes: np.ndarray, n_probe: int, dim: int) -> DataFrame:
    """Add ``_cell``: one row for each of the ``n_probe`` cells nearest to a request, and for further ones until they hold k rows."""
    shared = requests.sparkSession.sparkContext.broadcast((centroids, sizes))

    @F.pandas_udf("array<int>")
    def nearest(vectors: pd.Series, k: pd.Series) -> pd.Series:
        centroids, sizes = shared.value
        x = np.stack(vectors.to_numpy()).astype(np.float64) if len(vectors) else np.zeros((0, dim))
        length = np.sqrt(np.square(x).sum(axis=1, keepdims=True))
        order = np.argsort(-((x / np.where(length > 0, length, 1)) @ centroids.T), axis=1, kind="stable").astype(np.int32)
        enough = 1 + (np.cumsum(sizes[order], axis=1) < k.to_numpy()[:, None]).sum(axis=1)
        return pd.Series([cells[: max(n_probe, n)] for cells, n in zip(order, enough)], dtype=object)

    return requests.withColumn("_cell", F.explode(nearest("_vector", "_k")))


def knn_search(
    index: DataFrame,
    queries: DataFrame,
    *,
    dim: int,
    metric: str = COSINE,
    max_k: int | None = None,
    id_col: str = "id",
    vector_col: str = "embedding",
    payload: Sequence[str] = HIT_PAYLOAD,
    query_id: str = "query_id",
    query_vector: str = "embedding",
    k_col: str = "k",
    key_decimals: int = 12,
    out_decimals: int | None = None,
    exclude_same_id: bool = False,
    part_col: str | None = None,
    cell_col: str | None = None,
    centroids: np.ndarray | None = None,
    n_probe: int = 0,
    cell_sizes: np.ndarray | None = None,
    request_bytes: int = DEFAULT_REQUEST_BYTES,
    words_col: str | None = None,
    shares_col: str | None = None,
    held_rows: int | None = None,
) -> DataFrame:
    """Top ``k`` index rows per query, as ``query_id, rank, id, *payload, similarity``.

    ``queries`` holds ``query_id``, ``query_vector`` and ``k_col`` (the number
    of hits wanted, capped at ``max_k`` if given). With ``cell_col`` and ``centroids``
    a query is only scored against index rows in the ``n_probe`` cells whose
    centroids are nearest to it. With ``cell_sizes``, it goes on to further cells
    until they hold the rows it asks for.
    ``exclude_same_id`` drops pairs whose ids are equal (self matches).
    With ``part_col``, rows that share an id are numbered parts of one document: it
    ranks by its best part, the first on ties, which is the row returned. Parts can't be searched by cells.
    With ``words_col`` and ``shares_col``, rows rank by the mean of cosine similarity and ``keyword_score``, a
    further column: the sum of the shares, an array of (word, share), of the query's words that the row holds.
    A task holds about ``held_rows`` index rows, by default ``PART_ROWS`` or as many as fill ``HELD_BYTES``.
    """
    if part_col and cell_col:
        raise ValueError("parts of documents lie in different cells and can't be searched by them")
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    spark = index.sparkSession
    payload = [c for c in payload if c != id_col] + ([part_col] if part_col else [])
    # Equal vectors have equal rankings, unless each request leaves out a row of its own.
    name = F.col(query_id).cast("string") if exclude_same_id else F.lit(None).cast("string")
    kinds = {df.schema[c].dataType.elementType.simpleString() for df, c in ((index, vector_col), (queries, query_vector))}
    kind = "array<float>" if kinds == {"float"} else "array<double>"
    vector = F.col(query_vector).cast(kind)
    shares = [F.col(shares_col)] if shares_col else []
    path = fresh_work_dir(spark, "requests")
    usable = queries.where((F.size(query_vector) == dim) & (F.col(k_col) >= 1))
    usable.select(
        F.monotonically_increasing_id().alias("_row"),
        F.col(query_id), F.col(k_col).cast("int").alias("_k"), vector.alias("_vector"), name.alias("_name"),
        F.xxhash64(vector, name, *shares).alias("_a"), F.xxhash64(F.lit(1), vector, name, *shares).alias("_b"), *[c.alias("_shares") for c in shares],
    ).write.parquet(path)
    requests = spark.read.parquet(path)
    wanted = F.col("_k") if max_k is None else F.least(F.col("_k"), F.lit(max_k))
    # One request stands for all with its vector. It is chosen by its number, so that no vector moves for that.
    chosen = write_once(requests.groupBy(*REQUEST_KEY).agg(F.min("_row").alias("_row"), F.max(wanted).alias("_k")).drop(*REQUEST_KEY), "chosen-requests")
    size = chosen.agg(F.count("*").alias("n"), F.max("_k").alias("k")).first()
    distinct = requests.drop("_k").join(chosen, "_row")
    scan = index.where(F.size(vector_col) == dim)
    # Words take about as much room as vectors.
    held_rows = held_rows or max(1, min(PART_ROWS, HELD_BYTES // (dim * (4 if kind == "array<float>" else 8) * (2 if words_col else 1))))
    parts, groups = _parts_and_shares(index.count(), size["n"], held_rows)
    if cell_col:
        sizes = np.full(len(centroids), np.inf) if cell_sizes is None else np.asarray(cell_sizes)
        distinct = _nearest_cells(distinct, centroids, sizes, n_probe, dim)
        # Cells are folders of the index; those that no request probes aren't read.
        probed = [r["_cell"] for r in distinct.select("_cell").distinct().collect()]
        scan = scan.where(F.col(cell_col).isin(probed))
        largest = index.groupBy(cell_col).count().agg(F.max("count")).first()[0] or 1
        parts = max(math.ceil(parts / len(centroids)), math.ceil(largest / held_rows))
        row_cell, request_cell = F.col(cell_col).cast("long"), F.col("_cell").cast("long")
    else:
        row_cell = request_cell = F.lit(0).cast("long")

    def place(cell: Column, part: Column, group: Column) -> Column:
        return ((cell * parts + part) * groups + group).cast("long").alias("_part")

    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    asked = distinct.withColumn("_share", every).select(
        place(request_cell, F.col("_share"), F.pmod("_a", F.lit(groups))), *REQUEST_KEY, "_k", "_name", "_vector", *(["_shares"] if shares else [])
    )
    # Hits carry a hash of their fields, which finds these again, also where rows share an id.
    kept = ([part_col] if part_col else []) + (["_fields"] if payload else [])
    fields = F.xxhash64(id_col, *payload).alias("_fields")
    rows = scan.withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).select(
        place(row_cell, F.pmod(F.xxhash64(id_col), F.lit(parts)), F.col("_group")),
        F.col(vector_col).cast(kind).alias("_vector"), id_col, *([part_col] if part_col else []), *([fields] if payload else []),
        *([F.col(words_col).alias("_words")] if words_col else []),
    )
    row_columns = set(rows.columns)
    out_type = T.StructType(
        [T.StructField(c, T.LongType()) for c in REQUEST_KEY]
        + [T.StructField("_k", T.IntegerType()), T.StructField("_key", T.DoubleType()), T.StructField("similarity", T.DoubleType())]
        + [T.StructField(c, rows.schema[c].dataType) for c in [id_col, *kept]]
    )
    settings = dict(metric=metric, dim=dim, id_col=id_col, kept=kept, key_decimals=key_decimals, out_decimals=out_decimals, part_col=part_col)

    at_once, shorten_from = max(1, request_bytes // (dim * 8)), SHORTEN_FROM

    def search(held: pa.Table, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        rows = held.select([c for c in held.column_names if c in row_columns]).to_batches(max_chunksize=_STEP_ROWS)
        axes = None
        if held.num_rows >= shorten_from:
            some, _, ok = _unit_rows(max(rows, key=len).column("_vector"), dim)
            axes = _main_axes(some[ok] / np.abs(some[ok]).max(axis=1, keepdims=True)) if ok.any() else None
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                block = _Requests(pa.Table.from_batches([batch.slice(start, at_once)]), dim, metric, exclude_same_id)
                best = _score(block, iter(rows), **settings, axes=axes)
                for at in range(0, 0 if best is None else len(best), _OUT_ROWS):
                    some_hits = best.slice(at, _OUT_ROWS)
                    q = some_hits.column("_q").combine_chunks()
                    columns = {c: keys.take(q) for c, keys in zip(REQUEST_KEY, block.keys)}
                    found = {c: some_hits.column(c) for c in ["_key", "similarity", id_col, *kept]}
                    yield pa.table(columns | {"_k": pa.array(block.ks[q.to_numpy()])} | found)

    best_first = Window.partitionBy(*REQUEST_KEY).orderBy(F.desc("_key"), F.asc(id_col))
    ranked = (
        meet(rows, asked, search, out_type, parts * groups * (len(centroids) if cell_col else 1))
        .withColumn("rank", F.row_number().over(best_first).cast("bigint"))
        .where((F.col("rank") <= F.lit(size["k"] or 1)) & (F.col("rank") <= F.col("_k")))
        .drop("_k")
    )
    # Requests take their hits while these are still short and lie by request; fields would have to move with them.
    hits = ranked.join(requests.select(F.col(query_id).alias("_query"), F.col("_k"), *REQUEST_KEY), list(REQUEST_KEY)).where(F.col("rank") <= F.col("_k"))
    if payload:
        described = index.select(F.col(id_col).alias("_id"), fields.alias("_of"), *payload).dropDuplicates(["_id", "_of"])
        same_row = F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_fields") == F.col("_of"))
        hits = hits.drop(*payload).join(described, same_row)
    keyword = [F.round(2 * F.col("_key") - F.col("similarity"), SHARE_DECIMALS).alias("keyword_score")] if words_col else []
    return hits.select(F.col("_query").alias(query_id), "rank", id_col, *payload, "similarity", *keyword)
