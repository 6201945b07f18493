"""Comparing all rows of two tables by their vectors, block against block.

One table is dealt into blocks that a task holds, and the other streams past each of them. Both are
copied only as often as there are blocks or shares of the other, and memory depends on the size of a block.
Vectors are compared in single precision first; pairs that this can't decide are compared again in double.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import chain, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from vecsift.functions.vectors import COSINE, similarity_from_raw, usable_rows

# Rows of the held table that one task keeps.
BLOCK_ROWS = 131_072
# Tables are dealt into up to SPREAD smaller blocks of SPREAD_ROWS rows, so that tasks share the work.
SPREAD, SPREAD_ROWS = 6, 16_384
# Pairs compared at once, and pairs returned or compared again at once.
SCORE_CELLS, PAIRS = 1_000_000, 65_536


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Slices of one part that hold only held rows or only passing ones."""
    for rb in batches:
        if rb.num_rows:
            part, passing = rb.column("_part").to_numpy(), rb.column("_passing").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((part[1:] != part[:-1]) | (passing[1:] != passing[:-1])) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), rb.num_rows]):
                yield int(part[a]), bool(passing[a]), rb.slice(a, b - a)


def meet(held: DataFrame, passing: DataFrame, visit: Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.Table]], schema: T.StructType,
         parts: int | None = None) -> DataFrame:
    """Rows that ``visit`` returns for each ``_part``, a column of both tables.

    It gets all held rows of the part and an iterator over batches of the passing ones. Parts
    without held or without passing rows are left out. With ``parts``, they are numbered from 0 to one less, and each is a task of its own.
    """
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(_runs(batches), key=lambda run: run[0]):
            kept = []
            for _, is_passing, batch in runs:
                if not is_passing:
                    kept.append(batch)
                    continue
                if kept:
                    table = pa.Table.from_batches(kept)
                    kept.clear()
                    for found in visit(table, chain([batch], (b for _, _, b in runs))):
                        yield from found.cast(arrow_schema).to_batches()
                    # Else it would stay while the next part is gathered.
                    del table
                break

    together = held.withColumn("_passing", F.lit(False)).unionByName(passing.withColumn("_passing", F.lit(True)), allowMissingColumns=True)
    dealt = together.repartitionById(parts, F.col("_part").cast("int")) if parts else together.repartition("_part")
    return dealt.sortWithinPartitions("_part", "_passing").mapInArrow(run, schema)


def _every_pair(held: DataFrame, passing: DataFrame, held_key: str, passing_key: str, block_rows: int) -> tuple[DataFrame, DataFrame]:
    """Both tables with a ``_part`` for every pair of a block and a share."""
    n_held, n_passing, few = held.count(), passing.count(), min(SPREAD_ROWS, block_rows)
    blocks = max(1, math.ceil(n_held / block_rows), min(SPREAD, math.ceil(n_held / few)))
    shares = max(1, min(SPREAD, math.ceil(n_passing / few)))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    held = held.select("*", every(shares).alias("_other")).withColumn("_part", F.pmod(F.xxhash64(held_key), F.lit(blocks)) * shares + F.col("_other"))
    passing = passing.select("*", every(blocks).alias("_other")).withColumn("_part", F.col("_other") * shares + F.pmod(F.xxhash64(passing_key), F.lit(shares)))
    return held.drop("_other"), passing.drop("_other")


def _units(vectors: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length 1, and which of them can be compared."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    squares, usable = usable_rows(matrix)
    return matrix / np.sqrt(np.where(usable, squares, 1))[:, None], usable


def _slack(dim: int) -> float:
    """Bound on the error of a single-precision cosine, with the rounding of similarities."""
    return 1.2e-7 * dim + 4e-6


def _scores(x: np.ndarray, y: np.ndarray, i: np.ndarray, j: np.ndarray, decimals: int) -> np.ndarray:
    """Rounded similarities of the pairs (i, j)."""
    parts = [np.einsum("ij,ij->i", x[i[a : a + PAIRS]], y[j[a : a + PAIRS]]) for a in range(0, len(i), PAIRS)]
    return np.round(similarity_from_raw(COSINE, np.concatenate(parts or [np.zeros(0)])), decimals)


def similar_pairs(left: DataFrame, right: DataFrame, least: float, decimals: int = 6, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pairs (left_key, right_key) whose rounded cosine similarity score is at least ``least``.

    Both tables hold ``key`` and ``embedding``. NULL and all-zero vectors match nothing. Every key is
    copied for each block of the other table, so short ones are better.
    """
    left, right = (
        df.where("embedding IS NOT NULL").select(F.col("key").alias(name), "embedding") for df, name in ((left, "left_key"), (right, "right_key"))
    )
    schema = T.StructType([T.StructField(name, df.schema[name].dataType) for df, name in ((left, "left_key"), (right, "right_key"))])

    def visit(held: pa.Table, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        x, usable = _units(held["embedding"])
        x, keys = x[usable], held["left_key"].filter(pa.array(usable))
        low, limit = x.astype(np.float32), np.float32(2 * least - 1 - _slack(x.shape[1]))
        for batch in batches:
            y, usable = _units(batch.column("embedding"))
            y, others = y[usable], batch.column("right_key").filter(pa.array(usable))
            low_y = y.astype(np.float32).T
            step = max(1, SCORE_CELLS // max(1, len(y)))
            found, n = [], 0
            for at in range(0, len(x) if len(y) else 0, step):
                i, j = np.divmod(np.flatnonzero(low[at : at + step] @ low_y >= limit), len(y))
                near = _scores(x, y, i + at, j, decimals) >= least
                found.append((i[near] + at, j[near]))
                n += near.sum()
                if n >= PAIRS or at + step >= len(x):
                    i, j = (np.concatenate(p) for p in zip(*found))
                    yield pa.table({"left_key": keys.take(pa.array(i)), "right_key": others.take(pa.array(j))})
                    found, n = [], 0

    return meet(*_every_pair(left, right, "left_key", "right_key", block_rows), visit, schema)


@F.pandas_udf(T.DoubleType())
def _own_similarity(titles: pd.Series, documents: pd.Series) -> pd.Series:
    x, y = (_units(pa.array(list(v), pa.list_(pa.float64())))[0] if len(v) else np.zeros((0, 1)) for v in (titles, documents))
    return pd.Series(similarity_from_raw(COSINE, np.einsum("ij,ij->i", x, y)))


def rank_of_own(titles: DataFrame, documents: DataFrame, decimals: int = 6, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rank of each title's own document among all of them: key, rank and similarity.

    ``titles`` holds key, ``embedding`` and ``own``, the vector of its document; ``documents`` holds ``embedding``.
    The rank is 1 plus the number of other documents whose rounded similarity to the title is higher.
    Documents with equal vectors are compared once and counted as often as they occur.
    """
    titles = titles.select("key", "embedding", F.xxhash64("own").alias("own"), _own_similarity("embedding", "own").alias("similarity"))
    documents = documents.groupBy("embedding").agg(F.count("*").alias("times")).select("embedding", "times", F.xxhash64("embedding").alias("document"))
    schema = T.StructType([titles.schema["key"], T.StructField("closer", T.LongType()), T.StructField("similarity", T.DoubleType())])

    def visit(held: pa.Table, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        x, own = _units(held["embedding"])[0], held["own"].to_numpy()
        similarity = np.round(held["similarity"].to_numpy(), decimals)
        low, limit, slack = x.astype(np.float32), 2 * similarity - 1, _slack(x.shape[1])
        sure, unsure = ((limit + s).astype(np.float32)[:, None] for s in (slack, -slack))
        closer = np.zeros(len(x), dtype=np.int64)
        for batch in batches:
            y, times, document = _units(batch.column("embedding"))[0], batch.column("times").to_numpy(), batch.column("document").to_numpy()
            low_y, repeated = y.astype(np.float32).T, np.flatnonzero(times > 1)
            step = max(1, SCORE_CELLS // len(y))
            for at in range(0, len(x), step):
                part = slice(at, at + step)
                cosine = low[part] @ low_y
                above = cosine > sure[part]
                closer[part] += np.count_nonzero(above, axis=1)
                if len(repeated):
                    closer[part] += (above[:, repeated].astype(np.float64) @ (times[repeated] - 1)).astype(np.int64)
                i, j = np.divmod(np.flatnonzero((cosine >= unsure[part]) ^ above), len(y))
                i += at
                nearer = (_scores(x, y, i, j, decimals) > similarity[i]) & (own[i] != document[j])
                np.add.at(closer, i[nearer], times[j[nearer]])
        yield pa.table({"key": held["key"], "closer": closer, "similarity": similarity})

    counts = meet(*_every_pair(titles, documents, "key", "document", block_rows), visit, schema)
    return counts.groupBy("key").agg((F.sum("closer") + 1).alias("rank"), F.first("similarity").alias("similarity"))
