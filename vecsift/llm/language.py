"""Language identification: multinomial naive Bayes over hashed character n-grams.

Spark adds up the n-gram counts of every labelled text, so a language that
holds most rows costs no more than ``BUCKETS`` sums per task. The matrix of log
probabilities, languages x buckets, is broadcast for scoring.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecsift.llm.words import column_slices, mix

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
ORDERS = (1, 2, 3)
SMOOTHING = 0.5
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), dtype=bool, count=sys.maxunicode + 1)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and row of each n-gram in ``texts``, and each row's number of letters.

    Letters are lower-cased; anything else between letters counts as one gap.
    """
    texts = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    lengths = np.asarray(pc.utf8_length(texts), dtype=np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]]
    codes = np.frombuffer(bytes(data).decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    row = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    letter = _letters()[codes]
    n_letters = np.bincount(row[letter], minlength=len(texts))
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    codes, row = np.where(letter, codes, 32)[keep].astype(np.uint64), row[keep]
    buckets, rows = [], []
    for order in ORDERS:
        n = len(codes) - order + 1
        if n <= 0:
            break
        key = codes[:n].copy()
        for k in range(1, order):
            key = (key << np.uint64(21)) | codes[k : k + n]
        inside = row[:n] == row[order - 1 :]
        buckets.append((mix(key + np.uint64(order)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)[inside])
        rows.append(row[:n][inside])
    none = np.zeros(0, dtype=np.int32)
    return np.concatenate(buckets or [none]), np.concatenate(rows or [none]), n_letters


@dataclass
class LanguageModel:
    """Languages in code-point order, their log priors and the log probabilities of the n-gram buckets."""

    languages: list[str]
    priors: np.ndarray
    log_probs: np.ndarray

    def score(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Most likely language and its posterior probability; texts without letters are ``und`` with score 0."""
        buckets, rows, letters = ngrams(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        logs = np.stack([np.bincount(rows, weights=p[buckets], minlength=len(texts)) for p in self.log_probs], axis=1)
        logs += self.priors
        best = logs.argmax(axis=1)
        share = np.exp(logs - logs.max(axis=1, keepdims=True))
        found = letters > 0
        return (
            [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, found)],
            np.where(found, 1 / share.sum(axis=1), 0.0),
        )


def fit_languages(documents: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every row that has a language. Without such rows the model knows none and answers ``und``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            for at, part in column_slices(batch.column("text")):
                names = batch.column("lang").slice(at, len(part)).to_pylist()
                buckets, rows, _ = ngrams(part)
                languages = sorted(set(names))
                code = np.array([languages.index(name) for name in names])
                table = np.bincount(code[rows] * BUCKETS + buckets, minlength=len(languages) * BUCKETS)
                for k, name in enumerate(languages):
                    sums[name] = sums.get(name, 0) + table[k * BUCKETS : (k + 1) * BUCKETS]
                    texts[name] = texts.get(name, 0) + names.count(name)
        for name, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([name] * (len(used) + 1)),
                    pa.array([-1, *used.tolist()], pa.int32()),
                    pa.array([texts[name], *counts[used].tolist()], pa.int64()),
                ],
                names=["lang", "bucket", "n"],
            )

    labelled = documents.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null")
    counts = labelled.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")
    )
    table = counts.toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    sums = np.zeros((len(languages), BUCKETS + 1))
    row = np.array([languages.index(name) for name in table.column("lang").to_pylist()], dtype=np.int64)
    np.add.at(sums, (row, np.asarray(table.column("bucket"), dtype=np.int64)), np.asarray(table.column("n")))
    priors, sums = sums[:, -1], sums[:, :-1] + SMOOTHING
    return LanguageModel(
        languages, np.log(priors / max(1, priors.sum())), np.log(sums / sums.sum(axis=1, keepdims=True))
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, lang_pred and score (0 to 1). Null and letterless texts are ``und``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in column_slices(batch.column("text")):
                names, scores = shared.value.score(part)
                ids = batch.column("id").slice(at, len(part))
                yield pa.RecordBatch.from_arrays([ids, pa.array(names), pa.array(scores)], names=[id_col, "lang_pred", "score"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predict, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")
