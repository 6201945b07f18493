"""Text encoders and distributed batch embedding.

An :class:`Encoder` has a name, a vector length and a loader that returns a
function from a list of texts to a float matrix. :func:`embed` runs it as an
iterator pandas UDF, so each Python worker loads the model once and feeds it
Arrow batches.

Three encoders are provided:

* :func:`hashing_encoder`, a feature-hashing bag of words (Weinberger et al.,
  2009). It is deterministic, needs no model files and measures word overlap,
  which makes whole pipelines checkable against SQL.
* :func:`piece_encoder`, which adds up the vectors of the word pieces of a text.
* :func:`sentence_encoder`, an adapter for sentence-transformers models
  (Reimers and Gurevych, 2019), imported lazily on the workers.
"""

from __future__ import annotations

import hashlib
import re
import sys
import types
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Name and length of the word-hashing test encoder.
HASHING_ENCODER_NAME = "word-hash-64"
HASHING_DIM = 64

_WORD = re.compile(r"[^\W_]+")
_CACHE_MODULE = "vecsift_worker_models"


def _worker_models() -> dict:
    """Loaded models of this Python process, kept across the tasks it runs.

    Functions of this package reach the workers by value, so a module-level
    dict would be a fresh copy in every task; the cache lives in a module
    registered in ``sys.modules`` instead, which lasts as long as the
    (reused) worker process.
    """
    mod = sys.modules.get(_CACHE_MODULE)
    if mod is None:
        mod = types.ModuleType(_CACHE_MODULE)
        mod.models = {}
        sys.modules[_CACHE_MODULE] = mod
    return mod.models


@dataclass(frozen=True)
class Encoder:
    """A named text encoder producing vectors of length ``dim``.

    ``loader`` runs on the workers and returns ``encode(texts) -> ndarray``,
    where NULL texts may map to any row (their output is discarded).
    ``cache_key`` identifies the loaded model in the worker's cache.
    """

    name: str
    dim: int
    loader: Callable[[], Callable[[list], np.ndarray]]
    cache_key: tuple = ()

    def load(self) -> Callable[[list], np.ndarray]:
        models = _worker_models()
        key = (self.name, self.dim) + tuple(self.cache_key)
        fn = models.get(key)
        if fn is None:
            fn = self.loader()
            models[key] = fn
        return fn


def _word_slot(word: str, dim: int) -> tuple[int, float]:
    h = int(hashlib.md5(word.encode("utf-8")).hexdigest()[:8], 16)
    return h % dim, (1.0 if (h // dim) % 2 == 0 else -1.0)


def hash_texts(texts: list, dim: int, memo: dict | None = None) -> np.ndarray:
    """Feature-hashing vectors of texts.

    Each lower-cased run of letters and digits adds +1 or -1 to one of
    ``dim`` slots: with ``h`` the first 8 hex digits of the word's MD5 as an
    integer, the slot is ``h % dim`` and the sign is + when ``h // dim`` is
    even. Vectors are not normalised.
    """
    memo = {} if memo is None else memo
    out = np.zeros((len(texts), dim), dtype=np.float32)
    rows: list[int] = []
    slots: list[int] = []
    signs: list[float] = []
    for i, text in enumerate(texts):
        if text is None:
            continue
        for word in _WORD.findall(text.lower()):
            hit = memo.get(word)
            if hit is None:
                hit = _word_slot(word, dim)
                if len(memo) < 1_000_000:
                    memo[word] = hit
            rows.append(i)
            slots.append(hit[0])
            signs.append(hit[1])
    if rows:
        np.add.at(out, (np.asarray(rows), np.asarray(slots)), np.asarray(signs, dtype=np.float32))
    return out


def hashing_encoder(dim: int = HASHING_DIM, name: str | None = None) -> Encoder:
    """The word-hashing encoder with ``dim`` slots."""
    label = name or (HASHING_ENCODER_NAME if dim == HASHING_DIM else f"word-hash-{dim}")

    def loader() -> Callable[[list], np.ndarray]:
        memo: dict = {}
        return lambda texts: hash_texts(texts, dim, memo)

    return Encoder(label, dim, loader, ("hash", dim))


# A piece table is a model, not data: a larger one is refused.
MAX_PIECES = 100_000
# Marks pieces that stand inside a word.
INNER_MARK = "##"


def split_word(word: str, pieces: dict[str, int], longest: int) -> list[int]:
    """Numbers of the pieces of ``word``, always the longest that fits; none if a rest remains."""
    found, at = [], 0
    while at < len(word):
        mark = INNER_MARK if at else ""
        for end in range(min(len(word), at + longest), at, -1):
            number = pieces.get(mark + word[at:end])
            if number is not None and (at or not word[at:end].startswith(INNER_MARK)):
                break
        else:
            return []
        found.append(number)
        at = end
    return found


def piece_encoder(name: str, pieces: DataFrame) -> Encoder:
    """Sums of word-piece vectors, scaled to length 1.

    ``pieces`` has the columns ``piece`` and ``vector``. Each lower-cased run of
    letters and digits is split into pieces; those that start with ``##`` only
    fit inside a word, the others only at its start. Words that can't be split
    to their end are skipped. A text without pieces gets the zero vector.
    """
    rows = pieces.select("piece", "vector").limit(MAX_PIECES + 1).collect()
    if not rows or len(rows) > MAX_PIECES:
        raise ValueError(f"a piece table has 1 to {MAX_PIECES} rows")
    table = {r["piece"]: i for i, r in enumerate(rows)}
    vectors = np.array([r["vector"] for r in rows], dtype=np.float32)
    dim = vectors.shape[1]
    model = pieces.sparkSession.sparkContext.broadcast((table, vectors))

    def loader() -> Callable[[list], np.ndarray]:
        table, vectors = model.value[0], model.value[1].astype(np.float64)
        longest = max(map(len, table))
        memo: dict = {}

        def encode(texts: list) -> np.ndarray:
            out = np.zeros((len(texts), dim))
            for i, text in enumerate(texts):
                numbers: list[int] = []
                for word in _WORD.findall((text or "").lower()):
                    if word not in memo:
                        if len(memo) >= 1_000_000:
                            memo.clear()
                        memo[word] = split_word(word, table, longest)
                    numbers += memo[word]
                if numbers:
                    used, times = np.unique(numbers, return_counts=True)
                    out[i] = times @ vectors[used]
            length = np.linalg.norm(out, axis=1, keepdims=True)
            return np.divide(out, length, out=np.zeros_like(out), where=length > 0)

        return encode

    return Encoder(name, dim, loader, ("pieces", uuid.uuid4().hex))


def sentence_encoder(name: str, model: str, dim: int, batch_size: int = 64, device: str | None = None) -> Encoder:
    """A sentence-transformers model, loaded once per Python worker.

    ``model`` is a model name or a local folder readable from every worker.
    The package is imported on the workers only, so the driver does not need it.
    """

    def loader() -> Callable[[list], np.ndarray]:
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as err:
            raise RuntimeError(
                f"encoder {name!r} needs the sentence-transformers package on every worker"
            ) from err
        st = SentenceTransformer(model, device=device)

        def encode(texts: list) -> np.ndarray:
            clean = ["" if t is None else t for t in texts]
            vecs = st.encode(clean, batch_size=batch_size, convert_to_numpy=True)
            vecs = np.asarray(vecs, dtype=np.float32)
            if vecs.shape[1] != dim:
                raise ValueError(f"encoder {name!r} produced length {vecs.shape[1]}, expected {dim}")
            return vecs

        return encode

    return Encoder(name, dim, loader, ("sentence", model))


# Characters that an encoder gets at once, each text counted as long as the longest beside it.
BATCH_CHARS = 1 << 20


def even_batches(lengths: list[int], budget: int = BATCH_CHARS) -> Iterator[np.ndarray]:
    """Positions of texts to encode together: similar lengths, padded to at most ``budget``; longer texts go alone."""
    order = np.argsort(lengths, kind="stable")
    start = 0
    for end in range(1, len(order) + 1):
        if end == len(order) or (end + 1 - start) * max(1, lengths[order[end]]) > budget:
            yield order[start:end]
            start = end


def _embed_udf(encoder: Encoder, double: bool):
    @F.pandas_udf(T.ArrayType(T.DoubleType() if double else T.FloatType()))
    def embed_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder.load()
        for texts in batches:
            values, vectors = texts.tolist(), np.empty(len(texts), dtype=object)
            for at in even_batches([len(t or "") for t in values]):
                matrix = encode([values[i] for i in at]).astype(np.float64 if double else np.float32, copy=False)
                for i, vector in zip(at, matrix):
                    vectors[i] = None if values[i] is None else vector
            yield pd.Series(vectors)

    return embed_batches


def embed(df: DataFrame, text_col: str, encoder: Encoder, out_col: str = "embedding", double: bool = False) -> DataFrame:
    """Add ``out_col`` with the encoder's vector of ``text_col`` (NULL text gives NULL).

    Indexes hold single precision; ``double`` keeps what the encoder computes.

    The UDF is marked non-deterministic so that Catalyst never evaluates it
    twice for one row (for example when a filter on the vector is pushed below
    a projection).
    """
    udf = _embed_udf(encoder, double).asNondeterministic()
    return df.withColumn(out_col, udf(F.col(text_col)))


def encoder_model_setting(name: str) -> str:
    """Session setting naming the sentence-transformers model behind encoder ``name``."""
    return f"spark.vecsift.encoder.{name}.model"


def resolve_encoder(spark, name: str, dim: int, stand_in: bool = False) -> Encoder:
    """The encoder called ``name`` producing vectors of length ``dim``.

    When the session names a model for it (see :func:`encoder_model_setting`),
    that sentence-transformers model is used. The word-hashing encoder is known
    by its own name. Any other encoder without a model is refused, unless
    ``stand_in`` allows word hashing in its place; such vectors only measure
    word overlap and must not meet those of the real encoder in one search.
    """
    if name == hashing_encoder(dim).name:
        return hashing_encoder(dim)
    model = spark.conf.get(encoder_model_setting(name), None)
    if model:
        return sentence_encoder(name, model, dim)
    if not stand_in:
        raise RuntimeError(f"encoder {name!r} has no model: name one in {encoder_model_setting(name)}")
    return standin_encoder(name, dim)


def standin_encoder(name: str, dim: int) -> Encoder:
    """Word hashing over ``dim - 1`` slots plus a constant last slot.

    Like a sentence encoder, it never returns the zero vector, so documents
    without letters or digits are still indexed.
    """

    def loader() -> Callable[[list], np.ndarray]:
        memo: dict = {}

        def encode(texts: list) -> np.ndarray:
            out = np.ones((len(texts), dim), dtype=np.float32)
            out[:, : dim - 1] = hash_texts(texts, dim - 1, memo)
            return out

        return encode

    return Encoder(name, dim, loader, ("standin", dim))
