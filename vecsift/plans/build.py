"""Building an index from the archive, and applying logged writes to it.

The expensive step of a build is the encoder. Its output is staged once as
Parquet next to the index, so that rejected and accepted rows, their counts
and the new version are all read from the staged files and no row is ever
encoded twice, even when an executor is lost later in the job.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vecsift.functions.encoders import Encoder, embed
from vecsift.functions.times import normalize_time, sent_time_problem
from vecsift.functions.vectors import is_valid_vector
from vecsift.operators.selection import (
    DEFAULT_LIMIT, DEFAULT_MIN_SCORE, DEFAULT_YEARS, select_comments, select_stories, story_documents,
)
from vecsift.operators.upsert import latest_per_key
from vecsift.operators.validate import check_documents, check_writes
from vecsift.session import write_once
from vecsift.sources.definitions import DIMENSION_KEY, ENCODER_KEY, new_definition
from vecsift.sources import fs
from vecsift.sources.index_store import INDEX_COLUMNS, INDEX_SCHEMA, IndexStore, conform


@dataclass
class BuildResult:
    """The index after a build, the refused stories, and how many were accepted, refused and embedded."""

    index: DataFrame
    rejects: DataFrame
    accepted: int
    rejected: int
    embedded: int


def _stage(store: IndexStore, name: str, rows: DataFrame, label: str) -> tuple[DataFrame, int, int, str]:
    """Write checked rows once; return them read back with accepted and refused counts.

    The counts are observed while the rows are written, so no second pass is
    needed. The caller removes the staged folder once the new version is in.
    """
    path = f"{store.root}/{name}/staging-{label}-{uuid.uuid4().hex[:12]}"
    seen = Observation(f"staged_{label}")
    rows = rows.observe(
        seen,
        F.count_if(F.col("reason").isNull()).alias("ok"),
        F.count_if(F.col("reason").isNotNull()).alias("bad"),
    )
    rows.write.mode("errorifexists").parquet(path)
    counts = seen.get
    return store.spark.read.parquet(path), int(counts["ok"]), int(counts["bad"]), path


def _record_rejects(store: IndexStore, name: str, rejects: DataFrame, label: str) -> DataFrame:
    """Write refused rows with their reason to a new table beside the index; return it read back."""
    path = f"{store.root}/{name}/rejects-{label}-{uuid.uuid4().hex[:12]}"
    rejects.write.mode("errorifexists").parquet(path)
    return store.spark.read.parquet(path)


def embed_documents(docs: DataFrame, encoder: Encoder, spread: int | None) -> DataFrame:
    """Vectors for index rows; ``spread`` partitions the rows first so inference runs on every core."""
    if spread:
        docs = docs.repartition(spread)
    return embed(docs, "document", encoder)


def embed_changed(docs: DataFrame, index: DataFrame, encoder: Encoder, spread: int | None) -> tuple[DataFrame, int]:
    """Vectors for index rows, and how many of them had to be embedded.

    A document that ``index`` holds under the same id, with a usable vector, keeps that vector. Texts
    are compared by digest, so the join moves no stored document.
    """
    digest = F.sha2("document", 256).alias("_text")
    stored = index.where(is_valid_vector("embedding", encoder.dim)).select("id", digest, "embedding")
    docs = write_once(docs.select("*", digest).join(stored, ["id", "_text"], "left").drop("_text"), "documents")
    known, changed = docs.where("embedding IS NOT NULL"), docs.where("embedding IS NULL").drop("embedding")
    n = changed.count()
    return (embed_documents(changed, encoder, spread).unionByName(known) if n else known), n


def build_index(
    store: IndexStore,
    name: str,
    items: DataFrame,
    encoder: Encoder,
    *,
    min_score: int = DEFAULT_MIN_SCORE,
    years: Sequence[int] = DEFAULT_YEARS,
    limit: int | None = DEFAULT_LIMIT,
    exact_years: bool = False,
    clear: bool = False,
    comments: bool = False,
) -> BuildResult:
    """Select, compose, embed and upsert archive stories into index ``name``.

    Without ``clear`` the build is cumulative: stored rows whose id is not
    selected stay, selected ids are replaced whole, and the index's encoder
    must be ``encoder``. Only documents whose text changed are embedded. With ``clear`` the new version holds only this
    build's rows and records ``encoder``'s name and length; the previous rows
    remain readable until it is committed. With ``comments`` recent comments
    are indexed instead of stories.
    """
    spark = store.spark
    if not store.exists(name):
        store.create(name, encoder.name, encoder.dim)
    if not clear:
        store.check_encoder(name, encoder.name, encoder.dim)
    if comments:
        docs = select_comments(items)
        spread = None
    else:
        docs = story_documents(select_stories(items, min_score, years, limit, exact_years))
        spread = spark.sparkContext.defaultParallelism if limit is not None else None
    if clear:
        embedded, n_embedded = embed_documents(docs, encoder, spread), None
    else:
        embedded, n_embedded = embed_changed(docs, store.read(name), encoder, spread)
    staged, ok, bad, staged_path = _stage(store, name, check_documents(embedded, encoder.dim), "build")
    accepted = conform(staged.where(F.col("reason").isNull()))
    rejects = _record_rejects(store, name, staged.where(F.col("reason").isNotNull()).select("id", "reason"), "build")
    if clear:
        _replace_rows(store, name, accepted, encoder)
    else:
        store.upsert(name, accepted)
    fs.delete_own(spark, staged_path)
    return BuildResult(store.read(name), rejects, ok, bad, ok + bad if n_embedded is None else n_embedded)


def _replace_rows(store: IndexStore, name: str, rows: DataFrame, encoder: Encoder) -> None:
    """Commit ``rows`` as the whole index together with the encoder that made their vectors."""
    definition = store.definition(name) or new_definition(encoder.name, encoder.dim)
    store.commit(name, rows, definition | {ENCODER_KEY: encoder.name, DIMENSION_KEY: str(encoder.dim)}, meta={})


# What a stored field holds when a feed has no such column.
ABSENT_FIELDS = {"title": "", "url": "", "score": 0, "author": "", "time": None, "comments": 0}


def add_stories(
    store: IndexStore, name: str, feed: DataFrame, encoder: Encoder, *, text: str = "document", order: str | None = None
) -> BuildResult:
    """Embed column ``text`` of any feed of stories and upsert its rows into index ``name``.

    The feed needs ``id`` and the text column; it may have any of the other
    index fields. Absent ones get the values of ``ABSENT_FIELDS``; NULLs that
    were sent stay, and numbers that can't be read become NULL. ``time`` may be
    epoch seconds, text or a timestamp. Of several accepted rows with one id,
    that with the largest ``order`` is stored, whole; without ``order``, that
    with the largest text. The index must hold vectors of ``encoder``. Rows that
    it can't accept are written beside it with the reason.
    """
    store.check_encoder(name, encoder.name, encoder.dim)
    sent_time = dict(feed.dtypes).get("time")
    fields = [F.col("id").cast("string").alias("id"), F.col(text).cast("string").alias("document")]
    for field, absent in ABSENT_FIELDS.items():
        kind = INDEX_SCHEMA[field].dataType
        if field not in feed.columns:
            value = F.lit(absent).cast(kind)
        elif field == "time":
            value = normalize_time("time", sent_time)
        else:
            value = F.col(field).try_cast(kind)
        fields.append(value.alias(field))
    bad_time = sent_time_problem("time", sent_time) if sent_time else F.lit(False)
    rank = [F.col(order).alias("_order")] if order else []
    rows = embed(feed.select(*fields, bad_time.alias("_bad_time"), *rank), "document", encoder)
    checked = check_documents(rows, encoder.dim, F.col("_bad_time"))
    staged, ok, bad, staged_path = _stage(store, name, checked, "stories")
    rejects = _record_rejects(store, name, staged.where(F.col("reason").isNotNull()).select("id", "reason"), "stories")
    accepted = staged.where(F.col("reason").isNull()).drop("reason", "_bad_time")
    store.upsert(name, conform(latest_per_key(accepted, "id", ["_order" if order else "document"], count_first=True)))
    fs.delete_own(store.spark, staged_path)
    return BuildResult(store.read(name), rejects, ok, bad, ok + bad)


def reembed_index(store: IndexStore, name: str, encoder: Encoder) -> BuildResult:
    """Embed every stored document anew and switch index ``name`` to ``encoder``.

    Vectors and definition change in one commit; until then readers see the old
    index. Documents that ``encoder`` gives no usable vector leave the index and
    are written beside it with the reason.
    """
    rows = embed(store.read(name).select(*[c for c in INDEX_COLUMNS if c != "embedding"]), "document", encoder)
    staged, ok, bad, staged_path = _stage(store, name, check_documents(rows, encoder.dim), "reembed")
    rejects = _record_rejects(store, name, staged.where(F.col("reason").isNotNull()).select("id", "reason"), "reembed")
    _replace_rows(store, name, conform(staged.where(F.col("reason").isNull())), encoder)
    fs.delete_own(store.spark, staged_path)
    return BuildResult(store.read(name), rejects, ok, bad, ok + bad)


def refresh_counts(store: IndexStore, name: str, items: DataFrame) -> DataFrame:
    """Bring ``score`` and ``comments`` of index ``name`` up to the archive's latest captures.

    Everything else stays as stored, vectors included. The archive gives only
    its counts, and only stories whose counts changed are written.
    """
    latest = items.groupBy(F.col("id").cast("string").alias("id")).agg(
        F.max_by(F.struct("score", F.col("descendants").alias("comments")), "fetched_at").alias("now")
    )
    stored = store.read(name)
    counts = F.struct("score", "comments")
    changed = stored.select("id", counts.alias("was")).join(latest, "id").where("NOT was <=> now").select("id", "now")
    rows = stored.join(changed, "id").withColumns({"score": F.col("now.score"), "comments": F.col("now.comments")})
    store.upsert(name, rows.select(stored.columns))
    return store.read(name)


@dataclass
class WriteResult:
    """The index after applying writes, the refused writes and how many batches were applied."""

    index: DataFrame
    rejects: DataFrame
    applied_batches: int


def apply_writes(store: IndexStore, name: str, writes: DataFrame) -> WriteResult:
    """Apply logged writes: validate each, keep the latest valid one per id, replace rows.

    Batches are applied in ``batch_id`` order; the largest applied batch id is
    recorded with the new version, so a rerun skips batches already applied.
    Applying all pending batches in one version gives the same rows as one
    version per batch, because ``seq`` grows with the batch.
    """
    dim = store.dimension(name)
    done = store.meta(name).get("applied_batch_id")
    pending = writes if done is None else writes.where(F.col("batch_id") > F.lit(done))
    checked = check_writes(pending, dim)
    staged, _, _, staged_path = _stage(store, name, checked, "writes")
    last = staged.agg(F.max("batch_id").alias("last")).first()["last"]
    rejects = _record_rejects(
        store, name, staged.where(F.col("reason").isNotNull()).select("seq", "batch_id", "id", "reason"), "writes"
    )
    if last is None:
        fs.delete_own(store.spark, staged_path)
        return WriteResult(store.read(name), rejects, 0)
    valid = staged.where(F.col("reason").isNull()).select("seq", *INDEX_COLUMNS)
    latest = conform(latest_per_key(valid, "id", ["seq"]).drop("seq"))
    meta = dict(store.meta(name))
    meta["applied_batch_id"] = int(last)
    store.upsert(name, latest, meta=meta)
    batches = staged.select("batch_id").distinct().count()
    fs.delete_own(store.spark, staged_path)
    return WriteResult(store.read(name), rejects, batches)
