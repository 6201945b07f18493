"""Continuous indexing: archive captures arrive as a file stream and are upserted.

Each micro-batch keeps the passing captures, reduces them to the newest
capture per id, composes and embeds the documents, and upserts them into the
index so that a capture never replaces a stored row with a larger
``fetched_at``. The index version records the last micro-batch it contains;
after a restart, a micro-batch that was already committed is skipped, and
one that was not is written again from its recorded input, so captures are
neither lost nor applied twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vecsift.functions.encoders import Encoder, embed
from vecsift.functions.text import search_content
from vecsift.operators.selection import story_filter
from vecsift.operators.upsert import latest_per_key, upsert
from vecsift.operators.validate import check_documents
from vecsift.sources import fs
from vecsift.sources.index_store import INDEX_COLUMNS, IndexStore, conform

# Last micro-batch applied, by the checkpoint folder of its stream.
STREAMS_KEY = "streams"
VERSION_COL = "fetched_at"


def capture_documents(captures: DataFrame) -> DataFrame:
    """Index rows of the passing captures, with ``fetched_at``."""
    return captures.where(story_filter()).select(
        F.col("id").cast("string").alias("id"), "title", "url", "score",
        F.col("by").alias("author"), "time", F.col("descendants").alias("comments"),
        search_content("title", "url", "text").alias("document"), VERSION_COL,
    )


def upsert_batch(store: IndexStore, name: str, encoder: Encoder, batch: DataFrame, epoch: int, stream: str) -> None:
    """Apply one micro-batch of captures to index ``name``, once per ``stream`` and epoch.

    Captures that the index refuses are written beside it with the reason.
    """
    meta = store.meta(name)
    applied = dict(meta.get(STREAMS_KEY) or {})
    if applied.get(stream, -1) >= epoch:
        return
    docs = embed(capture_documents(batch), "document", encoder)
    # Staged once, so the encoder runs once per capture even though the rows
    # are counted and then merged.
    staged_path = f"{store.root}/{name}/staging-stream-{int(epoch):010d}-{uuid.uuid4().hex[:8]}"
    check_documents(conform(docs, (VERSION_COL,)), encoder.dim).write.parquet(staged_path)
    staged = store.spark.read.parquet(staged_path)
    staged.where(F.col("reason").isNotNull()).select("id", VERSION_COL, "reason").write.parquet(
        f"{store.root}/{name}/rejects-stream-{int(epoch):010d}-{uuid.uuid4().hex[:8]}"
    )
    new = latest_per_key(staged.where(F.col("reason").isNull()).drop("reason"), "id", [VERSION_COL])
    meta = dict(meta) | {STREAMS_KEY: applied | {stream: int(epoch)}}
    old = store.read(name)
    if VERSION_COL not in old.columns:
        # An index that no stream has written yet has no capture times.
        old = conform(old.withColumn(VERSION_COL, F.lit(None).cast("timestamp_ntz")), (VERSION_COL,))
    store.commit(name, upsert(old, new, "id", newer=VERSION_COL), meta=meta)
    fs.delete_own(store.spark, staged_path)


def start_indexing(spark: SparkSession, source: str, schema, store: IndexStore, name: str, encoder: Encoder,
                   checkpoint: str, *, files_per_trigger: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Start the stream from the Parquet files under ``source`` into index ``name``."""
    if not store.exists(name):
        store.create(name, encoder.name, encoder.dim)
    store.check_encoder(name, encoder.name, encoder.dim)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, epoch: upsert_batch(store, name, encoder, df, epoch, checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def index_rows(store: IndexStore, name: str) -> DataFrame:
    """The nine index fields of the streamed index."""
    return store.read(name).select(*INDEX_COLUMNS)
