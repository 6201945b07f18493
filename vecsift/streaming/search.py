"""Live search: requests arrive as a file stream and their hits are appended.

Each micro-batch of requests is validated, joined to its vectors and
answered against a static index; its hits are written to their own folder
named after the micro-batch. A micro-batch re-run after a restart rewrites
that same folder, so each answered request appears exactly once in the
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vecsift.plans.search import HIT_COLUMNS, refuse_empty, search_requests
from vecsift.sources import fs

# Size of the request files that one micro-batch answers, about. Each micro-batch searches the whole index once.
BATCH_BYTES = 64 * 1024 * 1024
HIT_SCHEMA = (
    "query_id bigint, rank bigint, id string, title string, url string, score int, author string, time string, "
    "comments int, similarity double"
)


def answer_batch(batch: DataFrame, epoch: int, index: DataFrame, request_vectors: DataFrame, out: str, *,
                 encoder: str, dim: int) -> None:
    """Answer one micro-batch of requests and write its hits to the batch's own folder."""
    if batch.isEmpty():
        return
    vectors = request_vectors.join(batch.select("request_id"), "request_id", "left_semi")
    result = search_requests(index, batch, vectors, encoder=encoder, dim=dim, refuse_empty_index=False)
    result.hits.write.mode("overwrite").parquet(f"{out}/batch={int(epoch)}")


def start_search(spark: SparkSession, source: str, schema, index: DataFrame, request_vectors: DataFrame,
                 out: str, checkpoint: str, *, encoder: str, dim: int, files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Answer the request files under ``source``; hits go to ``out``.

    The index must not be empty; it is checked once before the stream starts.
    ``files_per_trigger``, or else ``BATCH_BYTES``, bounds each micro-batch, also for a backlog.
    """
    refuse_empty(index)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    stream = reader.parquet(source)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, epoch: answer_batch(df, epoch, index, request_vectors, out, encoder=encoder, dim=dim)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hits(spark: SparkSession, out: str) -> DataFrame:
    """All hits appended so far; none before the first answered request."""
    if not fs.list_names(spark, out):
        return spark.createDataFrame([], HIT_SCHEMA)
    return spark.read.parquet(out).select(*HIT_COLUMNS)
