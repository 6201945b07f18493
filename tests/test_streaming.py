"""Streams: split and shuffled input, late captures, restarts without repeats."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from vecsift.plans.search import search_requests
from vecsift.streaming.search import read_hits, start_search


def _split(df, folder, parts, seed):
    """Write ``df`` as ``parts`` files with rows in shuffled order."""
    shuffled = df.withColumn("_part", F.pmod(F.xxhash64(F.rand(seed)), F.lit(parts)))
    for p in range(parts):
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
    return [os.path.join(folder, f"part{p}") for p in range(parts)]


def _move_in(spark, src_dirs, dest):
    for i, d in enumerate(src_dirs):
        df = spark.read.parquet(d)
        df.coalesce(1).write.mode("append").parquet(dest)


def test_streams_read_tables_stored_as_files_or_folders(spark, sf0001, scratch):
    from vecsift.plans import jobs

    for name in ("archive_items", "search_requests", "request_vectors", "vector_index", "index_defs"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.continuous_indexing, jobs.live_search_stream):
        file, folder = job(spark, sf0001), job(spark, scratch)
        assert file.count() == folder.count() > 0
        assert file.select("id").exceptAll(folder.select("id")).isEmpty()


def test_search_stream_answers_each_request_once(spark, sf0001, scratch):
    requests = spark.read.parquet(f"{sf0001}/search_requests.parquet")
    vectors = spark.read.parquet(f"{sf0001}/request_vectors.parquet")
    index = spark.read.parquet(f"{sf0001}/vector_index.parquet")
    parts = _split(requests, f"{scratch}/parts", 3, seed=5)
    source, out, ckpt = f"{scratch}/source", f"{scratch}/hits", f"{scratch}/ckpt"
    _move_in(spark, parts[:1], source)
    args = dict(encoder="text-encoder-small", dim=384, files_per_trigger=1)
    start_search(spark, source, requests.schema, index, vectors, out, ckpt, **args).awaitTermination()
    _move_in(spark, parts[1:], source)
    start_search(spark, source, requests.schema, index, vectors, out, ckpt, **args).awaitTermination()
    start_search(spark, source, requests.schema, index, vectors, out, ckpt, **args).awaitTermination()
    got = sorted((r["query_id"], r["rank"], r["id"]) for r in read_hits(spark, out).collect())
    batch = search_requests(index, requests, vectors, encoder="text-encoder-small", dim=384).hits
    want = sorted((r["query_id"], r["rank"], r["id"]) for r in batch.collect())
    assert got == want


def test_replayed_search_batch_is_written_once(spark, sf0001, scratch):
    from vecsift.streaming.search import answer_batch

    requests = spark.read.parquet(f"{sf0001}/search_requests.parquet")
    vectors = spark.read.parquet(f"{sf0001}/request_vectors.parquet")
    index = spark.read.parquet(f"{sf0001}/vector_index.parquet")
    out = f"{scratch}/hits"
    for _ in range(2):  # the same micro-batch delivered again after a restart
        answer_batch(requests, 7, index, vectors, out, encoder="text-encoder-small", dim=384)
    once = search_requests(index, requests, vectors, encoder="text-encoder-small", dim=384).hits.count()
    assert read_hits(spark, out).count() == once


def test_small_request_files_are_answered_together(spark, scratch):
    requests = spark.range(12).selectExpr("id AS request_id", "'word' AS query", "1 AS n")
    vectors = spark.range(12).selectExpr("id AS request_id", "'e' AS model", "array(1.0F, float(id)) AS embedding")
    index = spark.sql(
        "SELECT 'a' AS id, 't' AS title, 'u' AS url, 1 AS score, 'b' AS author, TIMESTAMP_NTZ '2024-01-01 00:00:00' AS time, "
        "0 AS comments, array(1.0F, 0.0F) AS embedding"
    )
    source, out = f"{scratch}/source", f"{scratch}/hits"
    requests.repartition(12, "request_id").write.option("maxRecordsPerFile", 1).parquet(source)
    start_search(spark, source, requests.schema, index, vectors, out, f"{scratch}/state", encoder="e", dim=2).awaitTermination()
    assert read_hits(spark, out).count() == 12
    assert [name for name in os.listdir(out) if name.startswith("batch=")] == ["batch=0"]
