"""Prepare a training corpus: five stages, each over all documents that the one before kept.

Every stage takes (spark, documents, tables_dir). ``run`` writes each stage's
result as Parquet in the shared work folder and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecsift.llm import jobs
from vecsift.llm.decontaminate import find_benchmark
from vecsift.llm.jaccard_join import drop_near_duplicates
from vecsift.llm.mixing import mix_sources, take_mix
from vecsift.llm.quality import fit_quality, score_quality
from vecsift.llm.sharding import shard_documents
from vecsift.llm.staging import stage
from vecsift.sources.tables import read_table


def keep_good(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents whose quality score is below the limit; without good and poor labels to learn from, all stay."""
    model = fit_quality(documents, read_table(spark, tables_dir, "labels").where(~jobs.held_out()))
    if model.machine is None:
        return documents
    return score_quality(documents, model).where(F.col("score") >= jobs.GOOD_SCORE).select("document.*")


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id."""
    return drop_near_duplicates(documents)


def drop_benchmark(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark."""
    found = find_benchmark(documents, read_table(spark, tables_dir, "benchmark"))
    return found.where("found.n_hit = 0").select("document.*")


def mix(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return take_mix(documents, mix_sources(documents))


def shard(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Shard and slot of every document of the mix, repeated ones as often as they occur."""
    return shard_documents(documents, jobs.SHARDS).select(F.col("id").alias("doc_id"), "size", "text_sha256", "shard", "slot")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark),
    ("mixing sources to target weights", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    documents = read_table(spark, tables_dir, "documents")
    for name, function in STAGES:
        documents = stage(function(spark, documents, tables_dir), name.replace(" ", "-"))
    return documents
