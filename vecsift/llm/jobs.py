"""Runnable jobs over a folder of corpus tables: ``documents``, ``labels``, ``pages`` and ``benchmark``.

Each takes a session and the folder and returns one row per document or page.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecsift.llm.decontaminate import find_benchmark
from vecsift.llm.exact_dedup import mark_duplicates
from vecsift.llm.jaccard_join import near_duplicates
from vecsift.llm.language import fit_languages, identify_languages
from vecsift.llm.line_dedup import repeated_spans
from vecsift.llm.mixing import mix_sources
from vecsift.llm.passages import remove_repeated_passages
from vecsift.llm.personal_data import KINDS, find_personal_data, fit_personal_data, labelled_by_rule
from vecsift.llm.quality import fit_quality, score_quality
from vecsift.llm.sharding import shard_documents
from vecsift.llm.token_alignment import align_tokens, score_links
from vecsift.llm.url_filter import judge_urls
from vecsift.llm.warc import merge_captures, read_archives, write_archives
from vecsift.llm.whitening import finite, whiten
from vecsift.session import fresh_work_dir
from vecsift.sources.tables import read_table

GOOD_SCORE = 0.7
SHARDS = 16
COMPONENTS = 8
MAX_LABELLED_TEXTS = 20_000
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of three lines or fifty words that an earlier document holds."""
    documents = read_table(spark, tables_dir, "documents")
    return remove_repeated_passages(documents, line_spans=repeated_spans(documents))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of those that aren't held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(documents, read_table(spark, tables_dir, "labels").where(~held_out()))
    return score_quality(documents, model).select(
        "document.doc_id",
        held_out("document.doc_id").alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back, and list their records in capture order."""
    path = fresh_work_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return merge_captures(read_archives(spark, path)).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes from each document."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts; the newest document, with the largest id, stays."""
    return mark_duplicates(read_table(spark, tables_dir, "documents"), keep="largest")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and which test items they come from."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark(documents, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "document.doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the texts of those that aren't held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_languages(documents.where(F.col("doc_id").isNotNull() & ~held_out()))
    return identify_languages(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their five-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of near-equal bytes; documents with equal texts share one."""
    return shard_documents(read_table(spark, tables_dir, "documents"), SHARDS).select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages a crawl keeps, by host rules and by the terms in their URLs."""
    return judge_urls(read_table(spark, tables_dir, "pages"), rules=URL_RULES)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding, rounded down to 1/1024, on the first eight axes of their covariance.

    ``deviation`` is n squared times the squared distance from the mean, exact; null beyond the range of a long.
    """
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    whole = F.when(finite(F.col("embedding")), F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000))
    whitened, fit = whiten(vectors.select("vec_id", whole.alias("vector")), COMPONENTS)
    apart = F.zip_with("vector", F.array(*[F.lit(s) for s in fit.sums]).cast("array<long>"), lambda x, s: (x * fit.n - s).cast("decimal(19,0)"))
    zero = F.lit(0).cast("decimal(38,0)")
    return (
        whitened.withColumn("deviation", F.aggregate(apart, zero, lambda total, d: (total + d * d).cast("decimal(38,0)")))
        .select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "axis"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(fit.n).cast("long").alias("n"),
            F.col("deviation").try_cast("long").alias("deviation"),
            "axis.whitened",
            "axis.explained",
            "identity_error",
        )
    )


def token_alignment(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary correspond in every document.

    ``tokenizers`` is the folder of both vocabularies, TOKENIZER_DIR by default; only the driver reads it.
    """
    folder = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    byte_level, pieces = (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes()
    aligned = align_tokens(read_table(spark, tables_dir, "documents"), byte_level, pieces)
    digest = F.when(F.col("n_left") > 0, F.sha2("groups", 256)).otherwise("")
    return score_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id",
        F.col("n_left").alias("n_a"),
        F.col("n_right").alias("n_b"),
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, cards and phone numbers of every document, by rule and by a trained tagger.

    The tagger learns from what the rules find in about ``MAX_LABELLED_TEXTS`` documents, chosen by a hash of their id.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    share = MAX_LABELLED_TEXTS / max(1, documents.count())
    some = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    model = fit_personal_data(some.select("text", labelled_by_rule(F.col("text")).alias("spans")))

    def as_text(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number_of(kind: str) -> Column:
        return F.size(F.filter("by_rule", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(documents, model).select(
        "doc_id", *map(number_of, KINDS), F.sha2(as_text("by_rule"), 256).alias("base_sha256"), as_text("spans").alias("spans")
    )
