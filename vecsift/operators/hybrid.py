"""Hybrid ranking: keyword relevance and vector similarity of every story, in one pass over the index.

A story's keyword score is the share of the request's words that it holds,
each word weighted by how rare it is among the stored documents (its inverse
document frequency). Both this share and the vector similarity lie between 0
and 1, so their mean ranks all stories, also one that matches only by its words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecsift.functions.text import word_tokens
from vecsift.functions.times import format_time
from vecsift.functions.vectors import is_valid_vector
from vecsift.operators.knn import HIT_PAYLOAD, SHARE_DECIMALS, knn_search


def word_shares(texts: DataFrame, documents: DataFrame) -> DataFrame:
    """Each text of column ``query`` once, with ``shares``: its words and how much each of them counts, 1 in all.

    Words count by their rarity in the column ``document``.
    """
    asked = texts.select("query").distinct().select("query", F.explode(F.array_distinct(word_tokens("query"))).alias("word"))
    held = documents.select(F.explode(F.array_distinct(word_tokens("document"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    counts = asked.select("word").distinct().join(held, "word", "left")
    rarity = F.log(1 + (F.lit(documents.count()) + 1) / (F.coalesce("n", F.lit(0)) + 0.5))
    weighed = asked.join(counts.select("word", rarity.alias("rarity")), "word")
    share = F.col("rarity") / F.sum("rarity").over(Window.partitionBy("query"))
    return weighed.select("query", F.struct("word", share.alias("share")).alias("part")).groupBy("query").agg(F.sort_array(F.collect_list("part")).alias("shares"))


def hybrid_search(index: DataFrame, answered: DataFrame, *, dim: int) -> DataFrame:
    """Top ``k`` stories per request by the mean of keyword score and vector similarity, ties by id.

    ``answered`` holds ``query_id, query, k, embedding``. Output: the hit
    columns plus ``keyword_score`` and ``hybrid_score``, with ``similarity`` the
    vector similarity ``(1 + cos) / 2``.
    """
    stories = index.where(is_valid_vector("embedding", dim)).withColumn("words", F.array_distinct(word_tokens("document")))
    asked = answered.where(is_valid_vector("embedding", dim))
    asked = asked.join(word_shares(asked, index), "query", "left")
    hits = knn_search(stories, asked, dim=dim, out_decimals=SHARE_DECIMALS, words_col="words", shares_col="shares")
    return (
        hits.withColumn("time", format_time("time"))
        .withColumn("hybrid_score", (F.col("similarity") + F.col("keyword_score")) / 2)
        .select("query_id", "rank", "id", *HIT_PAYLOAD, "similarity", "keyword_score", "hybrid_score")
    )
