"""Shaping ranked hits into responses, display lines and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecsift.functions.text import DEFAULT_PERMALINK_PREFIX, display_url, permalink, similarity_pct

RESULT_STRUCT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("author", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("comments", T.IntegerType()),
    T.StructField("similarity", T.DoubleType()),
])
RESPONSE_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("results", T.ArrayType(RESULT_STRUCT)),
    T.StructField("total_results", T.LongType()),
])


def responses(hits: DataFrame, answered: DataFrame) -> DataFrame:
    """One response per answered request: query, ordered results and their count.

    Missing text fields become '' and missing counts 0, as API clients expect;
    a request without hits gets an empty list. Each group holds at most the
    per-request hit limit, so collecting it is bounded.
    """
    item = F.struct(
        F.col("rank"),
        F.struct(
            F.col("id"),
            F.coalesce("title", F.lit("")).alias("title"),
            F.coalesce("url", F.lit("")).alias("url"),
            F.coalesce("score", F.lit(0)).alias("score"),
            F.coalesce("author", F.lit("")).alias("author"),
            F.col("time"),
            F.coalesce("comments", F.lit(0)).alias("comments"),
            F.col("similarity"),
        ).alias("hit"),
    )
    grouped = hits.groupBy("query_id").agg(F.sort_array(F.collect_list(item)).alias("_items"))
    grouped = grouped.select("query_id", F.transform("_items", lambda x: x["hit"]).alias("results"))
    out = answered.select("query_id", "query").join(grouped, "query_id", "left")
    results = F.coalesce(F.col("results"), F.array().cast(T.ArrayType(RESULT_STRUCT)))
    return out.select(
        "query_id", "query", results.alias("results"), F.size(results).cast("bigint").alias("total_results")
    )


def with_json(resp: DataFrame) -> DataFrame:
    """Add ``json``: the object ``{query, results, total_results}`` as text, NULL fields kept."""
    body = F.struct("query", "results", "total_results")
    return resp.withColumn("json", F.to_json(body, {"ignoreNullFields": "false"}))


def display_lines(hits: DataFrame, prefix: str = DEFAULT_PERMALINK_PREFIX) -> DataFrame:
    """The fields result lines show: title, link, discussion link and percentage."""
    return hits.select(
        "query_id", "rank",
        F.coalesce("title", F.lit("")).alias("title"),
        display_url("url", "id", prefix).alias("link"),
        permalink("id", prefix).alias("discussion"),
        similarity_pct("similarity").alias("similarity_pct"),
        "score", "author", "comments",
    )


def export_json_lines(resp: DataFrame, folder: str) -> None:
    """Write responses as JSON lines (UTF-8) to a new folder; an existing folder is an error."""
    (resp.select(*RESPONSE_SCHEMA.fieldNames()).write.mode("errorifexists")
     .option("ignoreNullFields", "false").json(folder))


def read_json_lines(spark, folder: str) -> DataFrame:
    return spark.read.schema(RESPONSE_SCHEMA).json(folder)
