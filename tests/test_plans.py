"""Physical plans: what reaches the scan, where the shuffles are, what is broadcast."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from vecsift.operators.upsert import upsert
from vecsift.operators.validate import check_requests
from vecsift.plans.search import answered_requests, search_requests
from vecsift.sources.index_store import conform


def _plan(df) -> str:
    """The physical plan tree, as ``explain()`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


def _details(df) -> str:
    """Per-node details (full pushed filters and read schemas), as ``explain("formatted")``."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _below(plan: str, node: str) -> str:
    """The part of a plan tree printed under the first line that names ``node``."""
    lines = plan.splitlines()
    start = next(i for i, line in enumerate(lines) if node in line)
    return "\n".join(lines[start + 1:])


def test_search_moves_requests_to_the_index_without_broadcasting_vectors(spark, sf001):
    hits = search_requests(
        spark.read.parquet(os.path.join(sf001, "vector_index.parquet")),
        spark.read.parquet(os.path.join(sf001, "search_requests.parquet")),
        spark.read.parquet(os.path.join(sf001, "request_vectors.parquet")),
        encoder="text-encoder-small", dim=384,
    ).hits
    plan = _plan(hits)
    assert "MapInArrow" in plan and "WindowGroupLimit" in plan
    under_scorer = _below(plan, "MapInArrow")
    below, *broadcast = under_scorer.split("BroadcastExchange")
    assert below.count("FileScan") == 2  # requests and index meet by a shuffle, not through the driver
    assert not any("_vector" in part for part in broadcast)  # only keys go back to the requests
    index_scan = next(line for line in below.splitlines() if "FileScan" in line and "vector_index" in line)
    assert "document" not in index_scan  # document column pruned
    assert below.count(" Exchange ") == 1  # vectors of requests aren't shuffled before, to find equal ones


def test_vectors_are_judged_where_they_are_read(spark):
    requests = spark.createDataFrame(
        [(1, " a ", None), (2, None, 3), (3, "b", 51), (4, "c", 1), (5, "d", 1), (6, "e", 1), (7, "f", 1), (8, "g", 50), (8, "g", 50), (None, "h", 1)],
        "request_id long, query string, n int",
    )
    vectors = spark.createDataFrame(
        [(1, "enc", [1.0, 0.0]), (2, "enc", [1.0, 0.0]), (3, "enc", [1.0, 0.0]), (5, None, [1.0, 0.0]), (6, "enc", [1.0, None]), (7, "enc", None), (8, "enc", [0.0, 2.0])],
        "request_id long, model string, embedding array<float>",
    )
    answered = answered_requests(requests, vectors, encoder="enc", dim=2).select("query_id", "query")
    join = answered._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)[0]
    assert "aggregate(" not in join  # only the verdict on a vector reaches the join
    assert sorted(map(tuple, answered.collect())) == [(1, "a"), (8, "g"), (8, "g")]
    checked = check_requests(requests, vectors, encoder="enc", dim=2)
    assert {r["query_id"]: r["reason"] for r in checked.collect()} == {
        1: None, 2: "empty_query", 3: "bad_n", 4: "no_vector", 5: "other_encoder", 6: "bad_vector", 7: "bad_vector", 8: None, None: "no_vector"
    }


def test_small_upsert_streams_the_old_index(spark, sf001):
    old = conform(spark.read.parquet(os.path.join(sf001, "vector_index.parquet")))
    new = old.limit(5).withColumn("title", F.lit("changed"))
    plan = _plan(upsert(old, new, "id"))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    anti = _below(plan, "LeftAnti")
    assert anti.splitlines()[0].strip().lstrip(":- +").startswith(("FileScan", "Project", "ColumnarToRow"))
