"""Exact and cell-pruned top-k search against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecsift.functions.vectors import COSINE, INNER_PRODUCT, L2
from vecsift.operators.knn import knn_search

INDEX = "id string, title string, embedding array<float>"
QUERIES = "query_id bigint, k int, embedding array<float>"


def test_ranks_ties_by_id_text_and_skips_bad_vectors(spark):
    rows = [
        ("10", "a", [2.0, 0.0]), ("9", "b", [1.0, 0.0]), ("3", "c", [3.0, 4.0]), ("4", "d", [0.0, 1.0]),
        ("5", "e", [-1.0, 0.0]), ("6", "f", [0.0, 0.0]), ("7", "g", [1.0]), ("8", "h", [float("nan"), 1.0]),
    ]
    index = spark.createDataFrame(rows, INDEX)
    queries = spark.createDataFrame([(1, 50, [1.0, 0.0])], QUERIES)
    got = knn_search(index, queries, dim=2, payload=("title",)).orderBy("rank").collect()
    assert [(r["id"], r["rank"]) for r in got] == [("10", 1), ("9", 2), ("3", 3), ("4", 4), ("5", 5)]
    assert [round(r["similarity"], 12) for r in got] == [1.0, 1.0, 0.8, 0.5, 0.0]


def _random(spark, n, q, dim, seed, dup=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, dim)).astype(np.float32)
    if dup:
        x[:dup] = x[0]  # identical vectors tie exactly
    ids = [str(rng.integers(0, 10**6)) + f"-{i}" for i in range(n)]
    qs = rng.normal(size=(q, dim)).astype(np.float32)
    ks = rng.integers(1, 12, size=q)
    index = spark.createDataFrame([(ids[i], f"t{i}", x[i].tolist()) for i in range(n)], INDEX)
    queries = spark.createDataFrame([(int(j), int(ks[j]), qs[j].tolist()) for j in range(q)], QUERIES)
    return x, ids, qs, ks, index, queries


def _brute(x, ids, qs, ks, metric):
    x = x.astype(np.float64)
    out = {}
    for j, q in enumerate(qs.astype(np.float64)):
        if metric == COSINE:
            sim = (1 + x @ q / (np.linalg.norm(x, axis=1) * np.linalg.norm(q))) / 2
        elif metric == L2:
            sim = 1 / (1 + ((x - q) ** 2).sum(axis=1))
        else:
            p = x @ q
            sim = np.where(p >= 0, 1 + p, 1 / (1 - np.minimum(p, 0)))
        order = sorted(range(len(ids)), key=lambda i: (-round(sim[i], 12), ids[i]))
        out[j] = [(ids[i], round(float(sim[i]), 9)) for i in order[: ks[j]]]
    return out


def _as_dict(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["id"], round(r["similarity"], 9)))
    return out


@pytest.mark.parametrize("metric", [COSINE, L2, INNER_PRODUCT])
def test_matches_brute_force(spark, metric):
    x, ids, qs, ks, index, queries = _random(spark, 300, 25, 8, seed=3, dup=20)
    got = _as_dict(knn_search(index.repartition(5), queries, dim=8, metric=metric, payload=("title",)))
    assert got == _brute(x, ids, qs, ks, metric)


def test_blocks_and_partitions_do_not_change_results(spark):
    x, ids, qs, ks, index, queries = _random(spark, 200, 30, 6, seed=5, dup=10)
    one = _as_dict(knn_search(index.coalesce(1), queries, dim=6, payload=("title",)))
    blocked = _as_dict(knn_search(index.repartition(7), queries, dim=6, payload=("title",), request_bytes=2000))
    assert one == blocked == _brute(x, ids, qs, ks, COSINE)


def test_top_k_is_prefix_of_top_k_plus_one(spark):
    _, _, _, _, index, queries = _random(spark, 150, 10, 5, seed=9, dup=15)
    small = _as_dict(knn_search(index, queries.withColumn("k", F.lit(4)), dim=5, payload=()))
    large = _as_dict(knn_search(index, queries.withColumn("k", F.lit(5)), dim=5, payload=()))
    assert all(large[q][:4] == small[q] for q in small)


def test_exclude_same_id(spark):
    rows = [("a", "x", [1.0, 0.0]), ("b", "y", [1.0, 0.0]), ("c", "z", [0.0, 1.0])]
    index = spark.createDataFrame(rows, INDEX)
    queries = index.select(F.col("id").alias("query_id"), F.lit(2).alias("k"), "embedding")
    got = knn_search(index, queries, dim=2, payload=(), exclude_same_id=True).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["id"]) for r in got] == [("a", "b"), ("a", "c"), ("b", "a"), ("b", "c"), ("c", "a"), ("c", "b")]


def test_many_parts_and_blocks_of_requests_keep_results_exact(spark, monkeypatch):
    """Small parts, batches and request blocks, so that the score that later rows must reach counts."""
    import vecsift.operators.knn as knn

    monkeypatch.setattr(knn, "PART_ROWS", 150)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        x, ids, qs, ks, index, queries = _random(spark, 400, 15, 6, seed=13, dup=30)
        got = _as_dict(knn_search(index.repartition(6), queries, dim=6, max_k=12, payload=("title",), request_bytes=400))
        assert got == _brute(x, ids, qs, ks, COSINE)
        x, ids, qs, ks, index, queries = _random(spark, 300, 10, 5, seed=17)
        for metric in (L2, INNER_PRODUCT):
            got = _as_dict(knn_search(index.repartition(4), queries, dim=5, metric=metric, max_k=12, payload=("title",)))
            assert got == _brute(x, ids, qs, ks, metric)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_what_a_task_holds_does_not_grow_with_the_requests(spark, monkeypatch):
    import vecsift.operators.knn as knn

    held, meet = [], knn.meet
    monkeypatch.setattr(knn, "PART_ROWS", 100)
    monkeypatch.setattr(knn, "meet", lambda kept, *others: held.append(kept) or meet(kept, *others))
    x, ids, qs, ks, index, queries = _random(spark, 200, 400, 4, seed=29)
    assert _as_dict(knn_search(index, queries, dim=4, payload=())) == _brute(x, ids, qs, ks, COSINE)
    assert max(r["count"] for r in held[0].groupBy("_part").count().collect()) < 150


def test_a_task_scores_few_index_rows_at_once(spark, monkeypatch):
    import vecsift.operators.knn as knn

    score = knn._score

    def checked(asked, batches, **settings):
        def few():
            for batch in batches:
                assert batch.num_rows <= 50
                yield batch

        return score(asked, few(), **settings)

    monkeypatch.setattr(knn, "_STEP_ROWS", 50)
    monkeypatch.setattr(knn, "_score", checked)
    x, ids, qs, ks, index, queries = _random(spark, 300, 9, 4, seed=41)
    assert _as_dict(knn_search(index, queries, dim=4, payload=())) == _brute(x, ids, qs, ks, COSINE)


def test_every_part_is_a_task_of_its_own(spark):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from vecsift.operators.blocks import meet

    held, passing = (spark.range(600).select((F.col("id") % 12).alias("_part"), F.col("id").alias(name)) for name in ("a", "b"))

    def visit(rows, batches):
        yield rows.select(["_part"]).slice(0, 1)

    found = meet(held, passing, visit, T.StructType([T.StructField("_part", T.LongType())]), 12).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r["_part"] for r in found) == list(range(12))
    assert len({r["task"] for r in found}) == 12


def test_parts_and_shares_copy_few_rows():
    from vecsift.operators.knn import _parts_and_shares

    # Copies of index rows and requests, for tables that grow tenfold and then sixfold.
    copied = []
    for rows, requests in ((20_000, 9_500), (200_000, 95_000), (1_200_000, 570_000)):
        parts, shares = _parts_and_shares(rows, requests, 131_072)
        assert rows / parts <= 131_072
        copied.append(rows * shares + requests * parts)
    assert copied[1] < 1_600_000 and copied[1] <= 12 * copied[0] and copied[2] <= 7 * copied[1]


@pytest.mark.parametrize("metric", [COSINE, L2, INNER_PRODUCT])
def test_shortened_vectors_lose_no_hit(spark, monkeypatch, metric):
    import vecsift.operators.knn as knn

    monkeypatch.setattr(knn, "SHORTEN_FROM", 1)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        x, ids, qs, ks, index, queries = _random(spark, 400, 20, 12, seed=37, dup=30)
        assert _as_dict(knn_search(index, queries, dim=12, metric=metric, payload=())) == _brute(x, ids, qs, ks, metric)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_request_vectors_stay_on_the_executors(spark, monkeypatch):
    """No vector of a request is collected or broadcast, however many there are."""
    from pyspark.core.context import SparkContext
    from pyspark.sql import DataFrame

    def refuse(*_):
        raise AssertionError("a search must not gather its requests")

    _, _, _, _, index, queries = _random(spark, 60, 9, 4, seed=3)
    for owner, name in ((DataFrame, "toArrow"), (DataFrame, "toPandas"), (DataFrame, "collect"), (SparkContext, "broadcast")):
        monkeypatch.setattr(owner, name, refuse)
    found = knn_search(index, queries, dim=4, payload=("title",))
    assert found.count() > 0


def test_equal_query_vectors_are_answered_separately(spark):
    x, ids, qs, _, index, _ = _random(spark, 120, 3, 4, seed=21)
    vec = qs[0].tolist()
    rows = [(1, 3, vec), (2, 7, vec), (3, 1, qs[1].tolist()), (4, 7, vec)]
    queries = spark.createDataFrame(rows, QUERIES)
    got = _as_dict(knn_search(index, queries, dim=4, payload=()))
    brute = _brute(x, ids, np.asarray([r[2] for r in rows], dtype=np.float32), [r[1] for r in rows], COSINE)
    assert got == {r[0]: brute[i] for i, r in enumerate(rows)}


def test_no_usable_query_gives_no_rows(spark):
    _, _, _, _, index, _ = _random(spark, 50, 1, 3, seed=23)
    queries = spark.createDataFrame([(1, 5, [0.0, 0.0, 0.0]), (2, 5, [1.0, 0.0])], QUERIES)
    out = knn_search(index, queries, dim=3, payload=("title",))
    assert out.count() == 0
    assert out.columns == ["query_id", "rank", "id", "title", "similarity"]


def test_every_wanted_hit_is_returned(spark):
    index = spark.createDataFrame([(f"{i:03d}", [1.0, 0.01 * i]) for i in range(200)], "id string, embedding array<float>")
    asked = spark.createDataFrame([(1, 100, [1.0, 0.0])], "query_id bigint, k int, embedding array<float>")
    assert knn_search(index, asked, dim=2, payload=()).count() == 100


def test_long_vectors_rank_by_distance_and_product(spark):
    rows = [("far", [1_000_300.0, 0.0]), ("near", [1_000_001.0, 0.0]), ("back", [-1_000_000.0, 0.0]), ("behind", [-2_000_000.0, 0.0])]
    index = spark.createDataFrame(rows, "id string, embedding array<float>")
    asked = spark.createDataFrame([(1, 4, [1_000_000.0, 0.0])], "query_id bigint, k int, embedding array<float>")
    for metric, want in (("l2", ["near", "far", "back", "behind"]), ("inner_product", ["far", "near", "back", "behind"])):
        hits = knn_search(index, asked, dim=2, metric=metric, payload=()).orderBy("rank").collect()
        assert [r["id"] for r in hits] == want


def test_only_final_hits_are_joined_to_their_fields(spark):
    _, _, _, _, index, queries = _random(spark, 60, 9, 4, seed=3)
    plan = knn_search(index, queries, dim=4, payload=("title",))._jdf.queryExecution().optimizedPlan().toString()
    scored = [line for line in plan.splitlines() if "MapInArrow" in line]
    assert scored and not any("title" in line for line in scored)


def test_rows_that_share_an_id_keep_their_own_fields(spark):
    rows = [("a", "x", [1.0, 0.0]), ("a", "y", [1.0, 1.0]), ("a", "y", [1.0, 1.0])]
    queries = spark.createDataFrame([(1, 5, [1.0, 0.0])], QUERIES)
    got = knn_search(spark.createDataFrame(rows, INDEX), queries, dim=2, payload=("title",)).orderBy("rank").collect()
    assert [(r["rank"], r["title"]) for r in got] == [(1, "x"), (2, "y"), (3, "y")]


def test_fields_join_the_hits_of_every_request_last(spark):
    rows = [("a", "x", [1.0, 0.0]), ("b", None, [1.0, 0.1]), ("b", "y", [1.0, 0.1]), (None, "z", [1.0, 0.2]), ("c", "w", [0.0, 1.0])]
    asked = [(1, 2, [1.0, 0.0]), (2, 4, [1.0, 0.0]), (2, 4, [1.0, 0.0]), (None, 1, [1.0, 0.0]), (3, None, [1.0, 0.0]), (4, 1, None), (5, 1, [0.0, 2.0])]
    found = knn_search(spark.createDataFrame(rows, INDEX), spark.createDataFrame(asked, QUERIES), dim=2, payload=("title",))
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line]
    assert "_fields" in joins[0]  # so titles aren't shuffled again to meet the requests
    titles = {}
    for r in found.orderBy("query_id", "rank").collect():
        titles.setdefault(r["query_id"], []).append((r["rank"], r["title"]))
    assert titles[None] == [(1, "x")] and titles[5] == [(1, "w")]
    assert titles[1][0] == (1, "x") and titles[1][1] in [(2, None), (2, "y")]
    # The request that comes twice gets each of its hits twice.
    assert [rank for rank, _ in titles[2]] == [1, 1, 2, 2, 3, 3, 4, 4]
    assert sorted(str(title) for _, title in titles[2]) == ["None", "None", "x", "x", "y", "y", "z", "z"]
    assert set(titles) == {None, 1, 2, 5}
