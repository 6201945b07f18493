"""Hybrid ranking and new-row cell assignment against brute-force versions."""

from __future__ import annotations

import math
import re

import numpy as np
from vecsift.operators.hybrid import hybrid_search

INDEX = "id string, title string, url string, score int, author string, time timestamp_ntz, comments int, document string, embedding array<float>"
ANSWERED = "query_id bigint, query string, k int, embedding array<float>"


def _tokens(text):
    return re.findall(r"[^\W_]+", text.lower())


def _brute(docs, vecs, queries):
    words = {i: set(_tokens(d)) for i, d in docs.items()}
    out = {}
    for qid, (text, k, qv) in queries.items():
        asked = set(_tokens(text))
        idf = {t: math.log(1 + (len(docs) + 1) / (sum(t in w for w in words.values()) + 0.5)) for t in asked}
        score = {}
        for i, v in vecs.items():
            similarity = (1 + np.dot(v, qv) / (np.linalg.norm(v) * np.linalg.norm(qv))) / 2
            score[i] = similarity + sum(idf[t] for t in asked & words[i]) / sum(idf.values())
        out[qid] = sorted(score, key=lambda i: (-round(score[i], 11), i))[:k]
    return out


def test_hybrid_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    words = ["alpha", "beta", "gamma", "delta", "omega", "kappa", "sigma", "tau"]
    docs, vecs, rows = {}, {}, []
    for i in range(60):
        doc = " ".join(rng.choice(words, size=rng.integers(2, 12)))
        vec = rng.normal(size=6).astype(np.float32)
        docs[f"d{i:02d}"], vecs[f"d{i:02d}"] = doc, vec.astype(np.float64)
        rows.append((f"d{i:02d}", "t", None, 1, "a", None, 0, doc, vec.tolist()))
    index = spark.createDataFrame(rows, INDEX)
    queries = {}
    for q in range(8):
        qv = rng.normal(size=6).astype(np.float32)
        queries[q] = (" ".join(rng.choice(words, size=3)), int(rng.integers(1, 9)), qv.astype(np.float64))
    answered = spark.createDataFrame([(q, t, k, v.tolist()) for q, (t, k, v) in queries.items()], ANSWERED)
    got = {}
    for r in hybrid_search(index, answered, dim=6).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["id"])
    assert got == _brute(docs, vecs, queries)


def test_a_story_that_matches_only_by_its_words_is_found(spark):
    rows = [(f"d{i:03d}", "t", None, 1, "a", None, 0, "common words", [1.0, 0.01 * i]) for i in range(150)]
    rows.append(("rare", "t", None, 1, "a", None, 0, "a zebra", [-1.0, 0.2]))
    asked = spark.createDataFrame([(1, "zebra", 1, [1.0, 0.0])], ANSWERED)
    assert [r["id"] for r in hybrid_search(spark.createDataFrame(rows, INDEX), asked, dim=2).collect()] == ["rare"]


def test_requests_are_not_gathered(spark, monkeypatch):
    from pyspark.core.context import SparkContext
    from pyspark.sql import DataFrame

    def refuse(*_):
        raise AssertionError("a search must not gather its requests")

    index = spark.createDataFrame([("a", "t", None, 1, "a", None, 0, "a zebra", [1.0, 0.2])], INDEX)
    asked = spark.createDataFrame([(1, "zebra", 1, [1.0, 0.0]), (2, "...", 1, [1.0, 0.0])], ANSWERED)
    for owner, name in ((DataFrame, "toArrow"), (DataFrame, "collect"), (SparkContext, "broadcast")):
        monkeypatch.setattr(owner, name, refuse)
    assert hybrid_search(index, asked, dim=2).count() == 2
