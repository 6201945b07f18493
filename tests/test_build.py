"""Builds: cumulative and cleared, encoder checks, rejects and single encoding."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecsift.functions.encoders import Encoder, hash_texts, hashing_encoder
from vecsift.plans.build import build_index
from vecsift.sources.index_store import INDEX_SCHEMA, IndexRefused, IndexStore

ARCHIVE = (
    "id bigint, type int, by string, time timestamp_ntz, title string, url string, text string, "
    "score int, descendants int, parent bigint, dead boolean, fetched_at timestamp_ntz"
)
T0 = dt.datetime(2024, 5, 1)


def _items(spark):
    rows = [
        (1, 1, "ann", T0, "Alpha story", "https://a.test/1", "<p>body one</p>", 50, 3, None, None, T0),
        (2, 1, "bob", T0, "Beta story", None, None, 40, 1, None, None, T0),
        (3, 1, "cy", T0, " ", None, None, 30, 0, None, None, T0),  # document without words
        (4, 2, "dee", T0, None, None, "a comment", None, None, 1, None, T0),
    ]
    return spark.createDataFrame(rows, ARCHIVE)


def _counting_encoder(spark, dim=64):
    calls = spark.sparkContext.accumulator(0)

    def loader():
        def encode(texts):
            calls.add(len(texts))
            return hash_texts(texts, dim)

        return encode

    return Encoder("counting", dim, loader, ("counting", dim)), calls


def _store(spark, scratch, encoder_name="counting", dim=64):
    store = IndexStore(spark, scratch)
    store.create("s", encoder_name, dim)
    old = [("9", "kept", None, 1, None, None, 0, "old doc", [1.0] * dim), ("2", "old beta", None, 1, None, None, 0, "x", [1.0] * dim)]
    store.commit("s", spark.createDataFrame(old, INDEX_SCHEMA))
    return store


def _rows(df):
    return sorted((r["id"], r["title"], r["document"], tuple(r["embedding"])) for r in df.collect())


def test_cumulative_build_replaces_selected_and_keeps_others(spark, scratch):
    enc, calls = _counting_encoder(spark)
    store = _store(spark, scratch)
    result = build_index(store, "s", _items(spark), enc)
    got = {r["id"]: r["title"] for r in result.index.collect()}
    assert got == {"9": "kept", "2": "Beta story", "1": "Alpha story"}
    assert {(r["id"], r["reason"]) for r in result.rejects.collect()} == {("3", "zero_vector")}
    assert calls.value == 3  # each selected story encoded exactly once
    again = build_index(store, "s", _items(spark), enc)
    assert _rows(again.index) == _rows(result.index)
    assert again.embedded == 1  # only the refused story, which has no stored vector
    longer = _items(spark).withColumn("text", F.when(F.col("id") == 1, "another body").otherwise(F.col("text")))
    changed = build_index(store, "s", longer, enc)
    assert changed.embedded == 2
    vectors = {r["id"]: r["embedding"] for r in changed.index.collect()}
    assert np.array_equal(vectors["1"], hash_texts(["Alpha story | URL: https://a.test/1 | another body"], 64)[0])


def test_build_refuses_other_encoder(spark, scratch):
    store = _store(spark, scratch, encoder_name="text-encoder-small", dim=64)
    version = store.current("s")["version"]
    with pytest.raises(IndexRefused):
        build_index(store, "s", _items(spark), hashing_encoder())
    assert store.current("s")["version"] == version


def test_cleared_build_records_encoder_and_drops_old_rows(spark, scratch):
    store = _store(spark, scratch, encoder_name="text-encoder-small", dim=384)
    result = build_index(store, "s", _items(spark), hashing_encoder(), clear=True)
    assert {r["id"] for r in result.index.collect()} == {"1", "2"}
    assert store.encoder("s") == "word-hash-64" and store.dimension("s") == 64
    doc = {r["id"]: r["document"] for r in result.index.collect()}
    assert doc["1"] == "Alpha story | URL: https://a.test/1 | <p>body one</p>"
    vec = {r["id"]: np.asarray(r["embedding"]) for r in result.index.collect()}
    assert np.array_equal(vec["2"], hash_texts(["Beta story"], 64)[0])
