"""Feeds into an index, a change of encoder, refreshed counts and discussion threads. All rows are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from vecsift.functions.encoders import hashing_encoder, piece_encoder, split_word
from vecsift.plans.build import add_stories, reembed_index, refresh_counts
from vecsift.sources.index_store import IndexRefused, IndexStore


@pytest.fixture()
def store(spark, scratch):
    made = IndexStore(spark, scratch)
    encoder = hashing_encoder()
    made.create("s", encoder.name, encoder.dim)
    return made


def _rows(index, *columns):
    return {r["id"]: tuple(r[c] for c in columns) for r in index.collect()}


def test_absent_fields_get_defaults_and_sent_nulls_stay(spark, store):
    feed = spark.createDataFrame([(1, "one word", None), (2, "", "x"), (None, "lost", "x"), (3, None, "x")], "id long, body string, title string")
    result = add_stories(store, "s", feed, hashing_encoder(), text="body")
    assert _rows(result.index, "title", "url", "score", "author", "time", "comments", "document") == {
        "1": (None, "", 0, "", None, 0, "one word")
    }
    assert {(r["id"], r["reason"]) for r in result.rejects.collect()} == {
        ("2", "zero_vector"), (None, "null_id"), ("3", "null_document")
    }


@pytest.mark.parametrize(
    ("kind", "sent", "bad"),
    [("long", 86400, None), ("double", 86400.0, None), ("string", "1970-01-02T01:00:00+01:00", "NaT"), ("timestamp_ntz", dt.datetime(1970, 1, 2), None)],
)
def test_times_of_any_type(spark, store, kind, sent, bad):
    feed = spark.createDataFrame([("a", "text", sent), ("b", "text", bad)], f"id string, document string, time {kind}")
    rows = _rows(add_stories(store, "s", feed, hashing_encoder()).index, "time")
    assert rows["a"] == (dt.datetime(1970, 1, 2),)
    assert ("b" in rows) == (bad is None)


def test_last_accepted_row_of_an_id_is_stored_whole(spark, store):
    feed = spark.createDataFrame(
        [(1, "a", "old", "text"), (2, "a", None, "newer text"), (3, "a", "refused", "")],
        "seq long, id string, title string, document string",
    )
    assert _rows(add_stories(store, "s", feed, hashing_encoder(), order="seq").index, "title", "document") == {"a": (None, "newer text")}


def test_without_an_order_the_largest_text_is_stored(spark, store):
    feed = spark.createDataFrame([("a", "b", "x"), ("a", "c", None), ("a", "", "z"), ("d", "a", "y")], "id string, body string, title string")
    result = add_stories(store, "s", feed, hashing_encoder(), text="body")
    assert _rows(result.index, "title", "document") == {"a": (None, "c"), "d": ("y", "a")}
    assert (result.accepted, result.rejected) == (3, 1)


def test_words_split_into_the_longest_pieces():
    pieces = {p: i for i, p in enumerate(["a", "ab", "##c", "##cd", "##a"])}
    assert split_word("abcd", pieces, 4) == [1, 3]
    assert split_word("aca", pieces, 4) == [0, 2, 4]
    assert split_word("abx", pieces, 4) == [] and split_word("cd", pieces, 4) == []


def test_a_new_encoder_replaces_vectors_and_definition_together(spark, store):
    add_stories(store, "s", spark.createDataFrame([("1", "AB b"), ("2", "b ab"), ("3", "zz")], "id string, document string"), hashing_encoder())
    pieces = spark.createDataFrame([("a", [3.0, 0.0]), ("##b", [0.0, 3.0]), ("b", [0.0, 1.0])], "piece string, vector array<float>")
    result = reembed_index(store, "s", piece_encoder("pieces", pieces))
    vectors = _rows(result.index, "embedding")
    assert set(vectors) == {"1", "2"} and vectors["1"] == vectors["2"]
    assert np.allclose(vectors["1"][0], [0.6, 0.8])
    assert [(r["id"], r["reason"]) for r in result.rejects.collect()] == [("3", "zero_vector")]
    assert (store.encoder("s"), store.dimension("s")) == ("pieces", 2)
    with pytest.raises(IndexRefused):
        store.check_encoder("s", hashing_encoder().name, hashing_encoder().dim)


def test_counts_follow_the_latest_capture(spark, store):
    add_stories(store, "s", spark.createDataFrame([("1", "x", 5), ("2", "y", 6), ("03", "z", 7)], "id string, document string, score int"), hashing_encoder())
    day = dt.datetime(2024, 1, 1)
    items = spark.createDataFrame(
        [(1, 9, 1, day), (1, None, 2, day + dt.timedelta(1)), (3, 1, 1, day)], "id long, score int, descendants int, fetched_at timestamp_ntz"
    )
    want = {"1": (None, 2), "2": (6, 0), "03": (7, 0)}
    assert _rows(refresh_counts(store, "s", items), "score", "comments") == want
    assert _rows(refresh_counts(store, "s", items), "score", "comments") == want
