"""Hidden stories, gaps that searches show, and search by passage. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from vecsift.functions.encoders import embed, hashing_encoder
from vecsift.plans.upkeep import fill_search_gaps, remove_hidden
from vecsift.sources.index_store import IndexStore, conform

ITEMS = (
    "id long, type int, by string, time timestamp_ntz, title string, url string, text string, score int, "
    "descendants int, parent long, dead boolean, fetched_at timestamp_ntz"
)
REQUESTS = "request_id long, query string, n int"


def _item(i, title, text=None, dead=None, day=1, kind=1):
    return (i, kind, "someone", None, title, None, text, None, None, None, dead, dt.datetime(2025, 1, day))


@pytest.fixture()
def store(spark, scratch):
    made, encoder = IndexStore(spark, scratch), hashing_encoder()
    for name in ("a", "b"):
        made.create(name, encoder.name, encoder.dim)
    rows = spark.createDataFrame([("1", "red apples"), ("2", "green pears"), ("9", "...")], "id string, document string")
    made.commit("a", conform(embed(rows, "document", encoder)))
    made.commit("b", made.read("a").where("id = '1'"))
    return made


def test_only_the_latest_capture_hides_a_story(spark, store):
    items = spark.createDataFrame(
        [_item(1, "x", dead=True), _item(1, "x", dead=None, day=2), _item(2, "y", dead=False), _item(2, None, dead=True, day=3), _item(7, "z", dead=True)], ITEMS
    )
    untouched = store.current("b")["version"]
    assert [tuple(r) for r in remove_hidden(store, ["a", "b"], items).collect()] == [("a", "2")]
    assert sorted(r.id for r in store.read("a").collect()) == ["1", "9"]
    assert store.current("b")["version"] == untouched
    assert remove_hidden(store, ["a", "b"], items).count() == 0


def test_gaps_are_filled_once(spark, store):
    items = spark.createDataFrame(
        [_item(1, "blue plums"), _item(3, "blue plums"), _item(4, "blue plums and more"), _item(5, "", text="blue plums"), _item(6, "?!"), _item(8, "blue plums", kind=2)],
        ITEMS,
    )
    requests = spark.createDataFrame([(1, "blue plums", 1), (2, "blue plums", 2), (3, " ", 5), (4, "red apples", 1), (5, "blue plums", 51)], REQUESTS)
    found = fill_search_gaps(store, "a", items, requests, hashing_encoder())
    assert sorted(tuple(r) for r in found.collect()) == [("3", "blue plums", 2, 1), ("4", "blue plums and more", 1, 2)]
    assert sorted(r.id for r in store.read("a").collect()) == ["1", "2", "3", "4", "9"]
    assert fill_search_gaps(store, "a", items, requests, hashing_encoder()).count() == 0
