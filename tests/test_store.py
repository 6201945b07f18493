"""Versioned index store: upserts, writes, copies, clears and creation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vecsift.plans.build import apply_writes
from vecsift.plans.copy import APPEND, ERROR, RECREATE, copy_index
from vecsift.sources.definitions import new_definition
from vecsift.sources.index_store import INDEX_SCHEMA, IndexRefused, IndexStore

DIM = 2
WRITES = (
    "seq bigint, batch_id bigint, id string, title string, url string, score int, author string, "
    "time_raw string, comments int, document string, embedding array<float>"
)


def _rows(spark, pairs):
    rows = [(i, t, None, 1, None, None, 0, f"doc {t}", [1.0, float(n)]) for n, (i, t) in enumerate(pairs)]
    return spark.createDataFrame(rows, INDEX_SCHEMA)


def _titles(df):
    return {r["id"]: r["title"] for r in df.collect()}


@pytest.fixture()
def store(spark, scratch):
    s = IndexStore(spark, scratch)
    s.create("dest", "enc", DIM)
    s.commit("dest", _rows(spark, [("1", "a"), ("2", "b")]))
    return s


def _write(seq, batch, i, title, emb, time_raw="0", document="d"):
    return (seq, batch, i, title, None, 1, None, time_raw, 0, document, emb)


def test_writes_last_valid_wins_and_rerun_applies_nothing(spark, store):
    writes = spark.createDataFrame([
        _write(1, 1, "2", "c", [1.0, 0.0]),
        _write(2, 1, "3", "d", [1.0, 0.0]),
        _write(3, 2, "3", "e", [0.0, 1.0]),
        _write(4, 2, "1", "bad", [0.0, 0.0]),
        _write(5, 2, "2", "late but bad time", [1.0, 0.0], time_raw="NaT"),
    ], WRITES)
    result = apply_writes(store, "dest", writes)
    assert _titles(result.index) == {"1": "a", "2": "c", "3": "e"}
    assert {(r["seq"], r["reason"]) for r in result.rejects.collect()} == {(4, "zero_vector"), (5, "bad_time")}
    again = apply_writes(store, "dest", writes)
    assert again.applied_batches == 0
    assert _titles(again.index) == {"1": "a", "2": "c", "3": "e"}


def test_empty_or_bad_update_changes_nothing(spark, store):
    nothing = spark.createDataFrame([], WRITES)
    assert _titles(apply_writes(store, "dest", nothing).index) == {"1": "a", "2": "b"}
    bad = spark.createDataFrame([_write(1, 1, "2", "x", [1.0])], WRITES)
    assert _titles(apply_writes(store, "dest", bad).index) == {"1": "a", "2": "b"}


def test_copy_modes(spark, store):
    store.create("src", "enc", DIM)
    store.commit("src", _rows(spark, [("2", "x"), ("3", "y")]))
    report = copy_index(store, "src", "dest", APPEND).report
    assert _titles(store.read("dest")) == {"1": "a", "2": "x", "3": "y"}
    assert (report.source_count, report.success_count, report.error_count, report.final_count) == (2, 2, 0, 3)
    store.commit("dest", _rows(spark, [("1", "a"), ("2", "b")]))
    report = copy_index(store, "src", "dest", RECREATE).report
    assert _titles(store.read("dest")) == {"2": "x", "3": "y"}
    assert (report.source_count, report.success_count, report.error_count, report.final_count) == (2, 2, 0, 2)


def test_copy_refusals_leave_destination_unchanged(spark, store):
    store.create("src", "enc", DIM)
    store.commit("src", _rows(spark, [("2", "x")]))
    store.create("other", "other-encoder", DIM)
    store.commit("other", _rows(spark, [("9", "z")]))
    with pytest.raises(IndexRefused):
        copy_index(store, "src", "dest", ERROR)
    with pytest.raises(IndexRefused):
        copy_index(store, "missing", "dest", APPEND)
    with pytest.raises(IndexRefused):
        copy_index(store, "other", "dest", APPEND)
    assert _titles(store.read("dest")) == {"1": "a", "2": "b"}


def test_copy_counts_failed_rows(spark, store):
    rows = [("5", "ok", None, 1, None, None, 0, "d", [1.0, 0.0]), ("6", "zero", None, 1, None, None, 0, "d", [0.0, 0.0]),
            ("7", "nodoc", None, 1, None, None, 0, None, [1.0, 0.0])]
    store.create("src", "enc", DIM)
    store.commit("src", spark.createDataFrame(rows, INDEX_SCHEMA))
    r = copy_index(store, "src", "dest", APPEND).report
    assert (r.source_count, r.success_count, r.error_count, r.final_count) == (3, 1, 2, 3)


def test_clear_keeps_definition_and_readers_see_old_rows_until_commit(spark, store):
    before = store.read("dest")
    definition = store.definition("dest")
    store.clear("dest")
    assert store.read("dest").count() == 0
    assert store.read("dest").schema == INDEX_SCHEMA
    assert store.definition("dest") == definition
    assert before.count() == 2  # a reader holding the old version still sees its rows
    store.clear("dest")
    assert store.read("dest").count() == 0


def test_definitions_table(spark, store):
    store.create("other", "enc2", 8)
    rows = {(r["index_name"], r["setting"]): r["value"] for r in store.definitions().collect()}
    assert rows[("dest", "mappings._meta.encoder")] == "enc"
    assert rows[("other", "mappings.properties.embedding.dimension")] == "8"


def test_create_leaves_existing_index_untouched(spark, store):
    assert store.create("dest", "enc", DIM) is False
    assert _titles(store.read("dest")) == {"1": "a", "2": "b"}
    assert store.create("fresh", "enc", 384) is True
    assert store.read("fresh").count() == 0
    assert store.encoder("fresh") == "enc" and store.dimension("fresh") == 384
    assert store.definition("fresh") == new_definition("enc", 384)


def test_upsert_is_idempotent(spark, store):
    from vecsift.operators.upsert import upsert

    new = _rows(spark, [("2", "c"), ("3", "d")])
    once = upsert(store.read("dest"), new, "id")
    twice = upsert(once, new, "id")
    assert _titles(once) == _titles(twice) == {"1": "a", "2": "c", "3": "d"}
    old_v = store.read("dest").withColumn("v", F.when(F.col("id") == "1", F.lit(None)).otherwise(F.lit(5)))
    new_v = _rows(spark, [("1", "x"), ("2", "c"), ("3", "d")]).withColumn("v", F.lit(3))
    merged = upsert(old_v, new_v, "id", newer="v")
    assert _titles(merged) == {"1": "x", "2": "b", "3": "d"}
    tie = upsert(old_v, new_v.withColumn("v", F.lit(5)), "id", newer="v")
    assert _titles(tie) == {"1": "x", "2": "c", "3": "d"}


def test_upserts_follow_each_other(spark, store):
    store.upsert("dest", _rows(spark, [("2", "c"), ("3", "d")]))
    store.upsert("dest", _rows(spark, [("3", "e")]))
    assert _titles(store.read("dest")) == {"1": "a", "2": "c", "3": "e"}
    store.upsert("dest", _rows(spark, [("4", "f")]))
    assert _titles(store.read("dest")) == {"1": "a", "2": "c", "3": "e", "4": "f"}


def test_an_empty_index_takes_new_rows_without_a_copy_between(spark, store, monkeypatch):
    import vecsift.sources.index_store as index_store

    copies, write_once = [], index_store.write_once
    monkeypatch.setattr(index_store, "write_once", lambda df, label: copies.append(label) or write_once(df, label))
    store.create("fresh", "enc", DIM)
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(title):
        computed.add(1)
        return title

    rows = _rows(spark, [("1", "a"), ("2", "b"), (None, "c")])
    store.upsert("fresh", rows.withColumn("title", counted.asNondeterministic()("title")))
    assert _titles(store.read("fresh")) == {"1": "a", "2": "b", None: "c"}
    assert computed.value == 3 and copies == []
    store.upsert("fresh", _rows(spark, [("2", "d")]))
    assert _titles(store.read("fresh")) == {"1": "a", "2": "d", None: "c"}
    assert copies == ["new-rows", "new-keys"]


def test_stored_rows_stay_in_place_for_few_but_wide_new_ones(spark, store, monkeypatch):
    plans, commit = [], IndexStore.commit
    monkeypatch.setattr(
        IndexStore, "commit", lambda self, name, rows, *args, **named: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or commit(self, name, rows, *args, **named)
    )
    long_text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(100)), lambda i: F.sha2(F.concat("id", i.cast("string")), 256)))
    new = _rows(spark, [(str(i), "new") for i in range(2, 52)]).withColumn("document", long_text)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        store.upsert("dest", new)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
    assert store.read("dest").count() == 51 and _titles(store.read("dest"))["1"] == "a"


def test_rows_without_a_repeated_key_are_not_moved(spark):
    from vecsift.operators.upsert import latest_per_key

    once = _rows(spark, [("1", "a"), ("2", "b"), (None, "c")])
    latest = latest_per_key(once, "id", ["title"], count_first=True)
    assert "Exchange" not in latest._jdf.queryExecution().executedPlan().toString()
    assert latest.columns == latest_per_key(once, "id", ["title"]).columns and _titles(latest) == {"1": "a", "2": "b", None: "c"}
    assert latest_per_key(once.limit(0), "id", ["title"], count_first=True).count() == 0
    repeated = _rows(spark, [("1", "b"), ("1", "c"), ("1", "a"), (None, "x"), (None, "y"), ("2", None)])
    assert _titles(latest_per_key(repeated, "id", ["title"], count_first=True)) == {"1": "c", None: "y", "2": None}


def test_upserts_respect_the_version_column(spark, scratch):
    s = IndexStore(spark, scratch)
    s.create("v", "enc", DIM)
    base = _rows(spark, [("1", "a"), ("2", "b")]).withColumn("v", F.lit(5))
    s.commit("v", base)
    s.upsert("v", _rows(spark, [("1", "late"), ("3", "new")]).withColumn("v", F.lit(3)), newer="v")
    s.upsert("v", _rows(spark, [("2", "newer"), ("3", "older")]).withColumn("v", F.when(F.col("id") == "2", 9).otherwise(1)), newer="v")
    assert _titles(s.read("v")) == {"1": "a", "2": "newer", "3": "new"}


def test_recreate_clones_the_definition_without_instance_settings(spark, store):
    source_def = new_definition("enc", DIM)
    source_def.update({"index.knn": "true", "index.uuid": "u-1", "index.creation_date": "1", "index.version.created": "9",
                       "index.routing.allocation.include._tier_preference": "x", "index.blocks.read_only": "false",
                       "index.provided_name": "src", "index.number_of_replicas": "1", "index.max_result_window": "5"})
    store.create("src", "enc", DIM, definition=source_def)
    store.commit("src", _rows(spark, [("7", "z")]))
    copy_index(store, "src", "dest", RECREATE)
    cloned = store.definition("dest")
    assert not [k for k in cloned if k.startswith(("index.uuid", "index.creation_date", "index.version.",
                                                   "index.routing.", "index.blocks.", "index.provided_name",
                                                   "index.number_of_replicas", "index.max_result_window"))]
    assert cloned["mappings._meta.encoder"] == "enc" and cloned["index.knn"] == "true"
    assert _titles(store.read("dest")) == {"7": "z"}


def test_copy_between_two_stores(spark, store, scratch):
    target = IndexStore(spark, f"{scratch}/other")
    assert copy_index(store, "dest", "dest", ERROR, target).report.final_count == 2
    assert copy_index(store, "dest", "dest", APPEND, target).report.final_count == 2
    assert copy_index(store, "dest", "dest", RECREATE, target).report.final_count == 2
    assert _titles(target.read("dest")) == {"1": "a", "2": "b"}


def test_new_rows_may_lack_fields_and_follow_different_rules(spark, store):
    store.commit("dest", store.read("dest").withColumn("v", F.lit(5)))
    store.upsert("dest", _rows(spark, [("1", "plain")]))
    store.upsert("dest", _rows(spark, [("2", "late")]).withColumn("v", F.lit(3)), newer="v")
    assert _titles(store.read("dest")) == {"1": "plain", "2": "b"}


def test_clear_forgets_what_was_applied(spark, store):
    store.commit("dest", store.read("dest"), meta={"applied_batch_id": 7})
    store.clear("dest")
    assert store.meta("dest") == {}


def test_a_version_is_never_committed_twice(spark, store):
    from vecsift.sources import fs

    path = f"{store.root}/dest/_versions/99999999.json"
    fs.write_text_new(spark, path, "first")
    with pytest.raises(Exception):
        fs.write_text_new(spark, path, "second")
    assert fs.read_text(spark, path) == "first"
