from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.brute import near_groups
from vecsift.llm.jaccard_join import drop_near_duplicates
from vecsift.llm.mixing import mix_sources, take_mix

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string, row string, copies string, n string"


def _rows(*texts):
    return [(i, t, "en", s, None, "x", "y", None, "z") for i, t, s in texts]


def test_stages_hand_on_documents(spark, sf001, sample):
    documents, kept = sample, sample.count()
    for name, function in corpus_pipeline.STAGES[:-1]:
        documents = function(spark, documents, sf001).cache()
        assert documents.columns == sample.columns
        assert 0 < documents.count()
        if name != "mixing sources to target weights":
            assert documents.count() < kept
            kept = documents.count()
    shards = corpus_pipeline.STAGES[-1][1](spark, documents, sf001)
    assert shards.count() == documents.count()


def test_run_over_the_documents_table(spark, data_root):
    assert corpus_pipeline.run(spark, f"{data_root}/sf0.001").count() > 0


def test_one_row_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = _rows(
        (1, long, "a"), (2, long + " more", "a"), (2, "a text of its own under a repeated id", "a"), (1, "another text under the first id", "b"),
        (3, "this row occurs three times in the table", "a"), (3, "this row occurs three times in the table", "a"),
        (3, "this row occurs three times in the table", "a"), (None, long, None), (4, None, "a"), (4, None, "a"), (5, "", "a"), (None, "no id but words", "a"),
    )
    documents = spark.createDataFrame(rows, SCHEMA)
    got = drop_near_duplicates(documents)
    assert got.columns == documents.columns
    want = [r for i, r in enumerate(rows) if i not in (1, 5, 6, 7)]
    assert Counter(tuple(r) for r in got.collect()) == Counter(want)


def test_one_document_of_each_group_as_by_all_pairs(odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.where("doc_id < 9000").collect()]
    want = sorted(i for i, n, component in near_groups(rows) if i == component or not n)
    assert sorted(r.doc_id for r in drop_near_duplicates(odd_documents.where("doc_id < 9000")).select("doc_id").collect()) == want


def test_equal_rows_enter_the_mix_as_often_as_decided(spark):
    rows = _rows(*[(7, "five equal rows", "a")] * 5, (7, "five equal rows", "b"), (8, "one more row here", "a"), (9, None, "a"), (None, "x y", None))
    documents = spark.createDataFrame(rows, SCHEMA)
    decided = mix_sources(documents)
    want = Counter()
    for r in decided.collect():
        want[r.id, r.source] += r.copies
    got = take_mix(documents, decided)
    assert got.columns == documents.columns
    assert Counter((r.doc_id, r.source) for r in got.collect()) == +want


@pytest.mark.parametrize("labels", [[], [(1, 1), (None, 0)], [(i, i % 2) for i in range(60)]])
def test_stages_on_odd_rows(spark, odd_documents, tmp_path, labels):
    """Without labels of both kinds the first stage keeps everything; repeated rows and ids, nulls and clashing names pass all stages."""
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "a passage that no document holds at all, word by word")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    documents = odd_documents.withColumnsRenamed({"_id": "label", "document": "features"})
    good = corpus_pipeline.keep_good(spark, documents, str(tmp_path))
    assert good.columns == documents.columns
    if len(labels) < 60:
        assert good.count() == documents.count()
        good.write.parquet(f"{tmp_path}/documents.parquet")
        assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_no_documents(spark, no_documents, tmp_path):
    for name, schema in (("labels", "doc_id long, quality int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
