"""Word-hashing encoder: laws, and agreement with an SQL statement of the rule."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from vecsift.functions.encoders import embed, even_batches, hash_texts, hashing_encoder

TEXTS = [
    "Hello world", "  hello   WORLD\n", "", "   \t", None, "naïve café ｆｕｌｌ ﬁ 日本語 42",
    "under_score é é 🚀 <p>markup &#x27;</p>",
]


def test_laws():
    v = hash_texts(TEXTS, 64)
    assert np.array_equal(v[0], v[1])
    assert not v[2].any() and not v[3].any()
    assert v.dtype == np.float32 and v.shape == (len(TEXTS), 64)


def test_udf_matches_sql_statement_of_the_rule(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "k int, t string")
    got = {r["k"]: r["embedding"] for r in embed(df, "t", hashing_encoder()).collect()}
    assert got[4] is None
    con = duckdb.connect()
    con.execute("CREATE TABLE t (k INTEGER, t VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", [(i, s) for i, s in enumerate(TEXTS) if s is not None])
    rows = con.execute(r"""
        WITH tok AS (SELECT k, unnest(regexp_extract_all(lower(t), '[\p{L}\p{N}]+')) AS w FROM t),
        h AS (SELECT k, CAST('0x' || substr(md5(w), 1, 8) AS BIGINT) AS h FROM tok)
        SELECT k, h % 64 AS slot, sum(CASE WHEN (h // 64) % 2 = 0 THEN 1 ELSE -1 END) AS v FROM h GROUP BY ALL
    """).fetchall()
    want = {i: [0.0] * 64 for i, s in enumerate(TEXTS) if s is not None}
    for k, slot, v in rows:
        want[k][slot] = float(v)
    assert {k: list(v) for k, v in got.items() if v is not None} == want


def test_model_is_loaded_once_per_worker_process(spark):
    from vecsift.functions.encoders import Encoder

    loads = spark.sparkContext.accumulator(0)

    def loader():
        loads.add(1)
        return lambda texts: hash_texts(texts, 8)

    enc = Encoder("load-counter", 8, loader, ("load-counter", 8))
    df = spark.range(0, 4000, numPartitions=16).selectExpr("cast(id as string) as t")
    for _ in range(3):
        embed(df, "t", enc).write.format("noop").mode("overwrite").save()
    # 48 tasks ran; each reused Python worker loads the model at most once.
    assert 1 <= loads.value <= spark.sparkContext.defaultParallelism + 4


def test_sentence_adapter_with_a_stub_model(monkeypatch):
    import sys
    import types

    from vecsift.functions.encoders import sentence_encoder

    class StubModel:
        # A made-up stand-in for a sentence-transformers model, for this test only.
        def __init__(self, name, device=None):
            self.name = name

        def encode(self, texts, batch_size, convert_to_numpy):
            return np.asarray([[len(t), 1.0, 0.0] for t in texts])

    stub = types.ModuleType("sentence_transformers")
    stub.SentenceTransformer = StubModel
    monkeypatch.setitem(sys.modules, "sentence_transformers", stub)
    encode = sentence_encoder("stub", "stub-model", 3).loader()
    out = encode(["ab", None])
    assert out.dtype == np.float32 and out.tolist() == [[2.0, 1.0, 0.0], [0.0, 1.0, 0.0]]
    wrong = sentence_encoder("stub", "stub-model", 4).loader()
    with pytest.raises(ValueError):
        wrong(["x"])


def test_batches_have_a_bounded_padded_size():
    lengths = [5, 900, 0, 40, 5000, 40, 7, 1000, 3] * 7
    batches = [b.tolist() for b in even_batches(lengths, 1000)]
    assert sorted(i for b in batches for i in b) == list(range(len(lengths)))
    assert all(len(b) == 1 or len(b) * max(lengths[i] for i in b) <= 1000 for b in batches)
    assert len(batches) < len(lengths) / 2
    assert list(even_batches([])) == []


def test_texts_of_any_length_keep_their_vectors(spark):
    texts = ["b " * 700_000, None, "one two", "", "c " * 900_000, "two"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").coalesce(1)
    got = {r.i: r.embedding for r in embed(rows, "text", hashing_encoder()).collect()}
    assert got[1] is None
    assert all(np.array_equal(got[i], hash_texts([t], 64)[0]) for i, t in enumerate(texts) if t is not None)
