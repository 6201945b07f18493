from __future__ import annotations

import numpy as np
import pytest

from vecsift.llm import jobs
from vecsift.llm.whitening import whiten


def _whole_numbers(vectors):
    return np.floor(1024 * np.array(vectors, dtype=np.float64)).astype(np.int64) + 100_000


def _check(rows, vectors, k):
    """Compare with a plain decomposition; an axis may point either way."""
    x = _whole_numbers(vectors)
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ axes / np.sqrt(values))[:, ::-1][:, :k]
    got = np.array([[r.whitened for r in rows[i * k : (i + 1) * k]] for i in range(n)])
    turned = want * np.sign((want * got).sum(axis=0))
    np.testing.assert_allclose(got, turned, atol=1e-8)
    assert [r.deviation for r in rows[::k]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    np.testing.assert_allclose([r.explained for r in rows[:k]], (values[::-1] / values.sum())[:k], rtol=1e-9)
    assert {r.n for r in rows} == {n} and rows[0].identity_error < 1e-9


def test_whitened_embeddings_match_a_plain_decomposition(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(700, 12)) * np.linspace(0.5, 3, 12)).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [(900, None, ""), (901, [1.0, None] + [0.0] * 10, ""), (902, [float("nan")] * 12, ""), (903, [float("inf")] + [0.0] * 11, "")]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, whitened string").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.whitened_embeddings(spark, str(tmp_path)).orderBy("vec_id", "component").collect()
    assert len(got) == 700 * 8
    _check(got, vectors, 8)


def test_whitening_of_odd_tables(spark):
    schema = "id long, vector array<double>, row string, index string, given string"
    empty, fit = whiten(spark.createDataFrame([], schema))
    assert empty.count() == 0 and fit.n == 0
    one = (1, [1.0, 2.0], None, None, None)
    equal, fit = whiten(spark.createDataFrame([one, one], schema))
    assert [(r.id, r.whitened) for r in equal.collect()] == [(1, []), (1, [])] and fit.sums == [2.0, 4.0]
    # Vectors on a line have one axis; a vector of another length is left out.
    line = [(i, [float(i), 2.0 * i], None, "x", None) for i in range(5)] + [(9, [1.0], None, None, None)]
    found, _ = whiten(spark.createDataFrame(line, schema), block_rows=2)
    rows = sorted(found.collect())
    assert [r.id for r in rows] == list(range(5)) and rows[0]["index"] == "x"
    values = np.array([r.whitened for r in rows])
    assert values.shape == (5, 1) and rows[0].explained == [pytest.approx(1)]
    np.testing.assert_allclose(np.abs(values[:, 0]), np.abs(np.arange(5) - 2) / np.sqrt(2), atol=1e-12)
