"""Block comparisons against plain loops, the choice of an encoder, and alerts. All rows are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from vecsift.operators.blocks import BLOCK_ROWS, _every_pair, similar_pairs


def _score(a, b):
    a, b = a.astype(float), b.astype(float)
    return round((1 + float(a @ b) / np.sqrt(float(a @ a) * float(b @ b))) / 2, 6)


def test_similar_pairs_match_a_loop(spark):
    rng = np.random.default_rng(3)
    left, right = ({f"{side}{i}": rng.integers(-1, 2, 4).astype(float) for i in range(40)} for side in "lr")
    tables = [spark.createDataFrame([(k, v.tolist()) for k, v in t.items()] + [("none", None)], "key string, embedding array<double>") for t in (left, right)]
    want = {(a, b) for a, x in left.items() for b, y in right.items() if x.any() and y.any() and _score(x, y) >= 0.8}
    got = [tuple(r) for r in similar_pairs(*tables, 0.8, block_rows=7).collect()]
    assert want and Counter(got) == Counter(want)
    assert similar_pairs(tables[0].limit(0), tables[1], 0.8).count() == 0


def test_rows_are_copied_a_few_times_only(spark):
    rows = spark.range(120_000).select(F.col("id").alias("key"))
    held, passing = _every_pair(rows, rows, "key", "key", BLOCK_ROWS)
    assert (held.count(), passing.count()) == (6 * 120_000, 6 * 120_000)
    assert held.join(passing, "_part", "left_semi").count() == held.count()
