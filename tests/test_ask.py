from __future__ import annotations

import numpy as np
import pytest
from vecsift.plans.copy import copy_store
from vecsift.sources.index_store import IndexStore

FIELDS = "id string, title string, url string, score int, author string, time timestamp_ntz, comments int, document string"


def test_a_moved_store_keeps_documents_without_text(spark, scratch):
    old, new = IndexStore(spark, f"{scratch}/old"), IndexStore(spark, f"{scratch}/new")
    old.create("notes", "own", 2)
    rows = [("1", None, None, None, None, None, None, None, [1.0, 0.0]), ("2", None, None, None, None, None, None, "x", [0.0, 0.0])]
    old.commit("notes", spark.createDataFrame(rows, FIELDS + ", embedding array<float>"), old.definition("notes"), meta={})
    report = copy_store(old, new).first()
    assert (report["source_count"], report["success_count"], report["error_count"], report["final_count"]) == (2, 1, 1, 1)
    assert [r["id"] for r in new.read("notes").collect()] == ["1"]
