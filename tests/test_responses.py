"""Responses, JSON text, display lines and JSON-lines export."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import AnalysisException

from vecsift.operators.responses import display_lines, export_json_lines, read_json_lines, responses, with_json

HITS = (
    "query_id bigint, rank bigint, id string, title string, url string, score int, author string, "
    "time string, comments int, similarity double"
)
PREFIX = "https://forum.example/item?id="


def _hits(spark):
    rows = [
        (1, 2, "20", None, "", None, None, None, None, 0.25),
        (1, 1, "10", "Ünïcode 🚀", "https://x.test/a", 5, "ann", "2024-01-02T03:04:05", 7, 0.75),
        (2, 1, "30", "t", None, 1, "bob", "2024-01-02T03:04:05.000001", 0, 0.5),
    ]
    return spark.createDataFrame(rows, HITS)


def _answered(spark):
    # Request 3 is answered but has no hits (an index with no usable rows).
    return spark.createDataFrame([(1, "first query"), (2, "second"), (3, "third")], "query_id bigint, query string")


def test_responses_order_fill_and_count(spark):
    got = {r["query_id"]: r for r in with_json(responses(_hits(spark), _answered(spark))).collect()}
    first = got[1]
    assert [h["id"] for h in first["results"]] == ["10", "20"]
    assert first["results"][1]["title"] == "" and first["results"][1]["url"] == ""
    assert first["results"][1]["score"] == 0 and first["results"][1]["comments"] == 0
    assert first["results"][1]["time"] is None
    assert first["total_results"] == 2
    assert got[3]["results"] == [] and got[3]["total_results"] == 0
    body = json.loads(first["json"])
    assert set(body) == {"query", "results", "total_results"}
    assert body["results"][0]["title"] == "Ünïcode 🚀" and body["results"][1]["time"] is None


def test_display_lines(spark):
    got = {(r["query_id"], r["rank"]): r for r in display_lines(_hits(spark), PREFIX).collect()}
    assert got[(1, 1)]["link"] == "https://x.test/a" and got[(1, 1)]["similarity_pct"] == "75.0"
    assert got[(1, 2)]["link"] == PREFIX + "20" and got[(1, 2)]["title"] == ""
    assert got[(2, 1)]["discussion"] == PREFIX + "30"


def test_export_round_trip_and_refuses_existing_folder(spark, scratch):
    resp = responses(_hits(spark), _answered(spark))
    out = os.path.join(scratch, "export")
    export_json_lines(resp, out)
    back = {r["query_id"]: r for r in read_json_lines(spark, out).collect()}
    want = {r["query_id"]: r for r in resp.collect()}
    assert back == want
    with pytest.raises(AnalysisException):
        export_json_lines(resp, out)
