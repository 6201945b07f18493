"""Text expressions: document parts, query trimming, links and percentages."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from vecsift.functions.text import display_url, permalink, join_words, search_content, similarity_pct, trim_query

PREFIX = "https://forum.example/item?id="


def test_search_content_skips_null_and_empty(spark):
    rows = [("T", "u", "b"), ("T", "", None), ("T", None, "b"), (None, "u", ""), (" ", None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "title string, url string, text string")
    got = [r[0] for r in df.select(search_content("title", "url", "text")).collect()]
    assert got == ["T | URL: u | b", "T", "T | b", "URL: u", " ", ""]


def test_join_words(spark):
    rows = spark.createDataFrame([(["new", "rust", "tools"],), ([],)], "w array<string>")
    assert [r[0] for r in rows.select(join_words("w")).collect()] == ["new rust tools", ""]


def test_trim_query(spark):
    rows = [(" a b ",), ("\t\na\n",), (" ",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "q string").select(trim_query("q")).collect()]
    assert got == ["a b", "a", "", "", None]


def test_links(spark):
    rows = [("0042", None), ("7", ""), ("8", "   "), ("9", "https://x.test/")]
    df = spark.createDataFrame(rows, "id string, url string")
    got = df.select(permalink("id", PREFIX).alias("p"), display_url("url", "id", PREFIX).alias("d")).collect()
    assert [r["p"] for r in got] == [PREFIX + "0042", PREFIX + "7", PREFIX + "8", PREFIX + "9"]
    assert [r["d"] for r in got] == [PREFIX + "0042", PREFIX + "7", "   ", "https://x.test/"]


def _python_pct(x: float) -> str:
    return str(Decimal(x * 100).quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN))


def test_similarity_pct_rounds_exact_binary_value(spark):
    values = [i / 10000 for i in range(0, 10001)] + [0.8535, 0.5, 1.0, 0.123449999, 0.00049]
    df = spark.createDataFrame([(v,) for v in values], "s double")
    got = [r[0] for r in df.select(similarity_pct("s")).collect()]
    assert got == [_python_pct(v) for v in values]
    assert got[-3] == "100.0"
