from __future__ import annotations

import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.llm import brute
from vecsift.llm.decontaminate import find_benchmark
from vecsift.llm.jobs import URL_RULES, held_out, languages, quality_scores
from vecsift.llm.language import fit_languages, identify_languages
from vecsift.llm.quality import fit_quality, score_quality
from vecsift.llm.url_filter import build_matcher, find_terms, judge_urls


def _hits(found):
    return sorted(
        (r.document.doc_id, r.found.n_words, r.found.n_hit, r.found["items"]) for r in found.collect()
    )


@pytest.mark.parametrize("part_bytes", [1 << 24, 400])
def test_benchmark_search_matches_every_position(spark, odd_documents, no_documents, part_bytes):
    rng = random.Random(1)
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    items = [(0, None), (1, ""), (2, "ONE"), (3, "x x x"), (4, "one two, three!"), (4, "one two, three!")]
    for i in range(5, 25):
        words = (rng.choice(rows[:120])[1] or "").replace("\n", " ").split(" ")
        at = rng.randrange(len(words))
        items.append((i, " ".join(words[at : at + rng.randint(1, 25)])))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((i, *brute.benchmark_hits(t, items)) for i, t in rows)
    assert _hits(find_benchmark(odd_documents, benchmark, part_bytes=part_bytes)) == want
    assert find_benchmark(no_documents, benchmark).count() == 0
    assert all(n == 0 for _, _, n, _ in _hits(find_benchmark(odd_documents, benchmark.limit(0))))


def test_benchmark_search_on_the_test_tables(spark, sf001, sample):
    from vecsift.sources.tables import read_table

    benchmark = read_table(spark, sf001, "benchmark")
    items = [(r.item_id, r.text) for r in benchmark.collect()]
    want = sorted((r.doc_id, *brute.benchmark_hits(r.text, items)) for r in sample.collect())
    got = _hits(find_benchmark(sample, benchmark))
    assert got == want and any(n for _, _, n, _ in got)


def test_terms_count_as_whole_words_only():
    matcher = build_matcher({"casino": 2, "free": 1, "bets": 1, "bet": 1})
    assert find_terms("http://casino.test/", matcher) == {"casino": 2}
    assert find_terms("http://occasinos.test/", matcher) == {}
    assert find_terms("http://FREE-bets.test/free", matcher) == {"free": 1, "bets": 1}
    assert find_terms(None, matcher) == find_terms("", matcher) == find_terms("http://free.test", build_matcher({})) == {}


def test_thousands_of_weighted_terms_match_a_scan_for_each(spark):
    """Invented terms and links; some terms hold others, repeat, or have no weight."""
    rng = random.Random(5)
    terms = [("".join(rng.choices("abé-1", k=rng.randint(1, 6))), rng.randint(1, 3)) for _ in range(4000)]
    urls = ["http://" + "".join(rng.choices("abé-1/.B", k=rng.randint(0, 40))) for _ in range(60)] + [None, ""]
    weights = {}
    for term, weight in terms:
        weights[term] = max(weight, weights.get(term, 0))

    def weigh(url):
        text = f" {(url or '').lower()} "
        places = {t: [i for i in range(1, len(text)) if text.startswith(t, i)] for t in weights}
        found = [t for t, at in places.items() if any(not text[i - 1].isalnum() and not text[i + len(t)].isalnum() for i in at)]
        return sum(weights[t] >= 3 for t in found), sum(weights[t] for t in found)

    vocabulary = spark.createDataFrame([*terms, (None, 3), ("", 3), ("http", None), ("http", 0)], "term string, weight int")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.strict_hits, r.weight, r.verdict) for r in judge_urls(pages, vocabulary=vocabulary, reject_weight=3).collect()}
    assert got == {i: (*(w := weigh(url)), "block" if w[1] >= 3 else "allow") for i, url in enumerate(urls)}
    assert {r.verdict for r in judge_urls(pages, vocabulary=vocabulary.limit(0)).collect()} == {"allow"}


def test_rules_and_terms_decide(spark):
    cases = {
        "http://a.org/x": ("org/", "allow"),
        "http://example.org/es/1": ("example.org/es/", "block"),
        "https://www.EXAMPLE.org/en/12?q": ("example.org/en/1", "block"),
        "https://notexample.org/es/1": ("org/", "allow"),
        "http://casino.com/fr/1": ("com/fr/", "allow"),
        "http://b.com/de/": ("com/de/", "block"),
        "http://b.com/den": (None, "allow"),
        "http://casino.net/": (None, "block"),
        "http://free-bets.net/#a": (None, "block"),
        "http://free.net": (None, "allow"),
        "http://a.org": (None, "allow"),
        "http://a.org:80/": (None, "allow"),
        "casino": (None, "block"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules=URL_RULES).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    part = judge_urls(pages.where("page_id = 2")).first()
    assert (part.host, part.path) == ("www.example.org", "/en/12")


def test_languages_are_recognised_on_held_out_texts(spark, sf001, sample):
    got = languages(spark, sf001).join(sample.select("doc_id", "lang"), "doc_id").where("held_out")
    assert got.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95


def test_language_of_odd_rows(spark, odd_documents, no_documents):
    model = fit_languages(odd_documents)
    got = {(r.doc_id, r.lang_pred) for r in identify_languages(odd_documents, model).collect()}
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    for doc_id, lang in got:
        assert (lang == "und") == (not any(c.isalpha() for c in texts[doc_id] or ""))
    nothing = fit_languages(no_documents)
    assert {r.lang_pred for r in identify_languages(odd_documents, nothing).collect()} == {"und"}
    assert identify_languages(no_documents, model).count() == 0


def test_quality_is_recognised_on_held_out_texts(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(held_out())
    got = quality_scores(spark, folder).join(labels, "doc_id")
    right = got.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double")).alias("share"))
    assert all(r["share"] > 0.9 for r in right.collect())


def test_quality_of_odd_rows(spark, odd_documents, no_documents):
    seen = Observation("rows")  # a session that observes can't be serialised, and models must not need it
    odd_documents.observe(seen, F.count("*").alias("n")).count()
    labels = odd_documents.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    model = fit_quality(odd_documents, labels, metadata_cols=["n_chars", "source"])
    got = [r.score for r in score_quality(odd_documents, model).collect()]
    assert len(got) == odd_documents.count() and all(0 <= s <= 1 for s in got)
    assert score_quality(no_documents, model).count() == 0
    for few, score in ((labels.limit(0), 0.5), (labels.where("quality = 1"), 1.0)):
        assert {r.score for r in score_quality(odd_documents, fit_quality(odd_documents, few)).collect()} == {score}
