from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute
from vecsift.llm import jaccard_join
from vecsift.llm.exact_dedup import mark_duplicates
from vecsift.llm.line_dedup import remove_repeated_lines, repeated_spans
from vecsift.llm.passages import remove_repeated_passages


@pytest.mark.parametrize("range_bytes", [0, 200, 1 << 24])
@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates_match_a_dictionary(odd_documents, keep, range_bytes):
    """Whether no text, some or all are dealt over slices, the groups are the same."""
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[brute.lower(text)].append(doc_id)
    best = min if keep == "smallest" else max
    want = sorted(
        (i, best(g := groups[brute.lower(t)]), len(g), i == best(g), hashlib.sha256(brute.lower(t).encode()).hexdigest())
        for i, t in rows
    )
    assert sorted(tuple(r) for r in mark_duplicates(odd_documents, keep=keep, range_bytes=range_bytes).collect()) == want


def test_exact_duplicates_without_rows_or_ids(spark, no_documents):
    assert mark_duplicates(no_documents).count() == 0
    rows = spark.createDataFrame([(None, "a"), (None, "A"), (3, "a"), (None, "b")], "doc_id long, text string")
    got = sorted((r.keep_id or 0, r.group_size, r.kept) for r in mark_duplicates(rows).collect())
    assert got == [(0, 1, True), (3, 3, False), (3, 3, False), (3, 3, True)]


def test_near_duplicates_match_all_pairs_on_odd_rows(odd_documents, no_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    got = sorted(tuple(r) for r in jaccard_join.near_duplicates(odd_documents).collect())
    assert got == brute.near_groups(rows)
    assert jaccard_join.near_duplicates(no_documents).count() == 0


def test_near_duplicates_match_all_pairs_on_the_test_tables(sample):
    rows = [(r.doc_id, r.text) for r in sample.select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in jaccard_join.near_duplicates(sample).collect()) == brute.near_groups(rows)


def test_divided_blocks_lose_no_link(spark, monkeypatch):
    """A chain of edited copies, cut into many parts, keeps its components."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 150)
    rng = random.Random(3)
    text, rows = [f"w{rng.randrange(10**6)}" for _ in range(60)], []
    for i in range(60):
        text = list(text)
        text[rng.randrange(60)] = f"w{rng.randrange(10**6)}"
        rows.append((i, " ".join(text)))
    got = sorted(tuple(r) for r in jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == brute.near_groups(rows)
    assert len({c for _, _, c in got}) < 60


def test_search_finds_exactly_the_similar_sets():
    rng = np.random.default_rng(5)
    base = np.unique(rng.integers(0, 2**63, 80).astype(np.uint64))
    sets = [np.unique(np.concatenate([base[rng.random(len(base)) < p], rng.integers(0, 2**63, 4).astype(np.uint64)])) for p in rng.uniform(0.6, 1, 200)]
    index = jaccard_join.ShingleIndex(sets, 80)
    for query in sets[:40]:
        want = [i for i, s in enumerate(sets) if 100 * len(np.intersect1d(query, s)) >= 80 * len(np.union1d(query, s))]
        assert sorted(index.search(query).tolist()) == want


def _plain_line_dedup(rows, window=3):
    first, spans = {}, defaultdict(set)
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        lines = [x.strip(" \t\r\v\f") for x in (text or "").split("\n")]
        starts = range(max(len(lines) - window, 0) + 1) if len(lines) >= window or any(lines) else ()
        for i in starts:
            if first.setdefault(tuple(lines[i : i + window]), (doc_id, i)) != (doc_id, i):
                spans[doc_id].update(range(i, min(i + window, len(lines))))
    return sorted(
        (doc_id, text if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in spans[doc_id]), len(spans[doc_id]))
        for doc_id, text in rows
    )


def test_repeated_passages_go_and_first_ones_stay(spark, no_documents):
    passage = "one line\nsecond line\nthird line\nfourth line"
    rows = [
        (1, f"start\n{passage}\nend"),
        (2, f"{passage}\nother words"),
        (3, "one line\nsecond line"),
        (4, passage + "\n" + passage),
        (5, None),
        (6, ""),
        (7, "a\na\na\na\na"),
        (8, "third line\nfourth line\nown"),
        (9, "one line\nsecond line"),
        (10, "own start\r\n" + passage.replace("\n", "\t\r\n") + "\r\n"),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    got = remove_repeated_lines(df)
    assert sorted((r.doc_id, r.text, r.n_removed) for r in got.collect()) == _plain_line_dedup(rows)
    assert remove_repeated_lines(no_documents).count() == 0


def test_line_dedup_on_the_test_tables(sample):
    rows = [(r.doc_id, r.text) for r in sample.select("doc_id", "text").collect()]
    got = remove_repeated_lines(sample).select("doc_id", "text", F.col("n_removed"))
    assert sorted(tuple(r) for r in got.collect()) == _plain_line_dedup(rows)


def _plain_passages(rows, width=50):
    """Ids and words of each text without the windows that an earlier place holds; copies may not overlap."""
    first, out = {}, []
    for doc_id, text in sorted(rows):
        words = text.split()
        gone = set()
        for i in range(len(words) - width + 1):
            at = first.setdefault(tuple(words[i : i + width]), (doc_id, i))
            if at[0] != doc_id or i - at[1] >= width:
                gone.update(range(i, i + width))
        out.append((doc_id, [w for i, w in enumerate(words) if i not in gone], len(gone)))
    return out


def test_repeated_passages_go_wherever_they_start_in_a_line(spark, no_documents):
    """Invented words: copies inside longer lines, with edits, in one text twice, and texts of one word."""
    rng = random.Random(11)

    def own(n):
        return [f"é{rng.randrange(10**9)}" for _ in range(n)]

    passage, long = own(50), own(400)
    edited = [w if i % 70 else "edit" for i, w in enumerate(long)]
    texts = [own(5) + passage + own(7), own(30) + passage, passage[1:] + own(9), long, edited, own(3) + long[200:290] + own(3) + long[20:75]]
    twice = own(60)
    texts += [twice + own(2) + twice, ["x"] * 300, ["x"] * 70, own(20), [], passage * 3]
    rows = [(i, "".join(w + rng.choice([" ", "  ", "\n"]) for w in t)) for i, t in enumerate(texts)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted((r.doc_id, r.text.split(), r.words_removed) for r in got.collect()) == _plain_passages(rows)
    assert remove_repeated_passages(no_documents).count() == 0


def test_lines_and_passages_go_together(spark):
    """Invented words: a block of short lines and a long passage inside other lines, both held by document 1."""
    lines, passage = "first line\nsecond line\nthird line", " ".join(f"w{i}" for i in range(55))
    rows = [(1, f"{lines}\nown {passage} words"), (2, f"start\n{lines}\nmore {passage} end"), (3, None), (None, lines)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in remove_repeated_passages(df, line_spans=repeated_spans(df)).collect()}
    assert got[1].text == rows[0][1] and got[3].text is None and got[None].text == ""
    assert got[2].text.split() == ["start", "more", "end"]
    assert (got[2].n_lines, got[2].n_removed, got[2].words_removed, got[2].spans[0].first) == (5, 3, 55, 1)
