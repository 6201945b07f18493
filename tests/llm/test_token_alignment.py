from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from tests.llm.conftest import make_rows
from vecsift.llm import jobs
from vecsift.llm.token_alignment import ByteLevelTokenizer, PieceTokenizer, align_tokens, score_links

SCHEMA = "doc_id long, text string, n_left string, id string, links string"


@pytest.fixture(scope="module")
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes()


def _plain(rows, vocabularies):
    """Groups by walking over both token lists, and links one by one."""
    left, right = ByteLevelTokenizer(vocabularies[0]), PieceTokenizer(vocabularies[1])
    groups_of, documents = [], Counter()
    for _, text in rows:
        whole = (" " + (text or "")).encode()
        a, b = left.encode(whole.decode()).tolist(), right.encode([text or ""])[0]
        groups = []
        if text and all(b"".join(t.pieces[i] for i in ids) == whole for t, ids in ((left, a), (right, b))):
            i = k = 0
            while i < len(a):
                j, m = i + 1, k + 1
                n, o = len(left.pieces[a[i]]), len(right.pieces[b[k]])
                while n != o:
                    if n < o:
                        n, j = n + len(left.pieces[a[j]]), j + 1
                    else:
                        o, m = o + len(right.pieces[b[m]]), m + 1
                groups.append((a[i:j], b[k:m]))
                i, k = j, m
        groups_of.append(groups)
        documents.update({(x, y) for g in groups for x in g[0] for y in g[1]})
    best = defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    out = []
    for (doc_id, _), groups in zip(rows, groups_of):
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        text = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        out.append((
            doc_id,
            sum(len(g[0]) for g in groups),
            sum(len(g[1]) for g in groups),
            len(groups),
            len(links),
            sum(documents[p] == best[p[0]] for p in links),
            sum(documents[p] for p in links),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    return sorted(out)


ODD = [
    None, "", " ", "  two  spaces ", "\n\n\t", "<|endoftext|> and <s> and </s>", "▁ a block", "naïve \U0001f600\U0001f600 你好",
    "é é", "\x00 nul \x7f", "=" * 5_000, " " * 3_000, "0123456789" * 300, "<0x41>", "  x", "a\r\nb",
]


def test_alignment_matches_a_plain_walk(spark, vocabularies, tmp_path):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(100 + r[0], r[1]) for r in make_rows(n=40)] + [(3, ODD[3])]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.token_alignment(spark, str(tmp_path))
    assert sorted(tuple(r) for r in got.collect()) == _plain(rows, vocabularies)


def test_pairs_in_several_parts_and_clashing_columns(spark, vocabularies):
    rows = [(i, t, "x", "x", "x") for i, t in enumerate(["The same words", "the same word", None, "Other words"])]
    aligned = align_tokens(spark.createDataFrame(rows, SCHEMA), *vocabularies)
    columns = ["doc_id", "n_links", "n_best", "count_sum", "groups"]
    one, many = (score_links(aligned, n).select(columns).orderBy("doc_id").collect() for n in (10**6, 3))
    assert one == many and one[2][1:] == (0, 0, 0, "")
    assert score_links(align_tokens(spark.createDataFrame([], SCHEMA), *vocabularies)).count() == 0
