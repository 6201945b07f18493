"""All names, addresses and numbers in these tests are made up; the card numbers only pass the check digit."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecsift.llm import jobs
from vecsift.llm.personal_data import KINDS, find_personal_data, fit_personal_data, labelled_by_rule, reconcile, rule_spans
from vecsift.llm.sequence_tagger import Tagger, _gradients

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(map(int, str(2 * int(d)))) for d in digits[-2::-2])) % 10 == 0


def _plain_spans(text):
    """Each pattern searched as it stands."""
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            ok = {
                "email": lambda: True,
                "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 16 <= len(digits) <= 19 and _luhn(digits),
                "phone": lambda: 8 <= len(digits) <= 15,
            }[kind]()
            if ok:
                out.append((kind, m.start(), m.end()))
    return out


def _card(rng):
    digits = "4" + "".join(rng.choices("0123456789", k=14))
    return next(digits + d for d in "0123456789" if _luhn(digits + d))


def _phone(rng):
    return f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"


def _values(rng):
    name = "".join(rng.choices("abcdefghij", k=6))
    return [f"{name}.{rng.randrange(99)}@mail{rng.randrange(9)}.example.com", ".".join(str(rng.randrange(256)) for _ in range(4)), _card(rng), _phone(rng)]


def _words(rng, n):
    return [rng.choice(["the", "éaux", "Heit.", "thing,", "of", "version 3.", "key=4f09ab77c1", "on"]) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    out = []
    for i in range(400):
        words = _words(rng, rng.randrange(5, 150))
        for value in rng.sample(_values(rng), i % 3):
            words.insert(rng.randrange(len(words)), value)
        out.append(" ".join(words))
    return out


def test_rules_match_their_patterns():
    rng = random.Random(1)
    alphabet = ["a", "Z", "é", "@", ".", "+", "-", "1", "4", "25", " ", "(", ")", "_", "%", "\n", "x@y.z", "1.2.3.4", "٣"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(20_000)]
    texts += [" ".join(_values(rng)) for _ in range(200)] + ["a@b.c@d.e", "0000001.2.3.4", "4" * 5_000, "1." * 5_000 + "1", "@" * 50]
    assert all(sorted(rule_spans(t)) == sorted(_plain_spans(t)) for t in texts)


def test_reconciled_spans_score_best():
    rng = random.Random(2)
    for _ in range(200):
        spans = [(a := rng.randrange(12), a + rng.randrange(1, 6), 1, rng.random()) for _ in range(7)]
        got = reconcile(spans)
        assert all(x[1] <= y[0] for x, y in zip(got, got[1:]))
        sets = [[s for i, s in enumerate(spans) if mask >> i & 1] for mask in range(128)]
        fits = [sum(s[3] for s in c) for c in sets if all(x[1] <= y[0] or y[1] <= x[0] for x in c for y in c if x is not y)]
        assert sum(s[3] for s in got) == pytest.approx(max(fits))


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = Tagger(*(rng.normal(0, 0.3, s).astype(np.float32) for s in ((2, 4, 20, 3), (2, 4, 3, 3), (2, 3, 4), (4,), (4, 4))))
    classes, labels = rng.integers(0, 20, (7, 30)), rng.integers(0, 4, (7, 30))
    for p, gradient in zip(model.parameters(), _gradients(model, classes, labels)[1]):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        was, losses = p[at], []
        for p[at] in (was + 0.02, was - 0.02):
            losses.append(_gradients(model, classes, labels)[0])
        p[at] = was
        assert (losses[0] - losses[1]) / 0.04 == pytest.approx(gradient[at], rel=0.02)


def test_tagger_adds_what_the_rules_lose(spark, texts, no_documents):
    labelled = spark.createDataFrame([(t,) for t in texts] + [(None,), ("",)], "text string").withColumn("spans", labelled_by_rule(F.col("text")))
    model = fit_personal_data(labelled)
    rng = random.Random(9)
    rows, lost = [(0, None), (1, ""), (2, "é" * 3_000), (2, "é" * 3_000)], {}
    for i in range(10, 110):  # A card right behind a phone number, anywhere in a text of several windows.
        before, phone, card = " ".join(_words(rng, rng.randrange(300))) + " ", _phone(rng), _card(rng)
        rows.append((i, f"{before}{phone} {card} {' '.join(_words(rng, 40))}"))
        lost[i] = {("phone", len(before), len(before + phone)), ("card", len(before + phone) + 1, len(before + phone + card) + 1)}
    clean = [(i, " ".join(_words(rng, 200))) for i in range(200, 300)]
    found = find_personal_data(spark.createDataFrame(rows + clean, "doc_id long, text string"), model).collect()
    assert len(found) == len(rows) + len(clean)
    added = {r.doc_id: {tuple(s) for s in r.spans} for r in found}
    assert not any(r.by_rule for r in found)
    assert np.mean([added[i] == want for i, want in lost.items()]) > 0.9
    assert not any(added[i] for i, _ in clean + rows[:4])
    assert find_personal_data(no_documents, model).count() == 0
    assert fit_personal_data(no_documents.withColumn("spans", labelled_by_rule(F.col("text")))) is None


def test_personal_data_of_documents(spark, texts, tmp_path):
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[2]), (7, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.personal_data(spark, str(tmp_path)).collect()
    want = []
    for doc_id, text in rows:
        spans = _plain_spans(text or "")
        digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        want.append((str(doc_id), *(sum(s[0] == k for s in spans) for k in KINDS), digest))
    assert sorted((str(r.doc_id), *r[1:6]) for r in got) == sorted(want)
    by_rule = {str(i): {f"{k}:{a}:{b}" for k, a, b in _plain_spans(t or "")} for i, t in rows if i != 7}
    assert all(by_rule[str(r.doc_id)] <= set(r.spans.split(",")) | {""} for r in got if r.doc_id != 7)
