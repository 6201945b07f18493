"""Small corpora built for the tests, with the rows that break careless code."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, document string"


def make_rows(seed: int = 0, n: int = 120) -> list[tuple]:
    """Invented documents: copies, edited copies, shared lines, and odd rows at the end."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéñß", k=rng.randint(1, 7))) for _ in range(300)]
    texts: list[str | None] = []
    for _ in range(n):
        kind = rng.random()
        if texts and kind < 0.15:
            texts.append(rng.choice(texts))
        elif texts and kind < 0.4:
            copy = rng.choice(texts).split(" ")
            for _ in range(rng.randint(1, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        else:
            lines = [" ".join(rng.choices(words, k=rng.randint(1, 14))) for _ in range(rng.randint(1, 9))]
            texts.append("\n".join(lines))
    texts += [None, "", " \n\t ", "one", "ONE", "one two three", "a b c d", "x " * 30_000, "!?", None, ""]
    rows = [(i, t, "en", f"s{i % 5}", None, "clash", "clash") for i, t in enumerate(texts)]
    rows += [(9_000, "same id", None, None, 1, None, None), (9_000, "other text under the same id", None, "", 2, None, None)]
    rows += [(9_001, "a row that occurs twice with all its words", "fr", None, 3, None, None)] * 2
    return rows


@pytest.fixture(scope="session")
def odd_documents(spark):
    return spark.createDataFrame(make_rows(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def sample(spark, sf001):
    """All documents of the smaller test tables as (doc_id, text)."""
    from vecsift.sources.tables import read_table

    return read_table(spark, sf001, "documents")
