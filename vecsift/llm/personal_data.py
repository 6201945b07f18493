"""Find e-mail addresses, IP addresses, payment cards and phone numbers in texts.

Plain rules find most of them. A sequence tagger, trained on labelled spans, adds
those that the rules lose, such as a phone number followed directly by a card
number, which a rule reads as one number that is too long. The tagger reads
whole texts in overlapping windows. Its spans from all windows of a text are
reconciled to the set without overlaps that scores best.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecsift.llm.sequence_tagger import PADDING, Tagger, character_classes, find_spans, fit_tagger
from vecsift.llm.words import column_slices

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int>>"
MAX_EXAMPLES = 6_000

WINDOW, OVERLAP = 512, 64
_WINDOWS_AT_ONCE = 1024
_SLICE_BYTES = 1 << 20

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _is_ip(text: str) -> bool:
    return all(len(part := p.lstrip("0")) < 4 and int(part or "0") <= 255 for p in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    if not 16 <= len(digits) <= 19:
        return False
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _is_phone(text: str) -> bool:
    return 8 <= len(_digits(text)) <= 15


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) that the rules find, by kind and place; those of one kind don't overlap."""
    out, done = [], 0
    for m in _DOMAIN.finditer(text):
        # The name before an @ is as long as its characters allow, so it is read backwards from there.
        start = m.start()
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < m.start():
            out.append(("email", start, m.end()))
            done = m.end()
    for kind, pattern, holds in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        out += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if holds(m[0])]
    return out


def labelled_by_rule(text: Column) -> Column:
    """The rules' spans of each text, as labels for training."""

    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in rule_spans(t or "")] for t in texts], dtype=object)

    return F.pandas_udf(find, SPANS)(text)


def _holds(kind: str, text: str) -> bool:
    """Whether a tagged span reads like its kind as a whole."""
    if kind == "email":
        return rule_spans(text)[:1] == [("email", 0, len(text))]
    pattern, holds = {"ip": (_IP, _is_ip), "card": (_CARD, _is_card), "phone": (_PHONE, _is_phone)}[kind]
    return bool(pattern.fullmatch(text)) and holds(text)


def reconcile(spans: list[tuple[int, int, int, float]]) -> list[tuple[int, int, int, float]]:
    """Of (start, end, label, score), the spans without overlaps whose scores add up to most."""
    spans = sorted(set(spans), key=lambda s: (s[1], s[0]))
    ends, best, taken = [s[1] for s in spans], [0.0], []
    for i, (start, _, _, score) in enumerate(spans):
        before = bisect_right(ends, start, 0, i)
        taken.append((score + best[before] > best[i], before))
        best.append(max(best[i], score + best[before]))
    out, i = [], len(spans)
    while i:
        use, before = taken[i - 1]
        if use:
            out.append(spans[i - 1])
        i = before if use else i - 1
    return out[::-1]


def tag_texts(model: Tagger, texts: list[str]) -> list[list[tuple[str, int, int]]]:
    """Spans (kind, start, end) that the tagger finds in each text."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    classes = np.concatenate([character_classes("".join(texts)), np.full(WINDOW, PADDING, dtype=np.uint8)])
    counts = np.maximum(1, -(-(sizes - OVERLAP) // (WINDOW - OVERLAP)))
    text_of = np.repeat(np.arange(len(texts)), counts)
    start = (np.arange(len(text_of)) - np.repeat(np.cumsum(counts) - counts, counts)) * (WINDOW - OVERLAP)
    length = np.minimum(sizes[text_of] - start, WINDOW)
    first = (np.cumsum(sizes) - sizes)[text_of] + start
    found: dict[int, list] = {}
    order = np.argsort(-length, kind="stable")
    for at in range(0, len(order), _WINDOWS_AT_ONCE):
        some = order[at : at + _WINDOWS_AT_ONCE]
        places = np.arange(length[some[0]])[:, None]
        if len(places):
            read = np.where(places < length[some], classes[first[some] + places], np.uint8(PADDING))
            for window, a, b, label, score in find_spans(model, read):
                w = some[window]
                found.setdefault(text_of[w], []).append((int(start[w]) + a, int(start[w]) + b, label, score))
    return [[(KINDS[label - 1], a, b) for a, b, label, _ in reconcile(found.get(i, []))] for i in range(len(texts))]


def find_personal_data(documents: DataFrame, model: Tagger | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``by_rule`` and ``spans``, arrays of (kind, start, end) in code points.

    ``spans`` holds the rules' spans and those that ``model`` adds. An added span reads like its kind and touches
    no span of a rule. Both are sorted by kind, in the order of ``KINDS``, and place. A null text counts as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        as_rows = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for row, column in column_slices(batch.column("text"), _SLICE_BYTES):
                texts = [t or "" for t in column.to_pylist()]
                by_rule = [rule_spans(t) for t in texts]
                spans = by_rule
                if model is not None:
                    added = [
                        [s for s in tagged if all(s[2] <= a or b <= s[1] for _, a, b in known) and _holds(s[0], text[s[1] : s[2]])]
                        for text, known, tagged in zip(texts, by_rule, tag_texts(model, texts))
                    ]
                    spans = [sorted(a + b, key=lambda s: (KINDS.index(s[0]), s[1])) for a, b in zip(by_rule, added)]
                columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in x] for x in found], as_rows) for found in (by_rule, spans)]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, len(texts)), *columns], names=["id", "by_rule", "spans"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = documents.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(find, f"id {kind}, by_rule {SPANS}, spans {SPANS}").withColumnRenamed("id", id_col)


_STRETCH = 160


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The labelled values of each text, and stretches of it that hold none: one around a digit and one at its middle."""
    for batch in batches:
        out = []
        for text, spans in zip(batch["text"], batch["spans"]):
            spans = sorted((s["start"], s["end"], s["kind"]) for s in spans)
            out += [(kind, text[a:b]) for a, b, kind in spans]
            blank = list(text)
            for a, b, _ in spans:
                blank[a:b] = "\0" * (b - a)
            rest = max("".join(blank).split("\0"), key=len)
            digit = re.search("[0-9@]", rest)
            for at in {len(rest) // 2, digit.start() if digit else 0}:
                out.append(("", rest[max(0, at - _STRETCH // 2) : at + _STRETCH // 2]))
        yield pd.DataFrame(out, columns=["kind", "value"])


def _compose(rng: np.random.Generator, values: dict[str, list[str]], stretches: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """A window of text with up to three labelled values side by side, and its labels."""
    text = stretches[rng.integers(len(stretches))]
    at = int(rng.integers(len(text) + 1))
    at = max(text.rfind(" ", 0, at), text.rfind("\n", 0, at)) + 1
    parts = [(text[max(0, at - length // 2) : at], 0)]
    kinds = [k for k in KINDS if values[k]]
    for _ in range(rng.integers(4)):
        kind = kinds[rng.integers(len(kinds))]
        parts.append((values[kind][rng.integers(len(values[kind]))], KINDS.index(kind) + 1))
        parts.append(((" ", " ", " ", ", ", ". ", "\n")[rng.integers(6)], 0))
    parts.append((text[at:], 0))
    classes = character_classes("".join(p for p, _ in parts))[:length]
    labels = np.repeat([label for _, label in parts], [len(p) for p, _ in parts])[:length]
    pad = length - len(classes)
    return np.pad(classes, (0, pad), constant_values=PADDING), np.pad(labels, (0, pad))


def fit_personal_data(
    labelled: DataFrame, text_col: str = "text", spans_col: str = "spans", max_examples: int = MAX_EXAMPLES, steps: int = 300
) -> Tagger | None:
    """Train a tagger on texts with labelled spans (kind, start, end).

    At most ``max_examples`` labelled values, and as many stretches of other text, reach the driver, chosen by a
    hash. Windows for training put such values next to each other, which real texts do too rarely to learn from.
    Without any labelled value there is no tagger.
    """
    rows = labelled.where(F.length(text_col) > 0).select(F.col(text_col).alias("text"), F.col(spans_col).alias("spans"))
    found = rows.mapInPandas(_examples, "kind string, value string").where("value <> ''")

    def choose(some: DataFrame) -> list[tuple[str, str]]:
        return [tuple(r) for r in some.orderBy(F.xxhash64("value"), "value", "kind").limit(max_examples).collect()]

    values: dict[str, list[str]] = {k: [] for k in KINDS}
    for kind, value in choose(found.where(F.col("kind").isin(*KINDS))):
        values[kind].append(value)
    if not any(values.values()):
        return None
    stretches = [value for _, value in choose(found.where("kind = ''"))] or [" "]
    rng = np.random.default_rng(3)
    batches = []
    for _ in range(steps):
        classes, labels = zip(*(_compose(rng, values, stretches, 128) for _ in range(64)))
        batches.append((np.stack(classes, axis=1), np.stack(labels, axis=1)))
    return fit_tagger(batches, len(KINDS) + 1)
