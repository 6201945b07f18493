"""Find benchmark passages in documents by Wu-Manber search over words.

A test item gives one window per run of ``WINDOW`` consecutive words; a shorter
item is one window. For windows of one length, a table keyed by blocks of two
words says how far the search may jump before another window can end, so most
positions are never looked at. Where the jump is zero, the hash of the last
block picks a bucket of windows, and comparing the words themselves decides.

Documents aren't moved: the benchmark goes to them, in parts of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecsift.llm.staging import stage
from vecsift.llm.words import ALPHANUMERIC, Words, column_slices, mix, read_words

WINDOW = 10
BLOCK = 2
LANE = 256
PART_BYTES = 16 << 20
FINDINGS = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<first:bigint,last:bigint>>>"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _blocks(hashes: np.ndarray, last: np.ndarray, block: int) -> np.ndarray:
    """Hash of the ``block`` words that end at each position of ``last``."""
    return hashes[last] if block == 1 else mix(hashes[last] * _ODD + hashes[last - 1])


class ShiftTable:
    """Windows of one length (in words), ready to be searched for."""

    def __init__(self, words: Words, length: int, starts: np.ndarray, items: np.ndarray):
        self.words, self.length, self.block = words, length, min(BLOCK, length)
        self.bits = min(24, max(10, int(len(starts) * length * 16).bit_length()))
        self.shift = np.full(1 << self.bits, length - self.block + 1, dtype=np.int64)
        for jump in range(length - self.block, -1, -1):
            self.shift[self._slot(_blocks(words.hashes, starts + length - 1 - jump, self.block))] = jump
        suffix = _blocks(words.hashes, starts + length - 1, self.block)
        order = np.argsort(suffix, kind="stable")
        self.suffix, self.starts, self.items = suffix[order], starts[order], items[order]

    def _slot(self, blocks: np.ndarray) -> np.ndarray:
        return (mix(blocks) >> np.uint64(64 - self.bits)).astype(np.int64)

    def candidates(self, text: Words) -> np.ndarray:
        """Positions where a window may end. All texts are searched at once, in lanes of ``LANE`` positions."""
        long_enough = np.diff(text.first) >= self.length
        lanes = [
            np.append(np.arange(a + self.length - 1, b, LANE), b)
            for a, b in zip(text.first[:-1][long_enough], text.first[1:][long_enough])
        ]
        none = np.zeros(0, dtype=np.int64)
        at = np.concatenate([lane[:-1] for lane in lanes] or [none])
        ends = np.concatenate([lane[1:] for lane in lanes] or [none])
        found = [none]
        while len(at):
            jump = self.shift[self._slot(_blocks(text.hashes, at, self.block))]
            found.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            inside = at < ends
            at, ends = at[inside], ends[inside]
        return np.sort(np.concatenate(found))

    def search(self, text: Words) -> Iterator[tuple[int, int]]:
        """First word and item number of every window that occurs in ``text``."""
        last = self.candidates(text)
        suffix = _blocks(text.hashes, last, self.block)
        low, high = np.searchsorted(self.suffix, suffix, "left"), np.searchsorted(self.suffix, suffix, "right")
        size = high - low
        last = np.repeat(last, size)
        entry = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
        first, start = last - self.length + 1, self.starts[entry]
        for k in range(self.length):  # hashes rule out most of the bucket before any word is compared
            same = text.hashes[first + k] == self.words.hashes[start + k]
            first, start, entry = first[same], start[same], entry[same]
        for a, b, item in zip(first.tolist(), start.tolist(), self.items[entry].tolist()):
            if _spell(text, a, self.length) == _spell(self.words, b, self.length):
                yield a, item


def _spell(words: Words, first: int, n: int) -> list[bytes]:
    return [words.data[a:b].tobytes() for a, b in zip(words.starts[first : first + n], words.ends[first : first + n])]


class Benchmark:
    """The windows of a set of test items, by window length."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int = WINDOW):
        self.ids = ids
        words = read_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        sizes = np.diff(words.first)
        self.tables = []
        for length in sorted({min(int(n), window) for n in sizes if n}):
            of = np.flatnonzero(np.minimum(sizes, window) == length)
            starts = [np.arange(words.first[i], words.first[i] + sizes[i] - length + 1) for i in of]
            items = np.repeat(of, [len(s) for s in starts])
            self.tables.append(ShiftTable(words, length, np.concatenate(starts), items))

    def search(self, texts: pa.Array) -> list[dict]:
        """For each text: n_words, n_hit, the items found and the hit words as merged spans (first, last)."""
        text = read_words(texts, ALPHANUMERIC)
        edges = np.zeros(len(text.hashes) + 1, dtype=np.int64)
        found: dict[int, set[str]] = {}
        for table in self.tables:
            for first, item in table.search(text):
                edges[first] += 1
                edges[first + table.length] -= 1
                row = int(np.searchsorted(text.first, first, "right")) - 1
                found.setdefault(row, set()).add(self.ids[item])
        hit = np.cumsum(edges[:-1]) > 0
        out = []
        for row, (a, b) in enumerate(zip(text.first.tolist(), text.first[1:].tolist())):
            spans = []
            if row in found:
                turns = np.flatnonzero(np.diff(np.concatenate([[False], hit[a:b], [False]]).astype(np.int8)))
                spans = [{"first": int(x), "last": int(y) - 1} for x, y in zip(turns[::2], turns[1::2])]
            out.append({"n_words": b - a, "items": found.get(row, set()) - {None}, "spans": spans})
        return out


def _merge(old: dict | None, new: dict) -> dict:
    """Add the findings of one more part of the benchmark."""
    spans: list[dict] = []
    for span in sorted([*(old["spans"] if old else []), *new["spans"]], key=lambda s: s["first"]):
        if spans and span["first"] <= spans[-1]["last"] + 1:
            spans[-1]["last"] = max(spans[-1]["last"], span["last"])
        else:
            spans.append(dict(span))
    items = sorted({*(old["items"] if old else []), *new["items"]})
    hits = sum(s["last"] - s["first"] + 1 for s in spans)
    return {"n_words": new["n_words"], "n_hit": hits, "items": items, "spans": spans}


def find_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Search every document for every window of every test item.

    Returns one row per document: ``document``, the row as a struct, and
    ``found`` with the number of words, of words inside a window, the items
    found (sorted as strings) and the hit words as spans. A null text has no
    words. An item without words finds nothing, and one with a null id hits
    words but isn't listed. Benchmarks beyond ``part_bytes`` are searched part by part.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / part_bytes))
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("document"))
    rows = rows.withColumn("found", F.lit(None).cast(FINDINGS))
    schema = rows.schema
    for part in range(parts):
        table = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow()
        shared = spark.sparkContext.broadcast((table.column("id").to_pylist(), table.column("text").to_pylist()))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            found = Benchmark(*shared.value, window)
            for batch in batches:
                old = batch.column("found").to_pylist()
                texts = batch.column("document").flatten()[batch.column("document").type.get_field_index(text_col)]
                new = [x for _, slice_ in column_slices(texts) for x in found.search(slice_)]
                merged = pa.array([_merge(a, b) for a, b in zip(old, new)], batch.column("found").type)
                yield pa.RecordBatch.from_arrays([batch.column("document"), merged], names=["document", "found"])

        rows = rows.mapInArrow(search, schema)
        if part + 1 < parts:
            rows = stage(rows, "benchmark-part")
    return rows
