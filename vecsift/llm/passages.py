"""Remove every passage of fifty and more words that an earlier place of the corpus holds.

Words are compared without regard to white space and to the case of A-Z. A passage may start and end anywhere in a line.
All windows of fifty words count, but few leave their task: each window is represented by its smallest hash of ten words
(winnowing; Schleimer et al., 2003), which neighbouring windows share and copies have in common. These hashes, about one
for 23 words, are counted first. Only windows whose hash occurs again are compared, and texts move once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecsift.llm.line_dedup import LINE_SPANS, count_lines, count_removed, cut_lines
from vecsift.llm.words import NON_SPACE, Words, column_slices, mix, read_words, window_hashes

PASSAGE_WORDS = 50
GRAM_WORDS = 10
_BASES = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], dtype=np.uint64)


def _represent(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of ``width`` words inside one text: its first word, its text and the hash that represents it."""
    n = len(words.hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    gram = min(GRAM_WORDS, width)
    low, reach = window_hashes(words.hashes, gram), 1
    while reach < width - gram + 1:
        step = min(reach, width - gram + 1 - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[:n]
    at = np.flatnonzero(np.arange(n) + width <= words.first[text + 1])
    return at, text[at], low[at]


def _repeated_hashes(rows: DataFrame, width: int) -> DataFrame:
    """For each text (keys a_text, b_text), those of its representing hashes that occur more than once in the corpus."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in column_slices(batch.column("text")):
                _, text, low = _represent(read_words(texts, NON_SPACE), width)
                new = np.ones(len(low), dtype=bool)
                new[1:] = (low[1:] != low[:-1]) | (text[1:] != text[:-1])
                # One smallest hash serves at most ``width`` windows in a row; a longer run holds it again.
                run = np.flatnonzero(new)
                times = -(-np.diff(np.append(run, len(low))) // width)
                keys = [batch.column(c).take(pa.array(text[run] + row)) for c in ("a_text", "b_text")]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(low[run].view(np.int64)), pa.array(times)], names=["a_text", "b_text", "low", "times"])

    found = rows.select("a_text", "b_text", "id", "text").mapInArrow(read, "a_text long, b_text long, low long, times long")
    again = found.groupBy(F.col("low").alias("_low")).agg(F.sum("times").alias("_times")).where("_times > 1")
    return found.join(again, F.col("low") == F.col("_low")).groupBy("a_text", "b_text").agg(F.collect_set("low").alias("lows"))


_WINDOW = "id {id}, text_hash long, a long, b long, first int, last int"


def _keys(words: Words, at: np.ndarray, width: int) -> list[np.ndarray]:
    """128 bits for each window, as two columns."""
    out = []
    for base in _BASES:
        key = np.zeros(len(at), dtype=np.uint64)
        for k in range(width):
            key = key * base + words.hashes[at + k]
        out.append(mix(key).view(np.int64))
    return out


def _windows(rows: DataFrame, width: int) -> DataFrame:
    """Windows that may occur twice, once for each text: id, text_hash, key (a, b), first and last word.

    ``rows`` holds id, text_hash, text and ``lows``, the hashes whose windows count. Copies that overlap count as
    one place. Later copies inside the same text are certain to be repeated; they have no key.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lows = batch.column("lows")
            values, offsets = np.asarray(lows.values).view(np.uint64), np.asarray(lows.offsets)
            for row, texts in column_slices(batch.column("text")):
                words = read_words(texts, NON_SPACE)
                at, text, low = _represent(words, width)
                found = np.zeros(len(at), dtype=bool)
                firsts = np.searchsorted(text, np.arange(len(texts) + 1))
                for i, (a, b) in enumerate(zip(firsts, firsts[1:]), row):
                    found[a:b] = np.isin(low[a:b], values[offsets[i] : offsets[i + 1]])
                at, text = at[found], text[found]
                if not len(at):
                    continue
                a, b = _keys(words, at, width)
                order = np.lexsort((at, b, a, text))
                at, text, a, b = at[order], text[order], a[order], b[order]
                new = np.ones(len(at), dtype=bool)
                new[1:] = (text[1:] != text[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])
                heads = np.flatnonzero(new)
                near = at - np.repeat(at[heads], np.diff(np.append(heads, len(at)))) < width
                last = np.maximum.reduceat(np.where(near, at, 0), heads) + width - 1
                # Later copies in the same text, joined to runs.
                again = np.flatnonzero(~near)
                again = again[np.lexsort((at[again], text[again]))]
                opens = np.ones(len(again), dtype=bool)
                opens[1:] = (text[again][1:] != text[again][:-1]) | (np.diff(at[again]) > width)
                closes = np.roll(opens, -1)
                runs, ends = again[opens], at[again[closes]] + width - 1
                source = np.concatenate([text[heads], text[runs]])
                start = words.first[source]
                known = np.arange(len(source)) >= len(heads)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").take(pa.array(source + row)),
                    "text_hash": batch.column("text_hash").take(pa.array(source + row)),
                    "a": pa.array(np.concatenate([a[heads], a[runs]]), mask=known),
                    "b": pa.array(np.concatenate([b[heads], b[runs]]), mask=known),
                    "first": pa.array((np.concatenate([at[heads], at[runs]]) - start).astype(np.int32)),
                    "last": pa.array((np.concatenate([last, ends]) - start).astype(np.int32)),
                })

    return rows.mapInArrow(read, _WINDOW.format(id=rows.schema["id"].dataType.simpleString()))


def _cut(text: str | None, spans: list[dict] | None) -> tuple[str, int] | None:
    """``text`` without the words of all spans, and how many words went."""
    if spans is None:
        return None
    words = read_words(pa.array([text], pa.large_string()), NON_SPACE)
    raw, out, at, removed, done = text.encode(), [], 0, 0, 0
    for first, last in sorted((s["first"], s["last"]) for s in spans):
        first = max(first, done)
        if last < first:
            continue
        if first > done or not done:
            out.append(raw[at : words.starts[first]])
        at, done, removed = int(words.ends[last]), last + 1, removed + last + 1 - first
    return b"".join([*out, raw[at:]]).decode(), removed


def _text_keys(text_hash: str) -> list[Column]:
    """Two keys without nulls for the text of one document."""
    return [F.xxhash64("id", text_hash).alias("a_text"), F.col(text_hash).alias("b_text")]


def remove_repeated_passages(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = PASSAGE_WORDS,
    line_spans: DataFrame | None = None,
) -> DataFrame:
    """One row per document: id, text without repeated passages and words_removed.

    The place with the smallest document id keeps its passage, and the first one
    inside a document; null ids come last. Rows that agree in id and text
    count as one document. White space around a passage stays. ``line_spans``
    are spans of lines from ``repeated_spans`` that go first; the result then has
    n_lines, n_removed and spans too.
    """
    keys = ["a_text", "b_text"]
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    rows = rows.select(*_text_keys("text_hash"), "id", "text")
    lines = documents.sparkSession.createDataFrame([], f"a_text long, b_text long, spans {LINE_SPANS}")
    if line_spans is not None:
        lines = line_spans.select(*_text_keys("text_hash"), "spans")
    # Texts are shuffled here and only here. All three uses of ``rows`` read all columns of the same shuffle, and
    # later joins find the texts in place.
    rows = rows.join(lines.hint("merge"), keys, "left").select(
        *keys, "id", "spans", count_lines(F.col("text")).alias("n_lines"), cut_lines(F.col("text"), F.col("spans")).alias("text")
    )
    marked = rows.join(_repeated_hashes(rows, width).hint("merge"), keys)
    windows = _windows(marked.select("id", F.col("b_text").alias("text_hash"), "text", "lows"), width)
    place = F.struct(F.col("id").isNull().alias("last"), F.col("id"), F.col("text_hash"))
    kept = (
        windows.where("a is not null")
        .groupBy(F.col("a").alias("_a"), F.col("b").alias("_b"))
        .agg(F.min(place).alias("kept"), F.count("*").alias("_texts"))
        .where("_texts > 1")
    )
    # A window without a key is certain to go; the others go unless their text is the one that keeps it.
    later = windows.join(kept, (F.col("a") == F.col("_a")) & (F.col("b") == F.col("_b")), "left").where(
        F.col("a").isNull() | ~place.eqNullSafe(F.coalesce("kept", place))
    )
    passages = later.groupBy(*_text_keys("text_hash")).agg(F.collect_set(F.struct("first", "last")).alias("passages"))
    # Only texts that lose words go to Python.
    cut = F.udf(lambda *row: _cut(*row), "text string, removed long")(F.when(F.col("passages").isNotNull(), F.col("text")), "passages")
    spans = F.coalesce("spans", F.array().cast(LINE_SPANS)).alias("spans")
    line_columns = [] if line_spans is None else ["n_lines", count_removed(F.col("spans")).alias("n_removed"), spans]
    return (
        rows.join(passages.hint("merge"), keys, "left")
        .withColumn("cut", cut)
        .select(
            F.col("id").alias(id_col),
            F.when(F.col("passages").isNull(), F.col("text")).otherwise(F.col("cut.text")).alias("text"),
            *line_columns,
            F.coalesce("cut.removed", F.lit(0)).cast("long").alias("words_removed"),
        )
    )
