"""Align the tokens that two tokenizers make of the same text.

Both tokenizers cut a text at some byte offsets. Offsets where both cut divide the
text into groups: the ids of one tokenizer on the left stand for the same bytes
as the ids of the other on the right. Every left id of a group is linked to
every right id. Over a corpus, frequent links say which ids correspond.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecsift.llm.staging import stage
from vecsift.llm.words import column_slices

PAIRS_AT_ONCE = 1_000_000
_SLICE_BYTES = 1 << 20  # of text; its tokens take about forty times as much
_LOW = (1 << 32) - 1


def _byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


# How byte-level vocabularies cut a text before they merge bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer; strings of special tokens in a text are ordinary text.

    Ids must follow the order of merges. Then the pair to merge first is the one
    with the smallest id, which tiktoken finds several times faster than a list of merges.
    """

    def __init__(self, definition: str):
        given, alphabet = json.loads(definition), _byte_alphabet()
        special = {t["id"] for t in given["added_tokens"]}
        vocabulary, merges = given["model"]["vocab"], given["model"]["merges"]
        order = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        if order != sorted(order):
            raise ValueError("ids of the byte-level vocabulary must follow the order of its merges")
        ranks = {bytes(alphabet[c] for c in piece): i for piece, i in vocabulary.items() if i not in special}
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece
        self.encoding = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``; their bytes always make up the whole text."""
        return np.array(self.encoding.encode_ordinary(text), dtype=np.int64)


class PieceTokenizer:
    """A sentencepiece model that puts a space before each text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.pieces = [
            bytes([int(name[3:5], 16)]) if self.model.is_byte(i) and re.fullmatch("<0x[0-9A-F]{2}>", name) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def common_cuts(left_ends: list[int], right_ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of tokens before each byte offset at which tokens of both lists end, in order."""
    left_at = dict(zip(left_ends, range(1, len(left_ends) + 1)))
    right_at = dict(zip(right_ends, range(1, len(right_ends) + 1)))
    # Dictionaries keep the order of their ends, so the common ones come sorted.
    ends = list(filter(left_at.__contains__, right_at))
    return tuple(np.fromiter(map(at.__getitem__, ends), np.int64, len(ends)) for at in (left_at, right_at))


class IdNames:
    """Writes many ids in decimal at once."""

    def __init__(self, n_ids: int):
        names = [str(i).encode() for i in range(n_ids)]
        self.sizes = np.array(list(map(len, names)))
        self.digits = np.array(names).view(np.uint8).reshape(n_ids, -1)
        self.digits = np.pad(self.digits, ((0, 0), (0, 1)))
        self.used = np.arange(self.digits.shape[1]) <= self.sizes[:, None]

    def join(self, ids: np.ndarray, marks: np.ndarray) -> str:
        """All ids, each with its mark behind it."""
        out = self.digits[ids]
        out[np.arange(len(ids)), self.sizes[ids]] = marks
        return out[self.used[ids]].tobytes().decode("ascii")


class Groups:
    """Groups of one text: both lists of ids and how many of them each group takes."""

    def __init__(self, left: np.ndarray, right: np.ndarray, left_cuts: np.ndarray, right_cuts: np.ndarray):
        self.left, self.right = left, right
        self.left_sizes, self.right_sizes = np.diff(left_cuts, prepend=0), np.diff(right_cuts, prepend=0)

    def describe(self, names: IdNames) -> str:
        """The groups as text, such as ``5,17|9;4|8,8``."""
        left_ends, right_ends = np.cumsum(self.left_sizes), np.cumsum(self.right_sizes)
        left_place = np.arange(len(self.left)) + np.repeat(right_ends - self.right_sizes, self.left_sizes)
        right_place = np.arange(len(self.right)) + np.repeat(left_ends, self.right_sizes)
        ids = np.empty(len(self.left) + len(self.right), dtype=np.int64)
        ids[left_place], ids[right_place] = self.left, self.right
        marks = np.full(len(ids), ord(","), dtype=np.uint8)
        marks[left_place[left_ends - 1]] = ord("|")
        marks[right_place[right_ends - 1]] = ord(";")
        return names.join(ids, marks)[:-1]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Different linked ids, as left << 32 | right, and how many token pairs link them."""
        left, right, left_sizes, right_sizes = self.left, self.right, self.left_sizes, self.right_sizes
        long = (left_sizes * right_sizes).sum() > 4 * (len(left) + len(right))
        if long:  # Repeated ids of a group are counted before they are paired.
            left, left_sizes, n_left = _distinct(left, left_sizes)
            right, right_sizes, n_right = _distinct(right, right_sizes)
        # Every left id meets all right ids of its group, which lie side by side.
        times = np.repeat(right_sizes, left_sizes)
        first = np.repeat(np.cumsum(right_sizes) - right_sizes, left_sizes) - (np.cumsum(times) - times)
        met = np.arange(times.sum()) + np.repeat(first, times)
        pairs = np.repeat(left, times) << 32 | right[met]
        if not long:
            return np.unique(pairs, return_counts=True)
        pairs, which = np.unique(pairs, return_inverse=True)
        return pairs, np.bincount(which, weights=np.repeat(n_left, times) * n_right[met]).astype(np.int64)


def _distinct(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different ids of each group, how many each group has, and how often each occurs in its group."""
    keys, n = np.unique(np.repeat(np.arange(len(sizes)), sizes) << 32 | ids, return_counts=True)
    return keys & _LOW, np.bincount(keys >> 32, minlength=len(sizes)), n


_ALIGNED = "id {id}, n_left long, n_right long, n_groups long, n_links long, groups string, links array<struct<a:int,b:int,n:long>>"


def align_tokens(
    documents: DataFrame, byte_level: str, pieces: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, n_left, n_right, n_groups, n_links, groups and links.

    ``byte_level`` is the JSON definition of the left tokenizer, ``pieces`` the
    sentencepiece model of the right one; both encode the text with a space
    before it. ``groups`` reads ``a1,a2|b1;a3|b2``. ``links`` holds each pair of
    linked ids (a, b) with its number n of token pairs. Null and empty texts, and
    texts that either tokenizer doesn't give back byte for byte, have no tokens.
    """
    spark = documents.sparkSession
    models = spark.sparkContext.broadcast((byte_level, pieces))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = ByteLevelTokenizer(models.value[0]), PieceTokenizer(models.value[1])
        left_lengths, right_lengths = (np.array(list(map(len, t.pieces))) for t in (left, right))
        names = IdNames(max(len(left.pieces), len(right.pieces)))
        left_lengths, right_lengths = (np.array(list(map(len, t.pieces))) for t in (left, right))
        for batch in batches:
            for row, column in column_slices(batch.column("text"), _SLICE_BYTES):
                texts = [t or "" for t in column.to_pylist()]
                rows, pairs, counts = [], [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
                for text, right_ids in zip(texts, right.encode(texts)):
                    spaced = " " + text
                    if not text or b"".join(map(right.pieces.__getitem__, right_ids)) != spaced.encode():
                        rows.append((0, 0, 0, 0, "", 0))
                        continue
                    a, b = left.encode(spaced), np.array(right_ids)
                    cuts = common_cuts(np.cumsum(left_lengths[a]).tolist(), np.cumsum(right_lengths[b]).tolist())
                    groups = Groups(a, b, *cuts)
                    found, n = groups.links()
                    pairs.append(found)
                    counts.append(n)
                    rows.append((len(a), len(b), len(groups.left_sizes), int(n.sum()), groups.describe(names), len(n)))
                *columns, sizes = zip(*rows)
                ids = np.concatenate(pairs)
                links = pa.StructArray.from_arrays(
                    [pa.array((ids >> 32).astype(np.int32)), pa.array((ids & _LOW).astype(np.int32)), pa.array(np.concatenate(counts))], ["a", "b", "n"]
                )
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(texts)), *map(pa.array, columns), pa.ListArray.from_arrays(offsets, links)],
                    names=["id", "n_left", "n_right", "n_groups", "n_links", "groups", "links"],
                )

    kind = documents.schema[id_col].dataType.simpleString()
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(align, _ALIGNED.format(id=kind)).withColumnRenamed("id", id_col)


def score_links(aligned: DataFrame, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Replace ``links`` by n_best and count_sum, from how many documents of the corpus hold each pair linked.

    ``n_best`` counts the links to a partner that no other partner of the left id
    beats, ``count_sum`` adds up the documents of all links' pairs. Links outnumber
    the different pairs by far, so links stay where they are and the pairs come to
    them, ``pairs_at_once`` at a time.
    """
    aligned = stage(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-tokens")
    links = aligned.select("_row", F.explode("links").alias("link")).select("_row", "link.*")
    best = F.max("documents").over(Window.partitionBy("a"))
    pairs = stage(
        links.groupBy("a", "b").agg(F.count("*").alias("documents")).withColumn("is_best", F.col("documents") == best), "token-pairs"
    )
    parts = -(-pairs.count() // pairs_at_once) or 1
    found = []
    for part in range(parts):
        some = pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(parts)) == part)
        found.append(
            links.join(F.broadcast(some), ["a", "b"])
            .groupBy("_row")
            .agg(F.sum(F.when(F.col("is_best"), F.col("n"))).alias("n_best"), F.sum(F.col("n") * F.col("documents")).alias("count_sum"))
        )
    totals = found[0]
    for more in found[1:]:
        totals = totals.union(more)
    if parts > 1:
        totals = totals.groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("links").join(totals, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
