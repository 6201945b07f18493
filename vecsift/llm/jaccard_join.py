"""Near duplicates: documents whose word shingles have a Jaccard similarity of at least a threshold.

1. Every text becomes a sketch: the size and digest of its shingle set and one
   hash per band of min-hash values. Texts with equal sets are one class.
2. Classes that share a band are candidates. Bands are so many that two sets at
   the threshold miss each other once in ten million times. Connected
   candidates form a block, and only members of blocks give their shingles.
3. Inside a block, T-occurrence search finds the linked sets. A set linked to a
   query shares at least T of its shingles, so it stands on T of the query's
   inverted lists. DivideSkip merges the short lists with a heap, keeps the sets
   counted often enough, and looks those up in the long lists by binary search.

A block larger than ``BLOCK_SHINGLES`` is cut into parts that all hold the
block's first member. Sets that don't connect to it in their own part are then
searched for in every other part, so no link is lost.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecsift.llm.components import components
from vecsift.llm.repeats import repeat_rows, row_keys
from vecsift.llm.staging import stage
from vecsift.llm.words import NON_SPACE, column_slices, mix, read_words, window_hashes

SHINGLE_WORDS = 5
PERCENT = 80
BAND_ROWS = 5
MISSED = 1e-7
BLOCK_SHINGLES = 4_000_000
PROBE_COST = 0.001  # of one step of a binary search, against one step of the heap; it divides short lists from long ones
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer than ``width`` words make one shingle, none an empty set."""
    for _, part in column_slices(texts):
        words = read_words(part, NON_SPACE)
        shingles = window_hashes(words.hashes, width)
        for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
            if b - a >= width:
                yield np.unique(shingles[a : b - width + 1])
            else:
                yield window_hashes(words.hashes[a:b], b - a) if b > a else np.zeros(0, dtype=np.uint64)


class Sketcher:
    """Band hashes of shingle sets by one-permutation min-hash.

    The hash range is cut into one bin per value and each bin keeps its
    smallest hash. A bin without hashes takes the smallest of all hashes
    under a permutation of its own, so every value agrees with probability J.
    """

    def __init__(self, percent: int):
        self.bands = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))
        n = self.bands * BAND_ROWS
        self.edges = np.array([(i << 64) // n for i in range(n)], dtype=np.uint64)
        self.salts = mix(np.arange(1, n + 1, dtype=np.uint64))
        self.deal = np.random.default_rng(1).permutation(n)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        first = np.searchsorted(shingles, self.edges)
        empty = first == np.append(first[1:], len(shingles))
        values = shingles[np.minimum(first, len(shingles) - 1)]
        if empty.any():
            values[empty] = ((shingles ^ self.salts[empty, None]) * _ODD).min(axis=1)
        rows = values[self.deal].reshape(self.bands, BAND_ROWS)
        band = np.arange(self.bands, dtype=np.uint64)
        for k in range(BAND_ROWS):
            band = mix(band * _ODD + rows[:, k])
        return band


class ShingleIndex:
    """Inverted lists of a block's shingle sets, sorted by shingle and set."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.sizes = percent, np.array([len(s) for s in sets], dtype=np.int64)
        values, of = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        self.values, shingle = np.unique(values, return_inverse=True)
        self.entries = np.sort(shingle * len(sets) + of)
        self.starts = np.searchsorted(self.entries, np.arange(len(self.values) + 1) * len(sets))

    def search(self, query: np.ndarray) -> np.ndarray:
        """Numbers of the sets that are similar enough to ``query``."""
        n, none = len(self.sizes), np.zeros(0, dtype=np.int64)
        at = np.minimum(np.searchsorted(self.values, query), len(self.values) - 1)
        lists = at[self.values[at] == query]
        least = -(-len(query) * self.percent // 100)  # a linked set shares at least this many shingles
        if not len(query) or len(lists) < least:
            return none
        length = self.starts[lists + 1] - self.starts[lists]
        lists = lists[np.argsort(length, kind="stable")]
        n_long = min(least - 1, int(least / (PROBE_COST * math.log2(length.max() + 1) + 1)))
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        merged = heapq.merge(*((self.entries[self.starts[s] : self.starts[s + 1]] - s * n).tolist() for s in short))
        counts = [(k, c) for k, g in groupby(merged) if (c := sum(1 for _ in g)) >= least - n_long]
        if not counts:
            return none
        found, shared = np.array(counts, dtype=np.int64).T
        for part in np.array_split(np.arange(len(found)), len(found) * len(long) // 4_000_000 + 1):
            wanted = long[:, None] * n + found[part]
            place = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
            shared[part] += (self.entries[place] == wanted).sum(axis=0)
        union = len(query) + self.sizes[found] - shared
        return found[100 * shared >= self.percent * union]


class Groups:
    """Disjoint groups of 0 to n - 1, and the largest of them."""

    def __init__(self, n: int):
        self.parent, self.size, self.largest = list(range(n)), [1] * n, 0

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        if a == b:
            return False
        if self.size[a] < self.size[b]:
            a, b = b, a
        self.parent[b], self.size[a] = a, self.size[a] + self.size[b]
        if self.size[a] > self.size[self.root(self.largest)]:
            self.largest = a
        return True


def link_block(sets: list[np.ndarray], percent: int = PERCENT) -> tuple[list[tuple[int, int]], Groups]:
    """Links that connect all linked sets of a block, and the groups they make.

    Members of the largest group needn't be searched for: a link from them leads
    into their own group or to a set that has been searched for itself.
    """
    index, groups, links = ShingleIndex(sets, percent), Groups(len(sets)), []
    waiting, searched = list(range(len(sets))), True
    while searched:
        searched, later = False, []
        for x in waiting:
            if len(sets) > 1 and groups.size[groups.root(x)] > 1 and groups.root(x) == groups.root(groups.largest):
                later.append(x)
                continue
            searched = True
            links += [(x, y) for y in index.search(sets[x]).tolist() if groups.join(x, y)]
        waiting = later
    return links, groups


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows of each block part, given in order; a block part is held whole."""

    def rows() -> Iterator[dict]:
        for batch in batches:
            sets = batch.column("shingles")
            values = np.asarray(sets.values).view(np.uint64)
            offsets = np.asarray(sets.offsets)
            for i, row in enumerate(batch.drop_columns(["shingles"]).to_pylist()):
                yield row | {"shingles": values[offsets[i] : offsets[i + 1]].copy()}

    for _, block in groupby(rows(), key=lambda r: (r["root"], r["part"], r["queries"])):
        yield list({(r["member"], r["asked"]): r for r in block}.values())


def _search_within(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links inside each block part; a member that isn't connected to the block's first one comes with itself."""
    for block in _blocks(batches):
        block.sort(key=lambda r: r["member"] != r["root"])
        links, groups = link_block([r["shingles"] for r in block], percent)
        out = [(block[a]["member"], block[b]["member"]) for a, b in links]
        if block[0]["parts"] > 1:
            out += [(r["member"],) * 2 for i, r in enumerate(block) if groups.root(i) != groups.root(0)]
        yield _links(out)


def _search_across(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the sets asked for and the members of one block part."""
    for block in _blocks(batches):
        members = [r for r in block if not r["asked"]]
        asked = [r for r in block if r["asked"]]
        if members and asked:
            index, groups = ShingleIndex([r["shingles"] for r in members], percent), Groups(len(block))
            yield _links(
                [
                    (r["member"], members[y]["member"])
                    for i, r in enumerate(asked, len(members))
                    for y in index.search(r["shingles"]).tolist()
                    if groups.join(i, y)
                ]
            )


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _sketches(documents: DataFrame, width: int, percent: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = Sketcher(percent)
        for batch in batches:
            sizes, digests, bands = [], [], []
            for shingles in shingle_sets(batch.column("text"), width):
                sizes.append(len(shingles))
                digests.append(np.array([shingles.sum(), mix(shingles).sum()], dtype=np.uint64).tobytes())
                bands.append(sketcher(shingles).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("text_hash"),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                names=["id", "text_hash", "n_shingles", "digest", "bands"],
            )

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(
        sketch, f"id {kind}, text_hash long, n_shingles long, digest binary, bands array<bigint>"
    )


def _candidate_blocks(classes: DataFrame) -> DataFrame:
    """Columns member and root of every class that shares a band with another one, directly or through others."""
    bands = classes.select("member", F.explode("bands").alias("band"))
    shared = (
        bands.groupBy(F.col("band").alias("_band"))
        .agg(F.min("member").alias("first"), F.max("member").alias("last"))
        .where("first < last")
        .drop("last")
    )
    links = bands.join(shared, F.col("band") == F.col("_band")).where("member <> first").select("member", "first")
    return components(links).toDF("member", "root")


def _block_links(documents: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between classes that connect every linked pair."""
    blocks = _candidate_blocks(classes)
    members = classes.select("member", "id", "text_hash", "n_shingles").join(blocks, "member")
    parts = members.groupBy(F.col("root").alias("_root")).agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts")
    )
    wanted = members.join(parts, F.col("root") == F.col("_root")).select(
        "member", "root", "parts", F.col("id").alias("_id"), F.col("text_hash").alias("_hash")
    )

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), width)]
            columns = [batch.column(c) for c in ("member", "root", "parts")] + [pa.array(sets, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["member", "root", "parts", "shingles"])

    same = documents["id"].eqNullSafe(F.col("_id")) & (documents["text_hash"] == F.col("_hash"))
    sets = stage(
        documents.join(wanted, same)
        .select("member", "root", "parts", "text")
        .mapInArrow(read_sets, "member long, root long, parts int, shingles array<bigint>"),
        "shingle-sets",
    )
    part = F.pmod(F.xxhash64("member"), F.col("parts")).cast("int")
    every_part = F.sequence(F.lit(0), F.col("parts") - 1)
    dealt = sets.withColumn("queries", F.lit(0)).withColumn("asked", F.lit(False))
    within = stage(
        _in_blocks(dealt.withColumn("part", F.explode(F.when(F.col("member") == F.col("root"), every_part).otherwise(F.array(part))))).mapInArrow(
            lambda batches: _search_within(batches, percent), "a long, b long"
        ),
        "block-links",
    )
    # Members of a divided block that don't connect to its first member are looked for in all of its parts.
    apart = sets.join(within.where("a = b").select(F.col("a").alias("member")).distinct(), "member")
    loads = apart.groupBy("root").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).cast("int").alias("loads"))
    load = F.pmod(F.xxhash64("member", F.lit(1)), F.col("loads")).cast("int")
    asked = (
        apart.join(loads, "root")
        .select("member", "root", "parts", "shingles", load.alias("queries"), F.lit(True).alias("asked"), F.explode(every_part).alias("part"))
    )
    searched = (
        sets.join(loads, "root")
        .withColumn("queries", F.explode(F.sequence(F.lit(0), F.col("loads") - 1)))
        .select("member", "root", "parts", "shingles", "queries", F.lit(False).alias("asked"), part.alias("part"))
    )
    across = _in_blocks(asked.union(searched)).mapInArrow(
        lambda batches: _search_across(batches, percent), "a long, b long"
    )
    return within.union(across)


def _in_blocks(sets: DataFrame) -> DataFrame:
    keys = ["root", "part", "queries"]
    return sets.repartition(*keys).sortWithinPartitions(*keys)


def _groups(documents: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """One row per document: id, text_hash, n_shingles, component_id and ``root``, which no two groups share.

    Documents without shingles have neither of the last two.
    """
    rows = documents.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text")
    )
    sketches = stage(_sketches(rows, width, percent), "sketches")
    classes = stage(
        sketches.where("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min(F.struct("id", "text_hash")).alias("one"), F.min("id").alias("least_id"), F.first("bands").alias("bands"))
        .select("digest", "n_shingles", "one.id", "one.text_hash", "least_id", "bands")
        .withColumn("member", F.monotonically_increasing_id()),
        "shingle-classes",
    )
    linked = components(_block_links(rows, classes, width, percent)).toDF("member", "root")
    named = classes.select("digest", "member", "least_id").join(linked, "member", "left").withColumn(
        "root", F.coalesce("root", "member")
    )
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    found = named.join(least, "root").select(F.col("digest").alias("_digest"), "component_id", "root")
    return sketches.join(found, (F.col("digest") == F.col("_digest")) & (F.col("n_shingles") > 0), "left").select(
        "id", "text_hash", "n_shingles", "component_id", "root"
    )


def near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = SHINGLE_WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """One row per document: id, n_shingles and component_id, the smallest id reachable by links.

    Two documents link when 100 * shared shingles >= ``percent`` * shingles of
    either. Null texts and texts without words have no shingles and link with
    nothing. Repeated ids are documents of their own; an empty table gives no rows.
    """
    return _groups(documents, id_col, text_col, width, percent).select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = SHINGLE_WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """One row of each group of linked documents, the one with the smallest id (null ids last), with all columns.

    A row that occurs several times stays once. Texts without words belong to no group and all stay.
    """
    groups = stage(_groups(documents, id_col, text_col, width, percent).where("root is not null"), "groups")
    place = F.struct(F.col("id").isNull().alias("last"), "id", "text_hash")
    first = groups.groupBy("root").agg(F.min(place).alias("first"))
    decisions = (
        groups.groupBy("root", "id", "text_hash")
        .agg(F.count("*").alias("n"))
        .join(first, "root")
        .select(*row_keys(F.col("text_hash"), F.col("id")), "n", place.eqNullSafe(F.col("first")).cast("long").alias("copies"))
        .where("n > 1 or copies = 0")
    )
    return repeat_rows(documents, decisions, row_keys(F.xxhash64(text_col), F.col(id_col)))
