"""Shards of near-equal bytes by best-fit-decreasing bin packing.

Documents with equal texts form a group that is never split. Groups of one
size are interchangeable, so the packing works on the table of group sizes
and their counts. That table grows with the variety of sizes, not with the
number of documents, and its result, runs of equal groups per shard, is joined
back to the groups.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecsift.llm.ranks import number_rows
from vecsift.llm.staging import stage


class CapacityTree:
    """Bins keyed by remaining capacity in a balanced binary tree over the capacity's bits."""

    def __init__(self, capacity: int):
        self.depth = capacity.bit_length()
        self.count: Counter[tuple[int, int]] = Counter()
        self.bins: dict[int, list[int]] = defaultdict(list)

    def _change(self, left: int, by: int) -> None:
        for level in range(self.depth + 1):
            self.count[level, left >> level] += by

    def add(self, left: int, shard: int) -> None:
        self._change(left, 1)
        self.bins[left].append(shard)

    def remove(self, left: int, shard: int) -> None:
        self._change(left, -1)
        self.bins[left].remove(shard)

    def tightest(self, need: int) -> int | None:
        """The smallest remaining capacity of at least ``need``."""
        if self.count[0, need]:
            return need
        for level in range(self.depth + 1):
            node = need >> level
            if node % 2 == 0 and self.count[level, node + 1]:
                node += 1
                while level:
                    level -= 1
                    node = 2 * node if self.count[level, 2 * node] else 2 * node + 1
                return node
        return None


def pack(sizes: Iterable[tuple[int, int]], capacity: int, shards: int | None = None) -> list[tuple[int, int, int, int]]:
    """Pack ``sizes`` = (group size, number of groups) into bins: rows (size, first, last, shard).

    Groups go in from the largest size down, each into the fullest bin that
    still takes it. A new bin is opened when none does; once ``shards`` bins are
    open, the emptiest one takes the group beyond its capacity. A group larger
    than ``capacity`` gets a bin of its own.
    """
    tree, left, out = CapacityTree(capacity), [], []
    for size, groups in sorted(sizes, reverse=True):
        placed = 0
        while placed < groups:
            room = tree.tightest(size) if size <= capacity else None
            if room is not None:
                shard = tree.bins[room][-1]
                tree.remove(room, shard)
            elif shards is None or len(left) < shards:
                shard, room = len(left), capacity
                left.append(capacity)
            else:
                shard = max(range(len(left)), key=left.__getitem__)
                room = left[shard]
                if room >= 0:
                    tree.remove(room, shard)
            n = min(groups - placed, max(1, room // size))
            left[shard] = room - n * size
            if left[shard] >= 0:
                tree.add(left[shard], shard)
            out.append((size, placed, placed + n - 1, shard))
            placed += n
    return out


def even_capacity(sizes: list[tuple[int, int]], shards: int) -> int:
    """Bytes per shard when groups above the average have shards of their own."""
    total, open_shards = sum(size * n for size, n in sizes), shards
    for size, n in sorted(sizes, reverse=True):
        for _ in range(n):
            if open_shards == 1 or size * open_shards <= total:
                return max(1, -(-total // open_shards))
            total, open_shards = total - size, open_shards - 1
    return max(1, -(-total // open_shards))


def shard_documents(
    documents: DataFrame,
    shards: int | None = 16,
    capacity: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Give every document a shard and a gapless slot in it: id, text_sha256, size, text_crc32, shard, slot.

    Size is the text's UTF-8 bytes plus one; null counts as an empty text.
    With ``shards`` the sizes of that many shards come near each other; with
    ``capacity`` alone as few shards as possible of that many bytes are filled.
    An empty table gives no rows. The result depends only on the rows.
    """
    if shards is None and capacity is None:
        raise ValueError("give shards or capacity")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stage(
        documents.select(
            F.col(id_col).alias("id"),
            F.sha2(text, 256).alias("text_sha256"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
        ),
        "shard-sizes",
    )
    groups = stage(rows.groupBy("text_sha256").agg(F.sum("size").alias("bytes")), "shard-groups")
    counts = [(r["bytes"], r["n"]) for r in groups.groupBy("bytes").agg(F.count("*").alias("n")).toLocalIterator()]
    runs = pack(counts, capacity or even_capacity(counts, shards), shards)
    packed = documents.sparkSession.createDataFrame(runs, "_size long, _from long, _to long, shard int")
    placed = (
        number_rows(groups, "bytes", [F.col("text_sha256")], ["text_sha256"], "place")
        .join(packed, (F.col("bytes") == F.col("_size")) & F.col("place").between(F.col("_from"), F.col("_to")))
        .select("text_sha256", "shard")
    )
    sharded = stage(rows.join(placed, "text_sha256"), "shards")
    return number_rows(sharded, "shard", [F.col("id"), F.col("text_sha256")], ["id", "text_sha256"], "slot")
