"""Exact duplicates by sorting content.

Spark samples splitters and range-partitions the normalised texts by how they
open, an external sort brings equal texts next to each other, and a window
compares neighbours in full. Splitters hold only the first ``SPLITTER_CHARS``
characters, because Spark gathers the sampled ones on the driver.

Texts that open alike can't be parted by splitters. Where they are too many bytes
for one range, they are dealt over ``SLICES`` slices that sort apart. The slices' runs
of one text, one narrow row each, then meet by SHA-256 digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecsift.llm.staging import stage

SLICES = 1024
SPLITTER_CHARS = 64
RANGE_BYTES = 16 << 20
MAX_CROWDED = 10_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only and read null as an empty text."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)


def _crowded_openings(rows: DataFrame, range_bytes: int) -> DataFrame:
    """Openings whose texts exceed ``range_bytes``; beyond ``MAX_CROWDED`` only the largest.

    Each opening left out then holds less than one part in ``MAX_CROWDED`` of all bytes.
    """
    sizes = rows.groupBy("opening").agg(F.sum(F.octet_length("body")).alias("bytes"))
    return sizes.where(F.col("bytes") > range_bytes).orderBy(F.desc("bytes"), "opening").limit(MAX_CROWDED).select("opening", F.lit(True).alias("crowded"))


def mark_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept and text_sha256.

    ``keep`` says which identifier of a group stays, the smallest or the
    largest; null identifiers stay only in groups that have no other. Rows that
    repeat the kept row's identifier are kept with it. Only the two named columns are read.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    rows = documents.select(F.col(id_col).alias("id"), lower_ascii(F.col(text_col)).alias("body"))
    rows = rows.withColumn("opening", F.substring("body", 1, SPLITTER_CHARS))
    # At most MAX_CROWDED rows of SPLITTER_CHARS characters, so every executor can hold them.
    dealt = rows.join(F.broadcast(_crowded_openings(rows, range_bytes)), "opening", "left").withColumn(
        "slice", F.when(F.col("crowded"), 1 + F.pmod(F.xxhash64("id"), F.lit(SLICES))).otherwise(0)
    )
    same = Window.partitionBy("opening", "slice", "body")
    runs = (
        dealt.repartitionByRange("opening", "slice")
        .withColumns({"keep_id": best("id").over(same), "group_size": F.count("*").over(same)})
        .select("id", F.sha2("body", 256).alias("text_sha256"), "slice", "keep_id", "group_size")
    )
    runs = stage(runs, "equal-texts")
    sliced = runs.where("slice > 0")
    by_slice = sliced.groupBy("text_sha256", "slice").agg(F.first("keep_id").alias("keep_id"), F.first("group_size").alias("group_size"))
    whole = by_slice.groupBy("text_sha256").agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    # Back to the slices first, so that the copies of one text stay spread over them.
    whole = by_slice.select("text_sha256", "slice").join(whole, "text_sha256")
    joined = sliced.select("id", "text_sha256", "slice").join(whole, ["text_sha256", "slice"])
    return runs.where("slice = 0").unionByName(joined).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
