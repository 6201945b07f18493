"""Mix sources to target weights by systematic sampling.

Every document of a source is expected in the mix target / source size times.
The prefix sum of these expectations, moved by one random offset per source,
crosses integer boundaries; a document enters the mix once per boundary that
falls into its step. Documents are ordered by size, so that the words taken
stay within about one document of the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecsift.llm.ranks import number_rows
from vecsift.llm.repeats import repeat_rows, row_keys
from vecsift.llm.staging import stage

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """Words to take from each source, given one row per source (source, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total size. No source gives more than ``max_repeats`` times its size;
    what it can't give is shared again by weight. The capped sources are those
    with the least room per weight, so one running sum in that order finds them.
    One narrow row per source passes through a single task.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    ranked = (
        sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(max_repeats))
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
    )
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    filled = ranked.withColumn("share", left / F.sum("weight").over(after)).withColumn(
        "full", F.col("share") * F.col("weight") >= F.col("cap")
    )
    # The first source that isn't full has the share that all the others get.
    level = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), "rank", "share"))).over(everything)
    return filled.withColumn("level", level["share"]).select(
        "source",
        "source_size",
        F.when(F.col("full"), F.col("cap")).otherwise(F.col("level") * F.col("weight")).alias("target"),
    )


def mix_sources(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    max_repeats: float = MAX_REPEATS,
    seed: int = 7,
) -> DataFrame:
    """Say how often each document enters the mix: id, text_hash, source, size, source_size, target, copies.

    The result depends only on the rows and ``seed``. Documents without words
    add nothing and take no copies; a null source is a source of its own. Rows
    that agree in id, source and text are interchangeable.
    """
    rows = stage(
        documents.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text_col).alias("text_hash"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
        ),
        "mix-sizes",
    )
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    targets = targets.withColumnRenamed("source", "_source")
    ranked = number_rows(
        rows, "source", [F.desc("size"), F.col("id"), F.col("text_hash")], ["id", "text_hash"], "place"
    )
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.col("source"), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    crossed = F.floor((F.col("place") + 1) * expected + offset) - F.floor(F.col("place") * expected + offset)
    return ranked.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "id",
        "text_hash",
        "source",
        "size",
        "source_size",
        "target",
        F.when(F.col("size") > 0, crossed).otherwise(0).cast("long").alias("copies"),
    )


def take_mix(
    documents: DataFrame, copies: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """The mix itself: every document repeated as often as ``mix_sources`` says, with the documents' columns.

    Rows that agree in id, source and text enter as often as all of them together should.
    """
    keys = row_keys(F.col("text_hash"), F.col("id"), F.col("source"))
    decisions = copies.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("copies").alias("copies"))
    return repeat_rows(documents, decisions, row_keys(F.xxhash64(text_col), F.col(id_col), F.col(source_col)))
