"""Gapless numbering of rows inside groups of any size.

A plain ``row_number`` puts a whole group into one task. Here each group is
cut into blocks of about ``rows_per_block`` rows by a hash; rows are numbered
inside their block, and the blocks' sizes, one row each, give every block its
first number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 5_000


def number_rows(
    df: DataFrame,
    group: str,
    order: list[Column],
    spread: list[str],
    into: str,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add column ``into``: 0, 1, 2, ... within each value of ``group`` (null is a value of its own).

    ``spread`` names the columns whose hash picks a row's block, and ``order``
    sorts the rows inside a block. Rows that agree in both are interchangeable.
    """
    sizes = df.groupBy(F.col(group).alias("_group")).agg(F.ceil(F.count("*") / rows_per_block).alias("_blocks"))
    blocked = (
        df.join(sizes, F.col(group).eqNullSafe(F.col("_group")))
        .withColumn("_block", F.pmod(F.xxhash64(*spread), F.col("_blocks")))
        .drop("_group", "_blocks")
    )
    before = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        blocked.groupBy(F.col(group).alias("_g"), F.col("_block").alias("_b"))
        .agg(F.count("*").alias("_n"))
        .select("_g", "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order))
    return (
        blocked.withColumn("_row", inside)
        .join(firsts, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_block") == F.col("_b")))
        .withColumn(into, (F.col("_first") + F.col("_row") - 1).cast("long"))
        .drop("_g", "_b", "_first", "_row", "_block")
    )
