"""Keep, drop or repeat rows by decisions that were made on narrow copies of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_keys(text_hash: Column, *others: Column) -> list[Column]:
    """Two keys without nulls for rows that agree in text and ``others``."""
    return [F.xxhash64(text_hash, *others).alias("_key"), text_hash.alias("_text_key")]


def repeat_rows(documents: DataFrame, decisions: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """All columns of ``documents``, each row as often as decided.

    ``decisions`` holds _key, _text_key, ``n``, the number of rows that share the keys, and ``copies``, how many of
    them to return together; rows without a decision stay once. Rows with the same keys are interchangeable: one stands for all.
    """
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("row"), *keys)
    names = ["_key", "_text_key"]
    single = rows.join(decisions, names, "left").where("n is null or n = 1").select("row", F.coalesce("copies", F.lit(1)).alias("copies"))
    # Copies of one row collapse before they are shuffled, however many there are.
    several = rows.join(decisions.where("n > 1 and copies > 0"), names).groupBy(*names).agg(F.first("row").alias("row"), F.first("copies").alias("copies"))
    chosen = single.union(several.select("row", "copies")).where("copies > 0")
    return chosen.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies").cast("long")))).select("row.*")
