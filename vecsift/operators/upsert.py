"""Keyed upserts: whole-row replacement, last write wins.

Spark picks the joins. A small set of new rows is broadcast at run time, so the
stored rows stream past it without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, key: str, order: Sequence[str], *, count_first: bool = False) -> DataFrame:
    """One row per key: the row with the largest ``order`` values.

    ``max_by`` aggregates partially before the shuffle, so a key written
    thousands of times sends one row per map task. With ``count_first`` the keys
    are counted before, and where none is repeated no row is moved. That pays
    for wide rows read from files, of which the count reads only the key.
    """
    cols = [c for c in rows.columns if c != key]
    if count_first and (rows.groupBy(key).count().agg(F.max("count")).first()[0] or 0) < 2:
        return rows.select(key, *cols)
    order_key = F.struct(*[F.col(c) for c in order])
    best = rows.groupBy(key).agg(F.max_by(F.struct(*cols), order_key).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def upsert(
    old: DataFrame, new: DataFrame, key: str = "id", *, newer: str | None = None, new_keys: DataFrame | None = None
) -> DataFrame:
    """Rows of ``old`` whose key is not in ``new``, plus all of ``new``.

    ``new`` must hold one row per key. With ``newer`` set, a new row only
    replaces a stored row whose ``newer`` value is not larger, so late,
    older data never overwrites newer data. Without it, ``new_keys`` may be the keys
    of ``new`` in a table of their own, whose size Spark knows before it plans the join.
    """
    new = new.select(*old.columns)
    if newer:
        late = F.col(newer).isNotNull() & ~F.coalesce(F.col("_newer") >= F.col(newer), F.lit(False))
        outdated = old.select(key, newer).join(new.select(key, F.col(newer).alias("_newer")), key).where(late)
        new, new_keys = new.join(outdated, key, "left_anti"), None
    return old.join(new.select(key) if new_keys is None else new_keys, key, "left_anti").unionByName(new)
