"""Keeping indexes in step with moderation and with what people search for."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecsift.functions.encoders import Encoder, embed
from vecsift.operators.selection import current_stories, story_documents
from vecsift.operators.validate import MAX_N
from vecsift.plans.textsearch import rank_by_text
from vecsift.session import write_once
from vecsift.sources.index_store import IndexStore


def remove_hidden(store: IndexStore, names: Sequence[str], items: DataFrame) -> DataFrame:
    """Remove the documents that moderation has hidden from every index of ``names``: index_name and id of each.

    A document goes when the latest capture of its archive item is dead. The removed ids are also
    written beside their index. An index that holds no hidden document keeps its version.
    """
    latest = items.groupBy(F.col("id").cast("string").alias("id")).agg(F.max_by("dead", "fetched_at").alias("dead"))
    hidden = write_once(latest.where("dead").select("id"), "hidden")
    lists = []
    for name in names:
        rows = store.read(name)
        path = f"{store.root}/{name}/removed-{uuid.uuid4().hex[:12]}"
        rows.select("id").join(hidden, "id", "left_semi").write.parquet(path)
        removed = store.spark.read.schema("id string").parquet(path)
        if not removed.isEmpty():
            store.commit(name, rows.join(removed, "id", "left_anti").select(rows.columns))
        lists.append(removed.select(F.lit(name).alias("index_name"), "id"))
    return reduce(DataFrame.unionByName, lists)


def fill_search_gaps(
    store: IndexStore, name: str, items: DataFrame, requests: DataFrame, encoder: Encoder, max_n: int = MAX_N
) -> DataFrame:
    """Add the archive stories that ``requests`` would have found to index ``name``.

    Every titled story that the index lacks competes with the indexed ones for the requests' results.
    Returns id, document, requests (how many results hold the story) and best_rank of those added.
    """
    store.check_encoder(name, encoder.name, encoder.dim)
    index = store.read(name)
    absent = story_documents(current_stories(items)).join(index.select("id"), "id", "left_anti")
    absent = write_once(embed(absent, "document", encoder), "absent-stories")
    pool = index.select("id", "embedding", F.lit(False).alias("absent")).unionByName(
        absent.select("id", "embedding", F.lit(True).alias("absent"))
    )
    hits = rank_by_text(pool, requests, encoder, max_n, payload=("absent",)).where("absent")
    wanted = hits.groupBy("id").agg(F.count("*").alias("requests"), F.min("rank").alias("best_rank"))
    found = write_once(absent.join(wanted, "id"), "found-stories")
    if not found.isEmpty():
        store.upsert(name, found)
    return found.select("id", "document", "requests", "best_rank")
