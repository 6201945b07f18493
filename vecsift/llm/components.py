"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecsift.llm.staging import stage


def _to_smallest(links: DataFrame, keep: str) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself.

    ``keep`` is ``larger`` (neighbours above the node) or ``smaller`` (those
    below it and the node itself). The smallest neighbour is a pre-aggregated
    minimum and comes back by a join, which Spark can split for a node with
    very many links.
    """
    if keep == "larger":
        both = links.union(links.select("b", "a").toDF("a", "b"))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).withColumn("m", F.least("m", "node"))
    joined = both.join(least, both["a"] == least["node"])
    moved = joined.where("b > a" if keep == "larger" else "b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if keep == "smaller":
        moved = moved.union(least.select("node", "m").toDF("a", "b"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link: columns node and root.

    ``links`` has two columns of one orderable type. Alternating large-star and
    small-star steps turn each component into a star around its smallest
    node. Every round is written to the shared work folder.
    """
    links = stage(links.toDF("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        links = stage(_to_smallest(_to_smallest(links, "larger"), "smaller"), "links")
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
