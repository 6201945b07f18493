"""Row-by-row comparisons and audits of indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecsift.functions.vectors import vector_problem
from vecsift.operators.validate import NULL_DOCUMENT, NULL_ID
from vecsift.session import fresh_work_dir

OK = "ok"
ONLY_IN_SOURCE = "only_in_source"
ONLY_IN_REPLICA = "only_in_replica"
DIFFERENT = "different"
NEW = "new"
CHANGED = "changed"


def row_status(dim: int) -> Column:
    """First problem of a stored index row, or ``ok``."""
    problem = vector_problem(F.col("embedding"), dim)
    return (
        F.when(F.col("id").isNull(), F.lit(NULL_ID))
        .when(F.col("document").isNull(), F.lit(NULL_DOCUMENT))
        .when(problem.isNotNull(), problem)
        .otherwise(F.lit(OK))
    )


def vector_audit(indexes: Sequence[tuple[str, DataFrame, int]]) -> DataFrame:
    """Rows per index and first problem: ``index_name, status, rows``.

    Every row is counted once; the partial aggregation leaves at most seven
    rows per index and partition to shuffle.
    """
    parts = [
        df.select(F.lit(name).alias("index_name"), row_status(dim).alias("status"))
        for name, df, dim in indexes
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("index_name", "status").agg(F.count(F.lit(1)).alias("rows"))


def _differs(left: str, right: str, fields: Sequence[str]) -> Column:
    cond = F.lit(False)
    for f in fields:
        cond = cond | ~F.col(f"{left}.{f}").eqNullSafe(F.col(f"{right}.{f}"))
    return cond


def compare_indexes(source: DataFrame, replica: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Ids that are in one index only, or in both with any field different.

    Text compares by code points, NULL equals NULL, arrays compare by length
    and element. Both sides are shuffled once by id (full outer join).
    """
    s = source.select(F.struct(*fields).alias("s"), F.col("id").alias("_sid"))
    r = replica.select(F.struct(*fields).alias("r"), F.col("id").alias("_rid"))
    joined = s.join(r, s["_sid"] == r["_rid"], "full_outer")
    status = (
        F.when(F.col("_rid").isNull(), F.lit(ONLY_IN_SOURCE))
        .when(F.col("_sid").isNull(), F.lit(ONLY_IN_REPLICA))
        .when(_differs("s", "r", [f for f in fields if f != "id"]), F.lit(DIFFERENT))
    )
    return joined.select(F.coalesce("_sid", "_rid").alias("id"), status.alias("status")).where(
        F.col("status").isNotNull()
    )


def refresh_delta(selected: DataFrame, index: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Selected rows that are new to the index or differ from the stored row.

    The selection is written once, since it's read twice. Its ids, which Spark
    broadcasts while they are few, first reduce the index to the selected rows, so
    that the rest of the index isn't shuffled. No vectors are read.
    """
    spark = selected.sparkSession
    path = fresh_work_dir(spark, "selected")
    selected.select("id", *fields).write.parquet(path)
    selected = spark.read.parquet(path)
    known = index.join(selected.select("id"), "id", "left_semi")
    idx = known.select(F.col("id").alias("_iid"), F.struct(*fields).alias("i"))
    sel = selected.select(F.col("id").alias("_sid"), F.struct(*fields).alias("s"))
    joined = sel.join(idx, sel["_sid"] == idx["_iid"], "left")
    change = F.when(F.col("_iid").isNull(), F.lit(NEW)).when(_differs("s", "i", fields), F.lit(CHANGED))
    return joined.select(F.col("_sid").alias("id"), change.alias("change")).where(F.col("change").isNotNull())
