"""Copying an index into another: append (upsert by id), recreate, or error.

Counts are gathered with ``DataFrame.observe`` while the copy is written, so
the source is read once. The destination switches to the new version only
after it has been written completely. An append joins the copied rows to
the destination's by id.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vecsift.functions.vectors import vector_problem
from vecsift.operators.validate import check_documents
from vecsift.sources.definitions import clone_definition, dimension_of, encoder_of
from vecsift.sources.index_store import INDEX_COLUMNS, IndexRefused, IndexStore, conform

APPEND = "append"
RECREATE = "recreate"
ERROR = "error"
MODES = (APPEND, RECREATE, ERROR)


@dataclass
class CopyReport:
    """Rows in the source, copied, failed, and in the destination afterwards."""

    source_count: int
    success_count: int
    error_count: int
    final_count: int

    def frame(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(self.source_count, self.success_count, self.error_count, self.final_count)],
            "source_count bigint, success_count bigint, error_count bigint, final_count bigint",
        )


@dataclass
class CopyResult:
    """The destination after the copy, and the copy's counts."""

    index: DataFrame
    report: CopyReport


def copy_index(store: IndexStore, source: str, dest: str, mode: str = ERROR,
               target: IndexStore | None = None, need_document: bool = True) -> CopyResult:
    """Copy every valid row of ``source`` into ``dest``, in the same store or in ``target``.

    A row is copied when id and document are present and its vector is
    usable for the source's length; others fail and are counted. Without
    ``need_document`` only the vector counts. An absent
    destination is created with the source's definition, less the settings
    of one index instance. ``append`` upserts into an existing destination,
    which must use the same encoder; ``recreate`` replaces its rows and
    definition; ``error`` refuses an existing destination.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    if not store.exists(source):
        raise IndexRefused(f"source index {source!r} does not exist")
    src_def = store.definition(source)
    dim = dimension_of(src_def)
    target = target or store
    present = target.exists(dest)
    if present and mode == ERROR:
        raise IndexRefused(f"destination index {dest!r} exists; choose append or recreate")
    if present and mode == APPEND:
        dst_enc = encoder_of(target.definition(dest))
        if dst_enc != encoder_of(src_def) or dimension_of(target.definition(dest)) != dim:
            raise IndexRefused(f"encoders differ: {encoder_of(src_def)!r} into {dst_enc!r}")
    rows = conform(store.read(source))
    rows = check_documents(rows, dim) if need_document else rows.withColumn("reason", vector_problem(F.col("embedding"), dim))
    seen = Observation("copy_source")
    rows = rows.observe(
        seen, F.count(F.lit(1)).alias("source"), F.count_if(F.col("reason").isNull()).alias("ok")
    )
    accepted = rows.where(F.col("reason").isNull()).select(*INDEX_COLUMNS)
    if present and mode == APPEND:
        version = target.upsert(dest, accepted)
    else:
        version = target.commit(dest, accepted, clone_definition(src_def), meta={})
    final_rows = target.read(dest).count()
    got = seen.get
    report = CopyReport(int(got["source"]), int(got["ok"]), int(got["source"]) - int(got["ok"]), final_rows)
    # The counts are kept beside the destination, one small table per copy.
    report.frame(store.spark).coalesce(1).write.mode("errorifexists").parquet(
        f"{target.root}/{dest}/copy-report-{version:08d}"
    )
    return CopyResult(target.read(dest), report)


def copy_store(store: IndexStore, target: IndexStore) -> DataFrame:
    """Copy every index of ``store`` to ``target``, which must not hold them yet: one row of counts per index.

    Documents move as they are; only those without a usable vector fail.
    """
    spark = store.spark
    reports = [
        copy_index(store, name, name, ERROR, target, need_document=False).report.frame(spark).select(F.lit(name).alias("index_name"), "*")
        for name in store.names()
    ]
    return reduce(DataFrame.unionByName, reports)
