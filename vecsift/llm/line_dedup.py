"""Remove passages that other documents, or earlier lines of the same one, already hold.

Every three consecutive lines make a window. A window that occurs more than
once in the corpus stays at its first place, by document id and line, and the
lines of all later places go; overlapping windows merge into one span. A text
of fewer lines is one window, so that its copies go too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecsift.llm.staging import stage

WINDOW_LINES = 3
LINE_SPANS = "array<struct<first:int,last:int>>"
WHITE_SPACE = " \t\r\v\f"


def repeated_spans(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_LINES
) -> DataFrame:
    """Line spans to remove, merged: id, text_hash and spans, an array of (first, last) line numbers from 0.

    Lines are compared without the white space around them. A text of fewer
    than ``window`` lines is one window, unless it is blank. Rows that agree in id and text count as
    one document; null ids come last.
    """
    lines = F.transform(F.split(text_col, "\n"), lambda x: F.trim(x, F.lit(WHITE_SPACE)))
    whole = (F.size(lines) >= window) | F.exists(lines, lambda x: x != "")
    hashed = documents.where(whole).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.transform(lines, lambda x: F.xxhash64(x)).alias("lines")
    )
    at = F.sequence(F.lit(0), F.greatest(F.size("lines") - window, F.lit(0)))

    # Two hashes in opposite order make a key of 128 bits.
    def key(i):
        parts = [F.get("lines", i + k) for k in range(window)]
        end = F.least(i + window, F.size("lines")) - 1
        return F.struct(i.alias("line"), end.alias("end"), F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *reversed(parts)).alias("b"))

    windows = stage(
        hashed.select("id", "text_hash", F.explode(F.transform(at, key)).alias("w")).select("id", "text_hash", "w.*"),
        "line-windows",
    )
    place = F.struct(F.col("id").isNull().alias("last"), F.col("id"), F.col("text_hash"), F.col("line"))
    firsts = (
        windows.groupBy(F.col("a").alias("_a"), F.col("b").alias("_b"))
        .agg(F.min(place).alias("kept"), F.max(place).alias("other"))
        .where("kept <> other")
        .drop("other")
    )
    later = (
        windows.join(firsts, (F.col("a") == F.col("_a")) & (F.col("b") == F.col("_b")))
        .where(~place.eqNullSafe(F.col("kept")))
        .select("id", "text_hash", "line", "end")
        .distinct()
    )
    inside = Window.partitionBy("id", "text_hash").orderBy("line")
    opens = F.coalesce(F.col("line") > F.lag("line").over(inside) + window, F.lit(True))
    return (
        later.withColumn("opens", opens)
        .withColumn("span", F.sum(F.col("opens").cast("int")).over(inside))
        .groupBy("id", "text_hash", "span")
        .agg(F.min("line").alias("first"), F.max("end").alias("last"))
        .groupBy("id", "text_hash")
        .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))
    )


def cut_lines(text: Column, spans: Column) -> Column:
    """``text`` without the lines of all spans; as it is where ``spans`` is null."""
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.exists(spans, lambda s: i.between(s["first"], s["last"])))
    return F.when(spans.isNull(), text).otherwise(F.array_join(kept, "\n"))


def count_lines(text: Column) -> Column:
    """Number of lines; a null text has none."""
    return F.coalesce(F.when(text.isNotNull(), F.size(F.split(text, "\n"))), F.lit(0)).cast("long")


def count_removed(spans: Column) -> Column:
    """Number of lines in all spans; null has none."""
    removed = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return F.coalesce(removed, F.lit(0)).cast("long")


def remove_repeated_lines(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_LINES
) -> DataFrame:
    """One row per document: id, text without repeated passages, n_lines, n_removed and the removed spans.

    A null text stays null and has no lines. Documents keep their row even when
    every line goes; their text is then empty.
    """
    spans = repeated_spans(documents, id_col, text_col, window).select(
        F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "spans"
    )
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    return rows.join(spans, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left").select(
        F.col("id").alias(id_col),
        cut_lines(F.col("text"), F.col("spans")).alias("text"),
        count_lines(F.col("text")).alias("n_lines"),
        count_removed(F.col("spans")).alias("n_removed"),
        F.coalesce("spans", F.array().cast(LINE_SPANS)).alias("spans"),
    )
