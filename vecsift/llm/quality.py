"""Text quality: a factorisation machine over hashed words, structure statistics and metadata.

The machine weighs every feature alone and every pair of features through
low-rank factors. The pairs cost linear time, because the sum over all pairs is
half the square of the sum less the sum of the squares, factor by factor.
Spark's ``FMClassifier`` fits and applies it on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecsift.llm.staging import stage
from vecsift.session import fresh_work_dir

WORD_FEATURES = 1 << 12
STATISTIC_FEATURES = 1 << 10
MAX_LABELLED = 20_000
FACTORS = 4
STEPS = 10


def _statistics(text: Column, words: Column) -> dict[str, Column]:
    """Shares between 0 and 1 that describe how a text is built."""
    n_words, n_chars = F.greatest(F.size(words), F.lit(1)), F.greatest(F.length(text), F.lit(1))
    return {
        "distinct": F.size(F.array_distinct(words)) / n_words,
        "upper": F.regexp_count(text, F.lit(r"\p{Lu}")) / n_chars,
        "symbols": F.least(4 * F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,]")) / n_chars, F.lit(1.0)),
        "stops": F.least(4 * F.regexp_count(text, F.lit(r"[.!?](\s|$)")) / n_words, F.lit(1.0)),
        "word_length": F.least(n_chars / n_words / 20, F.lit(1.0)),
        "size": F.least(F.log10(n_chars) / 6, F.lit(1.0)),
    }


def _features(documents: DataFrame, text_col: str, metadata_cols: Sequence[str], *keep: Column) -> DataFrame:
    """Columns ``keep`` and ``features``: unit-length word counts, then one mark per statistic and metadata value."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(
        *keep,
        text.alias("text"),
        F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "").alias("words"),
        F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in metadata_cols]).cast("array<string>").alias("metadata"),
    )
    marks = [
        F.concat(F.lit(f"{name}="), F.round(share * STEPS).cast("int").cast("string"))
        for name, share in _statistics(F.col("text"), F.col("words")).items()
    ]
    marks += [F.concat(F.lit(f"{c}:"), F.col("metadata")[i]) for i, c in enumerate(metadata_cols)]
    rows = rows.withColumn("marks", F.array(*marks)).drop("text", "metadata")
    for step in (
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=WORD_FEATURES),
        Normalizer(inputCol="word_counts", outputCol="word_shares"),
        HashingTF(inputCol="marks", outputCol="mark_counts", numFeatures=STATISTIC_FEATURES),
        VectorAssembler(inputCols=["word_shares", "mark_counts"], outputCol="features"),
    ):
        rows = step.transform(rows)
    return rows.drop("words", "marks", "word_counts", "word_shares", "mark_counts")


@dataclass
class QualityModel:
    """A fitted machine, or the share of good labels where only one kind of label was given."""

    machine: FMClassificationModel | None
    share_good: float
    metadata_cols: tuple[str, ...] = ()


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    metadata_cols: Sequence[str] = (),
    max_labelled: int = MAX_LABELLED,
) -> QualityModel:
    """Learn from about ``max_labelled`` labelled documents, chosen by a hash of their id.

    An id with several labels counts as good only if all are 1; null ids and
    labels are left out. Without labelled documents every score is 0.5.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("_id")).agg(F.min(label_col).cast("double").alias("label"))
    share = max_labelled / max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share * 1_000_000)
    # At most about max_labelled rows of two numbers, so every executor can hold them.
    rows = documents.join(F.broadcast(chosen), documents[id_col] == chosen["_id"])
    known_texts = rows.select(chosen["label"].alias("_label"), *[documents[c] for c in {text_col, *metadata_cols}])
    examples = stage(_features(known_texts, text_col, metadata_cols, F.col("_label").alias("label")), "quality-examples")
    counts = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    good, total = counts.get(1.0, 0), sum(counts.values())
    if len(counts) < 2:
        return QualityModel(None, good / total if total else 0.5, tuple(metadata_cols))
    machine = FMClassifier(factorSize=FACTORS, stepSize=0.05, maxIter=100, regParam=1e-4, seed=1)
    # A fresh model carries its training summary and with it the session, which can't always be sent to
    # executors. The stored model has only the weights.
    path = fresh_work_dir(documents.sparkSession, "quality-model")
    machine.fit(examples).save(path)
    return QualityModel(FMClassificationModel.load(path), good / total, tuple(metadata_cols))


def score_quality(documents: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """One row per document: ``document``, the row as a struct, and ``score`` from 0 (poor) to 1 (good).

    A null text is scored as an empty one.
    """
    document = F.struct(*[documents[c] for c in documents.columns]).alias("document")
    if model.machine is None:
        return documents.select(document, F.lit(model.share_good).alias("score"))
    scored = model.machine.transform(_features(documents, text_col, model.metadata_cols, document))
    return scored.select("document", vector_to_array("probability")[1].alias("score"))
