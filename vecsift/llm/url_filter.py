"""URL filter: host rules first, then a weighted vocabulary found by Aho-Corasick.

Every term has a weight, and different terms of a URL add up. A strict term reaches
``REJECT_WEIGHT`` alone; soft terms reject a URL when several different ones occur. A term
counts only as a whole word: no letter or digit may touch it.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REJECT_WEIGHT = 2
# A vocabulary is a setting, not data: a larger one is refused.
MAX_TERMS = 1_000_000
DEFAULT_TERMS = Path(__file__).with_name("url_terms.csv")


def default_vocabulary(spark: SparkSession) -> DataFrame:
    """The terms that come with the library, as a table of term and weight."""
    with DEFAULT_TERMS.open(encoding="utf-8", newline="") as lines:
        return spark.createDataFrame([(r["term"], int(r["weight"])) for r in csv.DictReader(lines)], "term string, weight int")


def _weights(vocabulary: DataFrame) -> dict[str, int]:
    """Weight of each lower-cased term; the largest of repeated ones. NULL and empty terms and those without weight are left out."""
    terms = vocabulary.where("term != '' AND weight > 0").select("term", F.col("weight").cast("int").alias("weight"))
    rows = terms.limit(MAX_TERMS + 1).collect()
    if len(rows) > MAX_TERMS:
        raise ValueError(f"a vocabulary has up to {MAX_TERMS} terms")
    weights: dict[str, int] = {}
    for term, weight in rows:
        weights[term.lower()] = max(weight, weights.get(term.lower(), 0))
    return weights


def build_matcher(weights: Mapping[str, int]) -> ahocorasick.Automaton:
    """An automaton that finds all terms in one pass over a text."""
    matcher = ahocorasick.Automaton()
    for term, weight in weights.items():
        matcher.add_word(term, (term, weight))
    matcher.make_automaton()
    return matcher


def find_terms(url: str | None, matcher: ahocorasick.Automaton) -> dict[str, int]:
    """The different terms that stand as whole words in ``url``, with their weights."""
    found: dict[str, int] = {}
    if url and len(matcher):
        text = url.lower()
        for last, (term, weight) in matcher.iter(text):
            first = last - len(term) + 1
            if (first == 0 or not text[first - 1].isalnum()) and (last + 1 == len(text) or not text[last + 1].isalnum()):
                found[term] = weight
    return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty when the URL is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` = (verdict, host/path) that fits, as struct (verdict, rule), or null.

    A rule fits its host and every subdomain when the path starts with the rule's path.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        at = rule.index("/")
        on_host = F.concat(F.lit("."), host).endswith(F.lit("." + rule[:at]))
        fits.append(F.when(on_host & path.startswith(F.lit(rule[at:])), F.struct(F.lit(verdict), F.lit(rule))))
    kind = "struct<verdict:string,rule:string>"
    return F.coalesce(*fits).cast(kind) if fits else F.lit(None).cast(kind)


def judge_urls(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    rules: Sequence[tuple[str, str]] = (),
    vocabulary: DataFrame | None = None,
    reject_weight: int = REJECT_WEIGHT,
) -> DataFrame:
    """One row per page: id, host, path, rule, strict_hits, soft_hits, weight and verdict (allow or block).

    The longest fitting rule decides; without one, the terms of ``vocabulary`` do, a table of term and weight. A
    URL is blocked when its different terms weigh ``reject_weight`` or more together. A null or
    empty URL holds no terms and is allowed. Only the two named columns are read.
    """
    spark = pages.sparkSession
    shared = spark.sparkContext.broadcast(_weights(default_vocabulary(spark) if vocabulary is None else vocabulary))

    @F.pandas_udf("struct<strict:int,soft:int,weight:long>")
    def terms(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = build_matcher(shared.value)
        for batch in urls:
            found = [find_terms(url, matcher).values() for url in batch]
            strict = [sum(w >= reject_weight for w in weights) for weights in found]
            yield pd.DataFrame({"strict": strict, "soft": [len(w) - n for w, n in zip(found, strict)], "weight": [sum(w) for w in found]})

    host, path = url_parts(F.col("url"))
    rejected = F.col("terms.weight") >= reject_weight
    return (
        pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
        .withColumns({"host": host, "path": path, "terms": terms("url")})
        .withColumn("fit", rule_for(F.col("host"), F.col("path"), rules))
        .select(
            F.col("id").alias(id_col),
            "host",
            "path",
            F.col("fit.rule").alias("rule"),
            F.col("terms.strict").alias("strict_hits"),
            F.col("terms.soft").alias("soft_hits"),
            F.col("terms.weight").alias("weight"),
            F.coalesce("fit.verdict", F.when(rejected, "block").otherwise("allow")).alias("verdict"),
        )
    )
