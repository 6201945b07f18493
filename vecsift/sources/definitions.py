"""Index definitions: flat ``setting -> value`` maps, one per index.

A definition carries the index settings, the field mappings, the vector
length and the encoder the vectors were made with. Definitions are metadata
of a few dozen entries per index; they do not grow with the data.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

ENCODER_KEY = "mappings._meta.encoder"
DIMENSION_KEY = "mappings.properties.embedding.dimension"
# Definitions larger than this are not index definitions; refuse to collect them.
MAX_DEFINITION_ROWS = 100_000

# Settings that belong to one index instance and are dropped when a
# definition is cloned: exact keys, and key prefixes ending in a dot.
INSTANCE_SETTINGS = (
    "index.creation_date",
    "index.uuid",
    "index.version.",
    "index.provided_name",
    "index.routing.",
    "index.number_of_replicas",
    "index.blocks.",
    "index.max_result_window",
)

# Field mappings of a story index, as (field, type).
STORY_FIELD_TYPES = (
    ("id", "keyword"),
    ("title", "text"),
    ("url", "keyword"),
    ("score", "integer"),
    ("author", "keyword"),
    ("time", "date"),
    ("comments", "integer"),
    ("document", "text"),
)


def new_definition(encoder: str, dim: int) -> dict[str, str]:
    """Definition of a fresh story index for ``encoder`` vectors of length ``dim``."""
    d = {f"mappings.properties.{field}.type": kind for field, kind in STORY_FIELD_TYPES}
    d[DIMENSION_KEY] = str(int(dim))
    d[ENCODER_KEY] = encoder
    return d


def is_instance_setting(setting: str) -> bool:
    for key in INSTANCE_SETTINGS:
        if key.endswith(".") and setting.startswith(key):
            return True
        if setting == key:
            return True
    return False


def clone_definition(definition: dict[str, str]) -> dict[str, str]:
    """A definition without the settings of one index instance."""
    return {k: v for k, v in definition.items() if not is_instance_setting(k)}


def read_definitions(defs: DataFrame) -> dict[str, dict[str, str]]:
    """Collect an ``index_name, setting, value`` table into per-index maps."""
    rows = defs.select("index_name", "setting", "value").limit(MAX_DEFINITION_ROWS + 1).collect()
    if len(rows) > MAX_DEFINITION_ROWS:
        raise ValueError("index definition table is too large to be a definition table")
    out: dict[str, dict[str, str]] = {}
    for r in rows:
        if r["index_name"] is None or r["setting"] is None:
            continue
        out.setdefault(r["index_name"], {})[r["setting"]] = r["value"]
    return out


def definitions_frame(spark: SparkSession, name: str, definition: dict[str, str]) -> DataFrame:
    """A definition as rows ``index_name, setting, value``, sorted by setting."""
    rows = [(name, k, v) for k, v in sorted(definition.items())]
    return spark.createDataFrame(rows, "index_name string, setting string, value string")


def encoder_of(definition: dict[str, str]) -> str | None:
    return definition.get(ENCODER_KEY)


def dimension_of(definition: dict[str, str]) -> int | None:
    value = definition.get(DIMENSION_KEY)
    if value is None or not re.fullmatch(r"\d+", value.strip()):
        return None
    return int(value)
