"""A keyed vector index kept as versioned Parquet folders.

Layout under the store root, per index name::

    <root>/<name>/_versions/00000001.json   pointer: data folder, definition, schema
    <root>/<name>/data-00000001-<uuid>/     Parquet files of that version

A version is written in full first; creating its pointer file (which fails if
the file exists) is the commit. Readers take the highest committed pointer,
so they see the old rows until a new version is complete, and a writer that
stops half-way leaves only an unreferenced data folder. Existing Parquet data
can be attached as a version without copying it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecsift.operators.upsert import upsert
from vecsift.session import write_once
from vecsift.sources import fs
from vecsift.sources.definitions import dimension_of, encoder_of, new_definition

# The nine stored fields of a story index.
INDEX_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("author", T.StringType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("comments", T.IntegerType()),
    T.StructField("document", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])
INDEX_COLUMNS = tuple(f.name for f in INDEX_SCHEMA.fields)


class IndexRefused(RuntimeError):
    """An index operation was refused (missing index, encoder mismatch, ...)."""


def conform(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Select the nine index fields in order and type, plus ``extra`` columns."""
    cols = []
    for f in INDEX_SCHEMA.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols, *extra)


class IndexStore:
    """Named, versioned vector indexes under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- pointers -------------------------------------------------------
    def _versions_dir(self, name: str) -> str:
        return f"{self.root}/{name}/_versions"

    def _version_numbers(self, name: str) -> list[int]:
        nums = []
        for entry in fs.list_names(self.spark, self._versions_dir(name)):
            stem = entry.split(".")[0]
            if entry.endswith(".json") and stem.isdigit():
                nums.append(int(stem))
        return sorted(nums)

    def names(self) -> list[str]:
        return [n for n in fs.list_names(self.spark, self.root) if self._version_numbers(n)]

    def exists(self, name: str) -> bool:
        return bool(self._version_numbers(name))

    def current(self, name: str) -> dict | None:
        nums = self._version_numbers(name)
        if not nums:
            return None
        text = fs.read_text(self.spark, f"{self._versions_dir(name)}/{nums[-1]:08d}.json")
        return json.loads(text)

    def _require(self, name: str) -> dict:
        cur = self.current(name)
        if cur is None:
            raise IndexRefused(f"index {name!r} does not exist")
        return cur

    def definition(self, name: str) -> dict[str, str]:
        return dict(self._require(name)["definition"])

    def encoder(self, name: str) -> str | None:
        return encoder_of(self.definition(name))

    def dimension(self, name: str) -> int | None:
        return dimension_of(self.definition(name))

    def definitions(self) -> DataFrame:
        """Every index's definition as rows ``index_name, setting, value``."""
        rows = [(n, k, v) for n in self.names() for k, v in sorted(self.definition(n).items())]
        return self.spark.createDataFrame(rows, "index_name string, setting string, value string")

    def meta(self, name: str) -> dict:
        return dict(self._require(name).get("meta") or {})

    def _commit_pointer(self, name: str, data: str | None, definition: dict, schema: T.StructType,
                        meta: dict | None) -> int:
        nums = self._version_numbers(name)
        version = (nums[-1] + 1) if nums else 1
        fs.make_dirs(self.spark, self._versions_dir(name))
        body = {
            "version": version,
            "data": data,
            "definition": definition,
            "schema": schema.json(),
            "meta": meta or {},
        }
        fs.write_text_new(self.spark, f"{self._versions_dir(name)}/{version:08d}.json", json.dumps(body))
        return version

    # -- reading --------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """All rows of the current version, in no set order."""
        cur = self._require(name)
        schema = T.StructType.fromJson(json.loads(cur["schema"]))
        if cur["data"] is None:
            # With the limit, Spark knows that there are no rows and plans no join with them.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.parquet(cur["data"]).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    # -- writing --------------------------------------------------------
    def attach(self, name: str, data_path: str | None, definition: dict[str, str], meta: dict | None = None) -> int:
        """Register existing Parquet data (or none) as the next version, without copying."""
        schema = INDEX_SCHEMA
        if data_path is not None:
            read_schema = self.spark.read.parquet(data_path).schema
            extra = [f for f in read_schema.fields if f.name not in INDEX_COLUMNS]
            schema = T.StructType(list(INDEX_SCHEMA.fields) + extra)
        return self._commit_pointer(name, data_path, dict(definition), schema, meta)

    def commit(self, name: str, rows: DataFrame, definition: dict[str, str] | None = None,
               meta: dict | None = None) -> int:
        """Write ``rows`` as the next full version of ``name`` and switch to it.

        The current definition and metadata are kept unless new ones are given.
        """
        if definition is None:
            definition = self.definition(name)
        if meta is None:
            meta = self.meta(name) if self.exists(name) else {}
        token = uuid.uuid4().hex[:12]
        nums = self._version_numbers(name)
        data = f"{self.root}/{name}/data-{(nums[-1] + 1) if nums else 1:08d}-{token}"
        rows.write.mode("errorifexists").parquet(data)
        return self._commit_pointer(name, data, dict(definition), rows.schema, meta)

    def upsert(self, name: str, rows: DataFrame, *, key: str = "id", newer: str | None = None,
               meta: dict | None = None) -> int:
        """Write the next version with ``rows``, one per key, in place of the stored rows with their keys.

        With ``newer``, a stored row with a larger value stays. Fields of the index that ``rows`` lack
        are NULL. ``rows`` is computed once, however large the index. An index without files takes them as they are.
        """
        stored = self.read(name)
        fields = [
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in stored.schema.fields
        ]
        new, new_keys = rows.select(*fields), None
        if self.current(name)["data"] is not None:
            new = write_once(new, "new-rows")
            # Spark overrates the keys' share of wide rows, and would shuffle the stored rows to meet a few new ones.
            new_keys = write_once(new.select(key), "new-keys")
        return self.commit(name, upsert(stored, new, key, newer=newer, new_keys=new_keys), meta=meta)

    def commit_empty(self, name: str, definition: dict[str, str], schema: T.StructType = INDEX_SCHEMA,
                     meta: dict | None = None) -> int:
        return self._commit_pointer(name, None, dict(definition), schema, meta)

    def create(self, name: str, encoder: str, dim: int, definition: dict[str, str] | None = None) -> bool:
        """Open ``name``, creating it empty for ``encoder`` when absent.

        Returns True when the index was created; an existing index is left
        untouched.
        """
        if self.exists(name):
            return False
        d = dict(definition) if definition is not None else new_definition(encoder, dim)
        d["mappings._meta.encoder"] = encoder
        d["mappings.properties.embedding.dimension"] = str(int(dim))
        self.commit_empty(name, d)
        return True

    def clear(self, name: str) -> int:
        """Drop all rows and the record of what was applied to them, keeping the definition and encoder."""
        cur = self._require(name)
        schema = T.StructType.fromJson(json.loads(cur["schema"]))
        return self.commit_empty(name, dict(cur["definition"]), schema)

    def check_encoder(self, name: str, encoder: str, dim: int) -> None:
        """Refuse vectors from another encoder or of another length than the index's."""
        d = self.definition(name)
        have_enc, have_dim = encoder_of(d), dimension_of(d)
        if have_enc is not None and have_enc != encoder:
            raise IndexRefused(f"index {name!r} holds {have_enc!r} vectors, not {encoder!r}")
        if have_dim is not None and have_dim != dim:
            raise IndexRefused(f"index {name!r} holds vectors of length {have_dim}, not {dim}")
