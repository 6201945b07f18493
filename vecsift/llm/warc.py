"""Web archives: write pages as WARC records, read them back, and merge their capture index.

Archives are written by Spark's text writer, one gzip file per task and
``RECORDS_PER_FILE`` records, so they can live in any store that Spark can
write to. Each archive is sorted by URL key and time. The capture index takes
these sorted runs, splits them into ranges of URL keys, and merges the runs of
each range with a loser tree into globally ordered capture histories.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecsift.llm.staging import stage

RECORDS_PER_FILE = 20_000
RANGE_CAPTURES = 50_000
_HEX_TO_BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = (
    "url_key string, captured_at string, record_id string, url string, record_type string, refers_to string, "
    "payload_digest string, payload_bytes long, archive string, record_offset long"
)


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: 40 bits, ten hexadecimal digits, at a time."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), *_HEX_TO_BASE32)


def url_key(url: Column) -> Column:
    """Sort key that keeps a site's pages together: ``com,example,www)/path?query``."""
    rest = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"^[^:/?#]*://", ""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.concat(
        F.concat_ws(",", F.reverse(F.split(host, r"\."))), F.lit(")"), F.regexp_replace(rest, r"^[^/?#]*", "")
    )


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured_at: str = "1970-01-01T00:00:00Z",
    captured_at_col: str | None = None,
    revisit_from_bytes: int = 0,
) -> None:
    """Write one WARC record per page under the new folder ``path``.

    Of pages with equal payloads of at least ``revisit_from_bytes``, the one with
    the largest id is a response; the others are revisits that name it and carry
    only its HTTP head. A null payload is empty, a null URL is left out, and
    rows that repeat the response's id are responses too.
    """
    date = F.coalesce(F.col(captured_at_col).cast("string"), F.lit(captured_at)) if captured_at_col else F.lit(captured_at)
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.regexp_replace(F.col(url_col), r"[\r\n]", "").alias("url"),
        date.alias("date"),
        F.octet_length(payload).cast("long").alias("bytes"),
        sha1_base32(payload).alias("digest"),
        payload.alias("payload"),
    )
    repeated = (
        rows.where(F.col("bytes") >= revisit_from_bytes)
        .groupBy(F.col("digest").alias("_digest"), F.col("bytes").alias("_bytes"))
        .agg(F.max("id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
    )
    joined = rows.join(repeated, (F.col("digest") == F.col("_digest")) & (F.col("bytes") == F.col("_bytes")), "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit("\r\n\r\n")
    )
    length = F.octet_length("http") + F.when(revisit, 0).otherwise(F.col("bytes"))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def page_uri(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", page_uri("id")),
        header("WARC-Date", F.col("date")),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("WARC-Refers-To", F.when(revisit, page_uri("first_id"))),
        header("WARC-Profile", F.when(revisit, F.lit(_REVISIT))),
        header("Content-Type", F.lit("application/http;msgtype=response")),
        header("Content-Length", length.cast("string")),
        F.lit("\r\n"),
        F.col("http"),
        F.when(revisit, "").otherwise(F.col("payload")),
    )
    (
        joined.withColumn("http", http)
        .sortWithinPartitions(url_key(F.col("url")), "date", "id")
        .select(record.alias("record"))
        .write.option("lineSep", "\r\n\r\n")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Records of one uncompressed WARC stream: offset, headers in lower case, and block."""
    offset = 0
    while line := archive.readline():
        start, headers = offset, {}
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {offset}")
        offset += len(line)
        while (line := archive.readline()).strip():
            offset += len(line)
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        block = archive.read(int(headers["content-length"]))
        offset += len(line) + len(block) + len(archive.read(4))
        yield start, headers, block


def _capture(headers: dict[str, str], block: bytes) -> dict:
    head, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if headers["warc-type"] == "response" and (
        len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest
    ):
        raise ValueError(f"record {headers['warc-record-id']} does not match its digest")
    page = lambda uri: uri.removeprefix("<urn:page:").removesuffix(">") or None
    return {
        "captured_at": headers.get("warc-date"),
        "record_id": page(headers["warc-record-id"]),
        "url": headers.get("warc-target-uri"),
        "record_type": headers["warc-type"],
        "refers_to": page(headers.get("warc-refers-to", "")),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload if headers["warc-type"] == "response" else None,
    }


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """Read every record under ``path``: the columns of ``CAPTURE`` and, if asked for, the payload bytes.

    Each payload is checked against its digest; a record that doesn't match stops the job.
    """
    names = [c.split()[0] for c in CAPTURE.split(", ")][1:] + ["payload"] * payloads
    kinds = {"payload_bytes": pa.int64(), "record_offset": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                with gzip.open(pa.BufferReader(content.as_buffer())) as archive:
                    for offset, headers, block in parse_records(io.BufferedReader(archive)):
                        row = _capture(headers, block) | {"archive": file.as_py(), "record_offset": offset}
                        rows.append({n: row[n] for n in names})
                        size += len(block) * payloads + 300
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    kind = ", ".join(f"{n} {'long' if kinds.get(n) == pa.int64() else 'binary' if n == 'payload' else 'string'}" for n in names)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    return files.mapInArrow(read, kind).select(url_key(F.col("url")).alias("url_key"), *names)


class LoserTree:
    """Merge k sorted runs: each inner node remembers the run that lost there, so a step replays one path."""

    def __init__(self, runs: Sequence[Iterator]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * len(runs)
        for run in range(len(runs)):
            self._play(run)

    def _play(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if other == -1:  # the first to arrive waits for its opponent
                self.losers[node] = run
                return
            if self._before(other, run):
                self.losers[node], run = run, other
            node //= 2
        self.losers[0] = run

    def _before(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and x < y)

    def __iter__(self) -> Iterator:
        while self.runs and (head := self.heads[run := self.losers[0]]) is not None:
            yield head
            self.heads[run] = next(self.runs[run], None)
            self._play(run)


def merge_captures(captures: DataFrame, range_captures: int = RANGE_CAPTURES) -> DataFrame:
    """Order captures globally by URL key, time and record id, given locally sorted runs.

    Spark deals the captures into key ranges of about ``range_captures`` rows at
    most, a very frequent URL or repeated record over several. Within a range,
    each stretch that arrives in order is one run. Rows that aren't sorted
    beforehand only make the runs shorter. Nulls come first.
    """
    order = ["url_key", "captured_at", "record_id"]
    captures = stage(captures, "captures")  # the archives are parsed once, not again to sample the ranges
    ranges = max(
        int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(captures.count() / range_captures)
    )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches) or [pa.RecordBatch.from_pylist([], schema)])
        columns = [rows.column(name).to_pylist() for name in order]
        keys = [(*((x is not None, x or "") for x in key), i) for i, key in enumerate(zip(*columns))]
        cuts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)]
        runs = [iter(keys[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]
        merged = pa.array([key[-1] for key in LoserTree(runs)], pa.int64())
        yield from rows.take(merged).combine_chunks().to_batches(max_chunksize=10_000)

    schema = pa.schema([(f.name, pa.int64() if f.dataType.typeName() == "long" else pa.string()) for f in captures.schema])
    return captures.repartitionByRange(ranges, *order, "archive", "record_offset").mapInArrow(merge, captures.schema)
