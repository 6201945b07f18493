"""Word hashes of whole Arrow string columns, computed with NumPy in a few passes over the bytes.

Texts are UTF-8, so a set of word bytes describes a word exactly as long as
it holds either all or none of the bytes from 0x80 up. A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Everything but ASCII white space: [^\x20\x09-\x0D]+
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# ASCII letters and digits and all other scripts: [^\x00-\x2F\x3A-\x60\x7B-\x7F]+ once A-Z are lower case
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_PIECE_BYTES = 1 << 20
_GROUP_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of several texts in order: text i has words first[i] to first[i + 1]."""

    data: np.ndarray  # lower-case bytes of all texts
    hashes: np.ndarray  # uint64 per word
    starts: np.ndarray  # byte positions in data
    ends: np.ndarray
    first: np.ndarray


def column_slices(column: pa.Array, group_bytes: int = _GROUP_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of rows of about ``group_bytes`` (one row at least), with each run's first row."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)
    group = np.cumsum(sizes) // group_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(column)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield a, column.slice(a, b - a)


def read_words(column: pa.Array, word_bytes: np.ndarray) -> Words:
    """Hash every word of every text; null counts as an empty text."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    data = _LOWER[data]
    inside = word_bytes[data]
    # A word starts at a word byte that follows another kind of byte or opens a text.
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, _hash_spans(data, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each span, in pieces so that memory does not follow the longest text."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _PIECE_BYTES)))
        lengths = ends[at:to] - starts[at:to]
        heads = np.cumsum(lengths) - lengths
        position = np.arange(int(lengths.sum())) - np.repeat(heads, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _BASE, dtype=np.uint64))
        letters = data[position + np.repeat(starts[at:to], lengths)].astype(np.uint64) + np.uint64(1)
        out[at:to] = np.add.reduceat(letters * powers[position], heads)
        at = to
    return mix(out)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words, by its first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out = out * _BASE + hashes[k : k + n]
    return mix(out)
