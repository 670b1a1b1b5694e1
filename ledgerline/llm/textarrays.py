"""Words, word hashes and shingles of whole Arrow text columns, computed on their bytes with numpy.

A text column is one UTF-8 buffer, so finding and hashing the words of many documents
takes a few array operations instead of a Python loop per word. Separators are ASCII,
hence bytes above 0x7F always belong to words. Texts are handled in slices of about half a
megabyte, which bounds memory whatever the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 19
BATCH_CONF, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000
HASH_BITS, VALUE_BITS = 45, 50  # of a shingle, and of a shingle with its place in an order
_RUNS = 1 << (64 - VALUE_BITS)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """256 booleans, true within the given inclusive byte ranges."""
    out = np.zeros(256, bool)
    for low, high in ranges:
        out[low : high + 1] = True
    return out


#: Words between ASCII white space; words of letters, digits and non-ASCII characters.
SPACED = ~byte_set((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = ~byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits (a one-to-one function)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int, cache: dict = {}) -> np.ndarray:
    if len(cache.get(int(base), ())) < n:
        cache[int(base)] = np.concatenate(([np.uint64(1)], np.full(max(n, SLICE_BYTES * 2), base))).cumprod(dtype=np.uint64)
    return cache[int(base)][:n]


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose texts Spark will hand to Python in batches of at most ``BATCH_ROWS``.

    Spark's own limit of 10,000 rows is meant for numbers: so many texts take tens of megabytes, several times over, in each task.
    A limit that the session already has is left as it is.
    """
    if docs.sparkSession.conf.get(BATCH_CONF, None) is None:
        docs.sparkSession.conf.set(BATCH_CONF, str(BATCH_ROWS))
    return docs


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets of the rows in them); null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


@dataclass
class Words:
    """Words of consecutive texts: hashes, byte spans, and the index of each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_no(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def hash_spans(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to the next; zero-coded bytes do not count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.add.reduceat(data * _powers(_BASE, len(data)), starts)
    return mix(sums * _powers(_INVERSE, len(data))[starts])


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = SPACED, lower: bool = True) -> Words:
    """Split texts into words: runs of bytes for which ``inside`` is true."""
    inside = inside[LOWER] if lower else inside
    member = inside[data]
    begins = member.copy()
    begins[1:] &= ~member[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = member[edges]
    ends = member.copy()
    ends[:-1] &= ~member[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = member[last]
    starts = np.flatnonzero(begins)
    codes = np.where(inside, CODES[LOWER] if lower else CODES, np.uint64(0))
    return Words(hash_spans(codes[data], starts), starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each range."""
    sums = np.concatenate(([np.uint64(0)], np.cumsum(CODES[data] * _powers(_BASE, len(data)), dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])


def line_bounds(data: np.ndarray, offsets: np.ndarray, last: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where each line of each text begins, and the text it belongs to; a text without bytes has one line.

    ``last`` marks the last bytes of other parts than lines.
    """
    breaks = np.flatnonzero(data == 0x0A if last is None else last)
    bounds = np.sort(np.concatenate((breaks + 1, offsets[:-1])), kind="stable")
    return bounds, np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(breaks, offsets)) + 1)


def set_ids(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A 64-bit id for each run of distinct values that does not depend on their order."""
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(values ^ np.uint64(0xA5A5A5A5)), dtype=np.uint64)))
    return mix(sums[begins[1:]] - sums[begins[:-1]]).view(np.int64)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _BASE + hashes[k : k + n]
    return mix(out)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes, of ``HASH_BITS`` bits, of each run of words, and where each run's shingles start.

    A run of fewer than ``size`` words, but at least one, gives its whole sequence as one shingle.
    """
    counts = np.diff(first)
    n = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    begins = np.concatenate(([0], np.cumsum(n)))
    at = np.repeat(first[:-1] - begins[:-1], n) + np.arange(begins[-1])
    out = np.zeros(begins[-1], np.uint64)
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    left = np.repeat(first[1:], n) - at
    short = bool((counts < size).any())
    for k in range(size):
        word = padded[at + k]
        out = out * _BASE + (np.where(left > k, word, np.uint64(0)) if short else word)
    return mix(out) >> np.uint64(64 - HASH_BITS), begins


def distinct_sorted(values: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each run of ``values``, which are below 2 ** 50, and drop repeats within it."""
    out, sizes = [], np.diff(begins)
    for low in range(0, len(sizes), _RUNS):
        n = sizes[low : low + _RUNS]
        run = np.repeat(np.arange(len(n), dtype=np.uint64) << np.uint64(VALUE_BITS), n)
        both = np.sort(values[begins[low] : begins[low + len(n)]] | run)
        keep = np.ones(len(both), bool)
        keep[1:] = both[1:] != both[:-1]
        both = both[keep]
        out.append(both & np.uint64((1 << VALUE_BITS) - 1))
        sizes[low : low + _RUNS] = np.bincount((both >> np.uint64(VALUE_BITS)).astype(np.int64), minlength=len(n))
    return np.concatenate(out) if out else values, np.concatenate(([0], np.cumsum(sizes)))
