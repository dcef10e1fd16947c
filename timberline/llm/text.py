"""Vectorised helpers for text in Arrow columns: byte views, words and polynomial hashes.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return.  Nulls count as empty texts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: A fixed random value for each byte, and an odd base; hashes are polynomials in the base modulo 2**64.
BYTE_VALUE = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a public tokenizer's vocabulary file (under 2 MB), to send along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def by_slices(column: pa.Array, work: Callable[[list], list], kind: pa.DataType, rows: int = 500) -> pa.Array:
    """Results of ``work`` for a column's values, turned into Python objects a few rows at a time."""
    parts = [pa.array(work(column.slice(i, rows).to_pylist()), kind) for i in range(0, len(column), rows)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column one after the other, and where each row starts (with the end)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary())
    column = pc.fill_null(column, b"") if column.null_count else column
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes each; a longer row is a range of its own."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield start, min(stop, rows)
        start = stop


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each row's first word number (with the total at the end)."""
    inside = ~SPACE[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    after[edges - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE, np.uint64), np.full(size, BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``size`` of each."""
    return _powers(1 << max(16, (size - 1).bit_length()))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so that any of them can pick a bucket."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = 1 << 19) -> np.ndarray:
    """64-bit hash of each of some ordered, separate byte spans, a block of bytes at a time."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + block, "right")))
        total = prefix_hashes(BYTE_VALUE[data[first : ends[j - 1]]])
        s = starts[i:j] - first
        out[i:j] = (total[ends[i:j] - first] - total[s]) * powers(len(total))[1][s]
        i = j
    return mixed(out)


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Sums of values[i] * BASE**i before each position (one more than there are values)."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values) + 1)[0][: len(values)], out=total[1:])
    return total


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Rolling (Rabin-Karp) hash of every run of ``width`` consecutive values."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    total = prefix_hashes(values)
    return mixed((total[width:] - total[:-width]) * powers(len(total))[1][: len(total) - width])
