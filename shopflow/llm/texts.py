"""Words and word shingles of whole texts, hashed with numpy inside Spark tasks.

A string column arrives in a task as one Arrow array: its bytes lie in one
buffer, and the functions here work on that buffer directly.  Hashes have 64
bits and depend on the text alone, so every task and every run gives the same
ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes that pass between Spark and Python at once, but for a single longer row.
BATCH_BYTES = 4 << 20
#: Bytes of text that are worked on at once; a longer text is taken alone.
SLICE_BYTES = 1 << 18

_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_STEP = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LETTER_CASE = np.arange(256)
_LETTER_CASE[65:91] += 32
_FOLDED_VALUES = _BYTE_VALUES[_LETTER_CASE]

#: Words are runs of anything but ASCII white space.
SPACED_WORDS = np.ones(256, bool)
SPACED_WORDS[[0x20, *range(0x09, 0x0E)]] = False
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
LETTER_WORDS = np.zeros(256, bool)
LETTER_WORDS[0x30:0x3A] = LETTER_WORDS[0x41:0x5B] = LETTER_WORDS[0x61:0x7B] = LETTER_WORDS[0x80:] = True


def map_texts(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``rows.mapInArrow``, with the session's batches held to BATCH_BYTES so that long texts don't fill the memory."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return rows.mapInArrow(function, schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = x ^ (x >> np.uint64(33))
    x *= _M1
    x ^= x >> np.uint64(29)
    x *= _M2
    x ^= x >> np.uint64(32)
    return x


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, byte bounds of each row) for runs of rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + limit, "right")) - 1)
        yield low, high, data[bounds[low]:bounds[high]], bounds[low:high + 1] - bounds[low]
        low = high


def word_hashes(data: np.ndarray, bounds: np.ndarray, kind: np.ndarray,
                fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and each row's bounds among them; ``fold`` takes A-Z as a-z."""
    none = np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = kind[data]
    at = np.flatnonzero(inside)
    if not len(at):
        return none
    begins = np.empty(len(data), bool)
    begins[0] = True
    np.logical_not(inside[:-1], out=begins[1:])
    begins[bounds[:-1][bounds[:-1] < len(data)]] = True
    first = np.flatnonzero(begins[at])
    lengths = np.diff(first, append=len(at))
    place = np.arange(len(at)) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max()), _STEP, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    values = (_FOLDED_VALUES if fold else _BYTE_VALUES)[data[at]]
    values *= powers[place]
    words = mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))
    return words, np.searchsorted(at[first], bounds)


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` consecutive words; fewer words give none."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, factor = np.full(count, n, np.uint64), 1
    for i in range(n):
        factor = factor * _STEP % 2**64
        total += words[i:i + count] * np.uint64(factor)
    return mix(total)
