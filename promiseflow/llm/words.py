"""Words of whole text columns as numpy arrays.

A word is a run of bytes other than space and the control characters 9 to 13.
The functions work on the UTF-8 buffer of an Arrow column, so a task handles
millions of words without making a Python object for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)


class Words(NamedTuple):
    """One entry per word, in text order."""

    row: np.ndarray    # row of the column that holds the word
    start: np.ndarray  # first byte in the column's buffer
    stop: np.ndarray   # byte after the last
    code: np.ndarray   # 64-bit hash of the word's bytes


def pieces(batches: Iterator[pa.RecordBatch], text: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into pieces of about ``limit`` bytes of text; a longer text stands alone."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        _, offsets = text_bytes(column)
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each row; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(step: int, count: int) -> np.ndarray:
    """Powers 0 to ``count`` - 1 of ``step``, modulo 2**64."""
    powers = np.full(count, step, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers, out=powers)


#: Words are hashed in blocks of about so many bytes, which stay in the processor's cache.
_BLOCK = 1 << 15
_UP, _DOWN = _powers(int(_STEP), 2 * _BLOCK), _powers(pow(int(_STEP), -1, 2**64), 2 * _BLOCK)


def _codes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of each word: the sum of its bytes' values, each times a power of ``_STEP`` by its place in the word.

    Sums run over a whole block with powers by the place in the block; each word's share is scaled back to its own start.
    """
    code = np.empty(len(start), np.uint64)
    first = 0
    while first < len(start):
        low = start[first]
        end = max(first + 1, int(np.searchsorted(start, low + _BLOCK)))
        if stop[end - 1] - low > 2 * _BLOCK and end - first > 1:
            end -= 1  # a very long word stands alone
        size = int(stop[end - 1] - low)
        up = _UP[:size] if size <= len(_UP) else _powers(int(_STEP), size)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTES[data[low:low + size]] * up, out=total[1:])
        own = start[first:end] - low
        code[first:end] = (total[stop[first:end] - low] - total[own]) * _DOWN[own]
        first = end
    return mix(code)


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """All words of the rows that ``offsets`` delimit in ``data``."""
    inside = (data - np.uint8(9) > 4) & (data != 32)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    # Words end with their row.
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
    start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets)))
    return Words(row, start, stop, _codes(data, start, stop))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and the index of each run's first word."""
    count = len(words.code) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    code = words.code[:count].copy()
    for i in range(1, size):
        code = mix(code * _STEP + words.code[i:count + i])
    first = np.flatnonzero(words.row[:count] == words.row[size - 1:])
    return code[first], first


def sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each row that ``offsets`` delimit."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def unused(name: str, table: DataFrame) -> str:
    """``name``, with underscores in front if the table has such a column."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
