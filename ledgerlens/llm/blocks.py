"""Text columns as flat NumPy byte arrays, in blocks of bounded size, inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def text_blocks(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``batch`` with the UTF-8 bytes of ``column`` and the offset of each row in them.

    A slice holds about ``size`` bytes of text, or one row if that row is longer. Null counts as empty.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield batch.slice(row, end - row), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of UTF-8 ``data``, the byte offset of each (and the end), and the row offsets in code points."""
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    return points, np.append(lead, len(data)), np.searchsorted(lead, offsets)


@lru_cache(1)
def _hash_tables() -> np.ndarray:
    return np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slice_hashes(data: np.ndarray, starts: np.ndarray, counted: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each slice of ``data``; slices run from one start to the next. Bytes not ``counted`` are left out."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    data, counted = data[starts[0] :], None if counted is None else counted[starts[0] :]
    starts = starts - starts[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    powers = np.cumprod(np.full(int(place.max()) + 1, 0x9E3779B97F4A7C15, np.uint64))
    values = _hash_tables()[data] * powers[place]
    if counted is not None:
        values[~counted] = 0
    return mix(np.add.reduceat(values, starts))


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words (runs without white space) start, and which bytes belong to words."""
    inside = ~SPACES[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    return np.flatnonzero(first), inside


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, in order, and the row offsets in words."""
    starts, inside = word_starts(data, offsets)
    return slice_hashes(data, starts, inside), np.searchsorted(starts, offsets)
