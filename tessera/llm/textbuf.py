"""Whole Arrow batches of texts as one byte buffer, cut into words with NumPy.

The text operators work on millions of words per task.  Instead of a Python
object per word they keep a batch's UTF-8 bytes in one array and describe
words by start and end positions; words are compared by 64-bit hashes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; bounds the memory of the arrays derived from
# them.  One longer text is handled alone.
PIECE_BYTES = 6_000_000

# The six white-space bytes: space and 0x09 to 0x0D.
WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# A-Z to a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)


def return_memory() -> None:
    """Give freed memory back to the system, which Arrow and the C library else keep for later tasks."""
    pa.set_memory_pool(pa.system_memory_pool())
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def text_pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows as (first row, end row, bytes, offsets); null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    stored = column.buffers()[2]
    data = np.frombuffer(stored, np.uint8) if stored is not None and stored.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + piece_bytes, side="right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words between white space (or other marked bytes), and where each row's words begin."""
    solid = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    stops = solid.copy()
    stops[:-1] &= ~solid[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, taken eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))
    left = ends - starts
    h = mix(left.astype(np.uint64) ^ mix(eights[starts] & _KEEP[np.minimum(left, 8)]))
    at, done = np.flatnonzero(left > 8), 8
    while at.size:
        h[at] = mix(h[at] * np.uint64(0x9E3779B97F4A7C15) ^ (eights[starts[at] + done] & _KEEP[np.minimum(left[at] - done, 8)]))
        done += 8
        at = at[left[at] > done]
    return h


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


def sums(values: np.ndarray, pointers: np.ndarray) -> np.ndarray:
    """Sum of the values of each row, rows given by their first positions and the end."""
    running = np.concatenate([np.zeros(1, np.result_type(values, np.int64)), np.cumsum(values)])
    return running[pointers[1:]] - running[pointers[:-1]]


def spaced_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words with one space after each, and where each word begins there."""
    lengths = ends - starts + 1
    at = np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths)])
    shift = np.repeat((starts - at[:-1]).astype(np.int32), lengths)
    shift += np.arange(len(shift), dtype=np.int32)
    spelled = np.append(data, np.uint8(0x20))[shift]
    spelled[at[1:] - 1] = 0x20
    return spelled, at
