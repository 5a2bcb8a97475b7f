"""Byte-level BPE over whole batches: each distinct chunk of text is encoded once.

A text is cut where the tokenizer's own splitting surely has a boundary: before
a space that follows a visible character, and around a single line feed between
visible characters.  Tokens never cross such a cut, so a chunk's tokens depend
on the chunk alone and can be kept in a table.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np

from tessera.llm.textbuf import hash_spans, ranges, sums

# Chunks that a worker keeps besides the shared table; beyond it the worker starts anew.
CACHE_CHUNKS = 2_000_000
LEARN_AT_ONCE = 16_384  # chunks; the tokenizer's own results take about a kilobyte each


def load_tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    return Tokenizer.from_file(path)


def chunk_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the chunks, and where each row's chunks begin."""
    n = len(data)
    cut = np.zeros(n + 1, bool)
    if n:
        # Visible: printable ASCII, or the last byte of a two-byte character that
        # is no white space.  Longer characters are left out, which only makes
        # chunks longer.
        ascii_ = (data > 0x20) & (data < 0x7F)
        two = np.zeros(n, bool)
        two[1:] = (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        before = ascii_ | two
        after = ascii_ | ((data >= 0xC3) & (data <= 0xDF))
        cut[1:n] = before[:-1] & (data[1:] == 0x20)
        feed = np.flatnonzero(before[:-2] & (data[1:-1] == 0x0A) & after[2:]) + 1
        cut[feed] = True
        cut[feed + 1] = True
    cut[offsets] = True
    cut[n] = False
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], n) if n else starts, np.searchsorted(starts, offsets)


class ChunkTable:
    """Token ids of chunks by hash: sorted keys, lengths and, where asked for, the ids."""

    def __init__(self, keep_ids: bool):
        self.keys = np.zeros(0, np.uint64)
        self.lengths = np.zeros(0, np.int32)
        self.first = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32) if keep_ids else None

    def add(self, keys: np.ndarray, lengths: np.ndarray, ids: np.ndarray | None = None) -> None:
        first = np.cumsum(lengths, dtype=np.int64) - lengths
        if self.ids is not None:
            first += len(self.ids)
            self.ids = np.concatenate([self.ids, ids])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]
        self.first = np.concatenate([self.first, first])[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the keys, and which of them are there."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys


class BatchEncoder:
    """Encodes batches of texts for one task; ``shared`` holds frequent chunks known beforehand."""

    def __init__(self, path: str, keep_ids: bool, shared: tuple[np.ndarray, np.ndarray] | None = None):
        self.tokenizer = load_tokenizer(path)
        self.keep_ids = keep_ids
        self.shared = ChunkTable(False)
        if shared is not None:
            self.shared.add(*shared)
        self.own = ChunkTable(keep_ids)

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        found = [x.ids for i in range(0, len(texts), LEARN_AT_ONCE)
                 for x in self.tokenizer.encode_batch_fast(texts[i:i + LEARN_AT_ONCE], add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int32, len(found))
        ids = np.fromiter((i for x in found for i in x), np.uint32, int(lengths.sum())) if self.keep_ids else None
        self.own.add(keys, lengths, ids)

    def _chunks(self, data: np.ndarray, offsets: np.ndarray):
        starts, ends, rows = chunk_spans(data, offsets)
        keys, first, back = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.own.keys) > CACHE_CHUNKS:
            self.own = ChunkTable(self.keep_ids)
        _, known = self.shared.find(keys)
        new = np.flatnonzero(~known & ~self.own.find(keys)[1])
        if new.size:
            self._learn(data, keys[new], starts[first[new]], ends[first[new]])
        return keys, back, rows

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of tokens of every row."""
        keys, back, rows = self._chunks(data, offsets)
        if not len(keys):
            return np.zeros(len(offsets) - 1, np.int64)
        at, known = self.shared.find(keys)
        own, there = self.own.find(keys)
        lengths = np.zeros(len(keys), np.int64)
        lengths[known] = self.shared.lengths[at[known]]
        lengths[there] = self.own.lengths[own[there]]
        return sums(lengths[back], rows)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the rows, one row after the other, and where each row begins."""
        keys, back, rows = self._chunks(data, offsets)
        if not len(keys):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        at = self.own.find(keys)[0]
        lengths = self.own.lengths[at].astype(np.int64)[back]
        ids = self.own.ids[ranges(self.own.first[at][back], lengths)]
        return ids, np.concatenate([[0], np.cumsum(lengths)])[rows]


@cache
def worker_encoder(path: str) -> BatchEncoder:
    """The encoder with token ids of this Python worker, which later tasks find with all chunks it has met."""
    return BatchEncoder(path, keep_ids=True)
