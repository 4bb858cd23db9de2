"""Vectorised text handling inside Arrow batches: bytes, words and word shingles.

A word is a maximal run of ASCII letters, ASCII digits and non-ASCII bytes;
ASCII letters are folded to lower case. Words and shingles are represented by
64-bit hashes, so whole batches are handled by a few numpy passes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 20

_FOLD = np.zeros(256, np.uint8)
_FOLD[128:] = np.arange(128, 256)
for _first, _last, _to in ((48, 57, 48), (65, 90, 97), (97, 122, 97)):
    _FOLD[_first : _last + 1] = np.arange(_to, _to + _last - _first + 1)

_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the odd hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        size = n + n // 4
        grown = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            p = np.full(size + 1, base, np.uint64)
            p[0] = 1
            grown.append(np.multiply.accumulate(p))
        _powers = tuple(grown)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (in place on a fresh array)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def release_memory() -> None:
    """Give freed memory back to the system. Spark keeps Python workers for later tasks, with all that they hold."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], *columns: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most ``limit`` bytes in the given columns, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            used = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, used + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    release_memory()


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, enough: int) -> Iterator[pa.Table]:
    """Tables of about ``enough`` rows from batches sorted by ``key``; rows of one key stay together."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= enough:
            table = pa.Table.from_batches(held)
            keys = table[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
                held, rows = table.slice(cut).to_batches(), len(table) - cut
    if rows:
        yield pa.Table.from_batches(held)
    release_memory()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; a null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of a batch of texts: byte spans, hashes, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Hash of each word's first ``length`` bytes (of the whole word if it is shorter)."""
        return _span_hashes(self.sums, self.starts, np.minimum(self.starts + length, self.ends))


def _span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _base_powers(len(sums))[1][starts])


def span_hashes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans between neighbouring ``bounds``, which depend on their bytes alone."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _base_powers(len(data) + 1)[0][: len(data)], out=sums[1:])
    return _span_hashes(sums, bounds[:-1], bounds[1:])


def split_words(column: pa.Array, fold: np.ndarray = _FOLD) -> Words:
    """Words of a text column. ``fold`` maps each byte to the one it counts as, or to 0 if it is in no word."""
    data, offsets = text_bytes(column)
    folded = fold[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = folded != 0
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    stops = inside[:-1] & ~inside[1:]
    bounds = offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < len(data))]
    begins[bounds] = inside[bounds]
    stops[bounds - 1] = inside[bounds - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(folded * _base_powers(len(data) + 1)[0][: len(data)], out=sums[1:])
    return Words(starts, ends, _span_hashes(sums, starts, ends), np.searchsorted(starts, offsets), offsets, sums)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and the index of each text's first one.

    A text of fewer words has one shingle made of all its words; a text
    without words has none.
    """
    h, first = words.hashes, words.first
    count = np.diff(first)
    if not len(h):
        return h, np.zeros(len(first), np.int64)
    rolled = np.zeros(len(h), np.uint64)
    for k in range(min(size, len(h))):
        rolled[: len(h) - k] += h[k:] * np.uint64(pow(_BASE, k + 1, 1 << 64))
    valid = np.ones(len(h), bool)
    for k in range(1, size):
        at = first[1:][count >= k] - k
        valid[at] = False
    short = np.flatnonzero((count > 0) & (count < size))
    valid[first[short]] = True
    for doc in short:
        own = h[first[doc] : first[doc + 1]]
        rolled[first[doc]] = sum(int(x) * pow(_BASE, k + 1, 1 << 64) for k, x in enumerate(own)) % (1 << 64)
    kept = np.concatenate([[0], np.cumsum(valid)])
    return mix(rolled[valid]), kept[first]
