"""Word and window fingerprints of whole text columns, computed with numpy.

A text column is read as one UTF-8 buffer with document offsets.  Every word
and every run of words gets a 64-bit fingerprint from prefix sums, so the cost
per byte does not depend on word or window length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_LENGTH = 0xA24BAED4963EE407  # times a range's length, part of its fingerprint
_BLOCK = 1 << 20  # elements hashed at a time, to bound working memory
_CACHED = 1 << 16  # elements that stay in the processor's cache
_WORDS = 1 << 13  # words hashed at a time

# Space, TAB, LF, VT, FF and CR end a word.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """The powers of a number, worked out where they are first needed: as arrays they would travel with every function sent to a task."""

    def __init__(self, base: int):
        self.base, self.known = base, np.zeros(0, np.uint64)

    def __reduce__(self):
        return _Powers, (self.base,)

    def upto(self, n: int) -> np.ndarray:
        """The first ``n`` powers; no more than a block of them is kept."""
        if n > _BLOCK + 1:
            return _powers(self.base, n)
        if not len(self.known):
            self.known = _powers(self.base, _BLOCK + 1)
        return self.known[:n]


_POWERS, _INVERSES = _Powers(_FACTOR), _Powers(_INVERSE)


def text_buffer(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a string column; text ``i`` is ``bytes[offsets[i]:offsets[i + 1]]``, NULL is empty."""
    arr = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(arr, pa.ChunkedArray):
        arr = pa.concat_arrays(arr.chunks) if arr.num_chunks else pa.array([], pa.string())
    arr = arr.cast(pa.large_binary()).fill_null(b"")
    if len(arr) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = arr.buffers()
    offsets = np.frombuffer(offsets, np.int64)[arr.offset : arr.offset + len(arr) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_parts(batches: Iterator[pa.RecordBatch], size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Batches cut into parts of about ``size`` bytes of ``text``, to bound working memory; a longer text is a part alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(sizes, dtype=np.int64) - sizes) // size
        edges = np.flatnonzero(np.diff(part, prepend=-1))
        for a, b in zip(edges, [*edges[1:], len(part)]):
            yield batch.slice(a, b - a)


def sort_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stable order that sorts 64-bit ``keys``, and the sorted keys.

    Each place is put into the last bits of its key, because numpy sorts plain
    numbers several times faster than it finds their order.  Keys that differ
    in those bits alone, rare among fingerprints, are put right afterwards.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~low
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= low
    order = packed.view(np.int64)
    found = keys[order]
    if (found[1:] < found[:-1]).any():
        again = np.argsort(found, kind="stable")
        order, found = order[again], found[again]
    return order, found


def run_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Fingerprint of every run of ``n`` values, the same as by :func:`range_hashes`; quicker for a few values."""
    out = np.empty(max(0, len(values) - n + 1), np.uint64)
    for a in range(0, len(out), _CACHED):
        size = min(_CACHED, len(out) - a)
        sums = values[a : a + size] + np.uint64(n * _LENGTH & (1 << 64) - 1)
        for i in range(1, n):
            sums += values[a + i : a + i + size] * np.uint64(pow(_FACTOR, i, 1 << 64))
        out[a : a + size] = mix(sums)
    return out


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = _BLOCK) -> np.ndarray:
    """Fingerprint of ``values[start:end]`` for sorted starts; ranges must be shorter than a block.

    ``values`` are 64-bit codes.  Ranges may overlap.  Smaller blocks, which stay in the processor's cache, are
    quicker for short ranges.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        to = np.searchsorted(ends, first + block, "right") if len(ends) else 0
        to = max(int(to), at + 1)
        last = ends[to - 1]
        n = int(last - first)
        powers, inverses = _POWERS.upto(n + 1), _INVERSES.upto(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[first:last] * powers[:n], out=sums[1:])
        s, e = starts[at:to] - first, ends[at:to] - first
        part = (sums[e] - sums[s]) * inverses[s]
        out[at:to] = mix(part + (e - s).astype(np.uint64) * np.uint64(_LENGTH))
        at = to
    return out


class Words:
    """The words of a text column: fingerprints, byte ranges and the first word of each document."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        """``lower`` folds A-Z before hashing.  Words are runs of bytes other than ASCII white space."""
        data = _LOWER[data] if lower else data
        gap = np.ones(len(data) + 1, bool)
        gap[:-1] = _IS_SPACE[data]
        solid = ~gap[:-1]
        before = np.ones(len(data), bool)  # a space or a document's edge stands before this byte
        before[1:] = gap[:-2]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        before[edges] = True
        after = np.ones(len(data), bool)
        after[:-1] = gap[1:-1]
        inner = offsets[1:]
        after[inner[inner > 0] - 1] = True
        self.starts = np.flatnonzero(solid & before)
        self.ends = np.flatnonzero(solid & after) + 1
        self.hashes = np.empty(len(self.starts), np.uint64)
        for a in range(0, len(self.starts), _WORDS):
            s, e = self.starts[a : a + _WORDS], self.ends[a : a + _WORDS]
            base = s[0]
            self.hashes[a : a + len(s)] = range_hashes(_BYTE_VALUES[data[base : e[-1]]], s - base, e - base, _CACHED)
        self.first = np.searchsorted(self.starts, offsets)  # document i has words first[i]:first[i + 1]

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """``(start, fingerprint)`` of every run of ``n`` words inside one document, in order."""
        ends_at = np.repeat(self.first[1:], np.diff(self.first))
        at = np.arange(len(self.hashes))
        at = at[at + n <= ends_at]
        return at, range_hashes(self.hashes, at, at + n)


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` places lie in a run of ``length`` that begins at one of ``starts``."""
    steps = np.zeros(total + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + length, total), -1)
    return np.cumsum(steps[:-1]) > 0
