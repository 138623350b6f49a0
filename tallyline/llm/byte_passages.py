"""Removes byte passages that already occurred earlier in the corpus.

The suffixes of all documents are grouped, not sorted, by their first bytes up
to the threshold length.  Each pass keeps only the suffixes whose group is
still undecided:

1. Suffixes are first grouped by a ``GRAM``-byte string inside them, which
   neighbours share: the smallest fingerprint among the grams inside their first ``length``
   bytes.  Equal passages choose the same gram, so a gram that occurs once
   rules out every suffix it stands for.
2. Next they are grouped by the whole stretch of text that such a run of suffixes
   covers.  In a group of equal stretches all but the earliest are repeats,
   and a gram with one stretch is finished.
3. Only where stretches differ are single suffixes compared by
   ``length`` bytes; the groups that remain equal are exactly the repeats.

Passes exchange fingerprints of 64 bits, never text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyline.llm.exchange import Chunks, answer, distinct, looked_up, repeated
from tallyline.llm.hashing import mix, text_buffer

GRAM = 40
_BLOCK = 1 << 19
_NOTE = np.dtype([("stretch", "<u8"), ("doc", "<i8"), ("at", "<i4")])
_PLACE = np.dtype([("doc", "<i8"), ("at", "<i4")])
RESULT = "doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"
_A, _B, _C, _D = (np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA3B195354A39B70D, 0x1B03738712FAD5C9, 0xC2B2AE3D27D4EB4F))


def _join(left: np.ndarray, right: np.ndarray, factor: np.uint64) -> np.ndarray:
    return mix(left * factor + right)


def _grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the 8 and of the 32 bytes from each position."""
    v = data.astype(np.uint64)
    for width in (1, 2, 4):
        v = v[:-width] | (v[width:] << np.uint64(8 * width))
    eight = mix(v)
    sixteen = _join(eight[:-8], eight[8:], _A)
    return eight, _join(sixteen[:-16], sixteen[16:], _B)


class Suffixes:
    """Runs of neighbouring suffixes of a chunk's texts that share their leading gram."""

    def __init__(self, table: pa.Table, length: int):
        if length < 2 * GRAM:
            raise ValueError(f"length must be at least {2 * GRAM} bytes")
        self.length = length
        self.data, self.offsets = text_buffer(table.column("text"))
        parts = [self._block(a) for a in range(0, max(0, len(self.data) - length + 1), _BLOCK)]
        empty = np.zeros(0, np.uint64)
        joined = [np.concatenate(x) for x in zip(*parts)] if parts else [empty.astype(np.int64)] * 2 + [empty] * 2
        self.low, self.high, self.gram, self.stretch = joined
        self.row = np.searchsorted(self.offsets, self.low, "right") - 1
        ids = table.column("doc_id").combine_chunks() if table.num_rows else pa.array([], pa.int64())
        self.doc = np.asarray(ids.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False), np.int64)[self.row]
        self.at = self.low - self.offsets[self.row]

    def _block(self, a: int) -> tuple[np.ndarray, ...]:
        length, reach = self.length, self.length - GRAM + 1
        data = self.data[a : a + _BLOCK + length - 1]
        eight, thirty_two = _grams(data)
        gram = _join(thirty_two[: len(data) - GRAM + 1], eight[32:], _C)
        place = np.arange(len(gram), dtype=np.uint64)
        least = (gram & ~np.uint64((1 << 21) - 1)) | place  # equal grams: the first one
        width = 1
        while width * 2 <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < reach:
            least = np.minimum(least[: len(data) - length + 1], least[reach - width :])
        start = np.arange(len(least))
        row = np.searchsorted(self.offsets, start + a, "right")
        start = start[start + a + length <= self.offsets[row]]
        anchor = (least[start] & np.uint64((1 << 21) - 1)).astype(np.int64)
        new = np.ones(len(start), bool)
        new[1:] = anchor[1:] != anchor[:-1]
        first = np.flatnonzero(new)
        low, high = start[first], start[np.append(first[1:], len(start)) - 1] if len(start) else start
        anchor = anchor[first]
        whole = _join(self._deep(thirty_two, low), self._deep(thirty_two, high), _D)
        shape = ((anchor - low) * length + high - anchor + length).astype(np.uint64)
        return low + a, high + a, gram[anchor], _join(whole, shape, _A)

    def _deep(self, thirty_two: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Fingerprint of the ``length`` bytes from each of ``at``."""
        out = thirty_two[at]
        for step in range(32, self.length - 32, 32):
            out = _join(out, thirty_two[at + step], _C)
        return _join(out, thirty_two[at + self.length - 32], _D)

    def single(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(run, position, fingerprint through length bytes)`` of every suffix of the chosen runs."""
        sizes = (self.high - self.low + 1)[runs]
        run = np.repeat(runs, sizes)
        at = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + self.low[run]
        keys = np.empty(len(at), np.uint64)
        for i in range(0, len(at), _BLOCK):
            part = at[i : i + _BLOCK]
            for a in range(int(part[0]), int(part[-1]) + 1, _BLOCK) if len(part) else ():
                here = slice(*(np.searchsorted(part, [a, a + _BLOCK]) + i))
                if here.stop > here.start:
                    keys[here] = self._deep(_grams(self.data[a : a + _BLOCK + self.length])[1], at[here] - a)
        return run, at, keys


def _earliest(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by ``keys`` (stable, so earlier places stay first) and mark the first of each group."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[order][1:] != k[order][:-1]
    return order, new


def _settle(keys, notes, chunk):
    """Per stretch: 0 nothing equals it, 1 an earlier one equals it, 2 only single suffixes can tell."""
    by_place = np.lexsort((chunk, notes["at"], notes["doc"]))
    order, new = _earliest(keys[by_place], notes["stretch"][by_place])
    order = by_place[order]
    gram = keys[order]
    first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
    kinds = np.add.reduceat(new.astype(np.int64), first)
    several = np.repeat(kinds > 1, np.diff(np.append(first, len(gram))))
    out = np.empty(len(keys), np.uint8)
    out[order] = np.where(new, np.where(several, 2, 0), 1)
    return out


def _later(keys, notes, chunk):
    """1 where an earlier place has the same suffix."""
    by_place = np.lexsort((chunk, notes["at"], notes["doc"]))
    order, new = _earliest(keys[by_place])
    out = np.empty(len(keys), np.uint8)
    out[by_place[order]] = ~new
    return out


def _undecided(s: Suffixes, replies) -> tuple[np.ndarray, np.ndarray]:
    """Runs whose gram occurs elsewhere, in the order they are asked, and which of them come first in this chunk."""
    hit = looked_up(s.gram, np.unique(s.gram), replies.read(1))
    runs = np.flatnonzero(hit)
    order, new = _earliest(s.gram[runs], s.stretch[runs])
    return runs[order], new


def _singles(s: Suffixes, runs: np.ndarray, new: np.ndarray, replies):
    """Suffixes of the runs that the second pass left open, ordered by fingerprint and place."""
    said = replies.read(2)
    _, at, keys = s.single(np.sort(runs[new][said == 2]))
    order, first = _earliest(keys)
    return said, at[order], keys[order], first


def earlier_byte_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)``: each text's UTF-8 bytes without passages seen earlier.

    A byte is removed if a string of ``length`` bytes that covers it also
    starts earlier: in a document with a smaller id, or further up in the same
    one.  Strings never cross documents and are judged on the input.
    ``removed`` lists maximal removed runs as byte positions, end exclusive;
    ``kept`` is what remains (a cut may fall inside a character).  NULL and
    empty texts give zero bytes; a NULL id counts as the smallest; of repeated
    rows one stays.  An empty table gives an empty result.  Other columns are
    not read.
    """
    chunks = Chunks(docs)

    def ask_grams(table, _):
        return distinct(Suffixes(table, length).gram)

    def ask_stretches(table, replies):
        s = Suffixes(table, length)
        runs, new = _undecided(s, replies)
        runs = runs[new]
        notes = np.empty(len(runs), _NOTE)
        notes["stretch"], notes["doc"], notes["at"] = s.stretch[runs], s.doc[runs], s.at[runs]
        return s.gram[runs], notes

    def ask_suffixes(table, replies):
        s = Suffixes(table, length)
        _, at, keys, first = _singles(s, *_undecided(s, replies), replies)
        row = np.searchsorted(s.offsets, at[first], "right") - 1
        notes = np.empty(int(first.sum()), _PLACE)
        ids = np.zeros(len(s.offsets), np.int64)
        ids[s.row] = s.doc
        notes["doc"], notes["at"] = ids[row], at[first] - s.offsets[row]
        return keys[first], notes

    def cut(table, replies):
        s = Suffixes(table, length)
        runs, new = _undecided(s, replies)
        said, at, _, first = _singles(s, runs, new, replies)
        whole = ~new
        whole[new] = said == 1
        gone = ~first
        gone[first] = replies.read(3) == 1
        steps = np.zeros(len(s.data) + 1, np.int64)
        np.add.at(steps, np.concatenate((s.low[runs[whole]], at[gone])), 1)
        np.add.at(steps, np.concatenate((s.high[runs[whole]], at[gone])) + length, -1)
        return _kept(table.column("doc_id"), s, np.cumsum(steps[:-1]) > 0)

    first = answer(chunks.ask(ask_grams), repeated, np.uint8, 1)
    second = answer(chunks.ask(ask_stretches, first), _settle, _NOTE, 2)
    known = first.unionByName(second)
    third = answer(chunks.ask(ask_suffixes, known), _later, _PLACE, 3)
    return chunks.each(cut, RESULT, known.unionByName(third))


def _kept(doc_ids, s: Suffixes, gone: np.ndarray) -> pa.Table:
    removed, kept = [], []
    for a, b in zip(s.offsets[:-1], s.offsets[1:]):
        edges = np.flatnonzero(np.diff(np.concatenate(([0], gone[a:b].view(np.int8), [0]))))
        removed.append([{"start": int(x), "end": int(y)} for x, y in edges.reshape(-1, 2)])
        kept.append(s.data[a:b][~gone[a:b]].tobytes() if len(edges) else s.data[a:b].tobytes())
    return pa.table(
        {
            "doc_id": doc_ids.cast(pa.int64()),
            "n_bytes": pa.array(np.diff(s.offsets), pa.int64()),
            "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            "kept": pa.array(kept, pa.binary()),
        }
    )
