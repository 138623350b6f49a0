"""Finds benchmark items inside documents, copied exactly or nearly so.

Documents are cut into overlapping windows about as long as the items.  A
SimHash of each window's words is looked up in a multi-index: fingerprints are
split into ``radius + 1`` blocks, and two fingerprints at most ``radius`` bits
apart agree on at least one block, so none within the radius is missed.  An
edit in the middle of an item lies in all its windows and can move them beyond
the radius.  So each item's rarest shingles are looked up too: as many that a
passage without any of them cannot reach the threshold.  Each hit is then
aligned with its item and verified by the exact weighted overlap of their word
shingles.

Weights come from the whole benchmark, so results do not depend on how many
items are looked for at a time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.hashing import Words, range_hashes, text_buffer
from tallyline.session import checkpoint

BITS = 64
_ALL_BITS = (1 << BITS) - 1
RADIUS = 4
SHINGLE = 5
# Benchmark text handled in one pass over the documents; a larger benchmark takes several.
PASS_CHARS = 16_000_000
MATCHES = "doc_id bigint, item_id bigint, start bigint, n_words bigint, similarity double"

# Words are compared without case and ASCII punctuation.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[i for i in range(128) if not chr(i).isalnum()]] = 32
_PLAIN[65:91] += 32
_SLICE = 1 << 15  # words fingerprinted at a time


def plain_words(column) -> Words:
    data, offsets = text_buffer(column)
    return Words(_PLAIN[data], offsets)


def window_size(n: int) -> int:
    """Window for items of ``n`` words: one of few sizes, short enough to fit at some stride."""
    size = 1
    while (larger := max(size + 1, size * 5 // 4)) + stride(larger) - 1 <= n:
        size = larger
    return size


def stride(size: int) -> int:
    return max(1, size // 3)


class Votes:
    """Running sums of each word-fingerprint bit, from which a window of any size gets its SimHash."""

    def __init__(self, words: np.ndarray, largest: int):
        # Differences of running sums are right modulo 256 for windows below that size.
        kind = np.uint8 if largest < 256 else np.uint32
        self.sums = np.zeros((len(words) + 1, BITS), kind)
        np.cumsum(np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1), axis=0, dtype=kind, out=self.sums[1:])

    def simhashes(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Fingerprint of the ``size`` words from each start: the bits set in more than half of them."""
        ones = self.sums[starts + size] - self.sums[starts]
        return np.packbits(ones > size // 2, axis=1).view(np.uint64).ravel()


class MultiIndex:
    """Fingerprints by block, to find all within a radius."""

    def __init__(self, prints: np.ndarray, radius: int):
        self.prints, self.radius = prints, radius
        edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
        self.blocks = []
        for low, high in zip(edges, edges[1:]):
            shift, mask = np.uint64(low), np.uint64((1 << (high - low)) - 1)
            values = ((prints >> shift) & mask).astype(np.int64)
            order = np.argsort(values, kind="stable")
            first = np.searchsorted(values[order], np.arange((1 << (high - low)) + 1))
            self.blocks.append((shift, mask, order, first))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs ``(query, print)`` at most ``radius`` bits apart."""
        pairs = [np.zeros(0, np.int64)]
        for shift, mask, order, first in self.blocks:
            value = ((queries >> shift) & mask).astype(np.int64)
            some = np.flatnonzero((first[1:] > first[:-1])[value])
            value = value[some]
            low, sizes = first[value], first[value + 1] - first[value]
            q = np.repeat(some, sizes)
            p = order[np.arange(len(q)) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)]
            near = np.bitwise_count(queries[q] ^ self.prints[p]) <= self.radius
            pairs.append(q[near] * len(self.prints) + p[near])
        return np.divmod(np.unique(np.concatenate(pairs)), max(1, len(self.prints)))


@dataclass
class Item:
    item_id: int
    size: int
    shingles: frozenset[int]


class ShingleIndex:
    """Places of chosen shingles of one length in the items."""

    def __init__(self, hashes: np.ndarray, items: np.ndarray, offsets: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.items, self.offsets = hashes[order], items[order], offsets[order]
        # Most shingles of a document are ruled out by their last bits.
        self.mask = np.uint64((1 << max(16, 4 + len(hashes).bit_length())) - 1)
        self.some = np.zeros(int(self.mask) + 1, bool)
        self.some[hashes & self.mask] = True

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(query, place)`` of equal shingles."""
        q = np.flatnonzero(self.some[queries & self.mask])
        low, high = (np.searchsorted(self.hashes, queries[q], side) for side in ("left", "right"))
        sizes = high - low
        return np.repeat(q, sizes), np.arange(sizes.sum()) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)


class Benchmark:
    """Items, their weighted shingles, the multi-indexes of their windows and the index of their rarest shingles.

    ``used`` tells in how many of all ``n_items`` items each shingle occurs.
    """

    def __init__(self, rows: list, used: dict[int, int], n_items: int, radius: int, threshold: float):
        words = plain_words(pa.array([r.text for r in rows], pa.string()))
        by_size: dict[int, list] = {}
        texts: list[np.ndarray] = []
        self.items: list[Item] = []
        for row, a, b in zip(rows, words.first[:-1], words.first[1:]):
            if a == b:
                continue
            own = words.hashes[a:b]
            size = window_size(len(own))
            starts = np.arange(len(own) - size + 1)
            by_size.setdefault(size, []).append((len(self.items), starts, Votes(own, size).simhashes(starts, size)))
            texts.append(own)
            self.items.append(Item(row.item_id, len(own), shingles(own, len(own))))
        self.weights = {s: math.log1p(n_items / n) for s, n in used.items()}
        self.other = math.log1p(n_items)
        self.indexes = {}
        for size, parts in by_size.items():
            which = np.concatenate([np.full(len(s), i) for i, s, _ in parts])
            index = MultiIndex(np.concatenate([p for *_, p in parts]), radius)
            self.indexes[size] = (index, which, np.concatenate([s for _, s, _ in parts]))
        by_length: dict[int, list] = {}
        for i, own in enumerate(texts):
            n = min(SHINGLE, len(own))
            by_length.setdefault(n, []).extend((s, i, at) for s, at in self.telling(own, n, threshold))
        self.shingles = {
            n: ShingleIndex(np.array([s for s, *_ in found], np.uint64), *(np.array([f[k] for f in found], np.int64) for k in (1, 2)))
            for n, found in by_length.items()
        }

    def telling(self, own: np.ndarray, n: int, threshold: float) -> list[tuple[int, int]]:
        """``(shingle, place)`` of an item's rarest shingles; the others weigh less than ``threshold`` of the item."""
        at = np.arange(len(own) - n + 1)
        places: dict[int, list[int]] = {}
        for s, i in zip(range_hashes(own, at, at + n).tolist(), at.tolist()):
            places.setdefault(s, []).append(i)
        left = sum(self.weights[s] for s in places)
        least, out = threshold * left * (1 - 1e-9), []
        for s in sorted(places, key=lambda s: (-self.weights[s], s)):
            if left < least:
                break
            left -= self.weights[s]
            out += [(s, i) for i in places[s]]
        return out

    def similarity(self, item: Item, own: np.ndarray) -> float:
        """Weighted Jaccard similarity; shingles that many items share weigh less, those the item lacks weigh most."""
        other = shingles(own, item.size)
        weigh = lambda some: math.fsum(self.weights[s] for s in some)
        return weigh(item.shingles & other) / (weigh(item.shingles) + self.other * len(other - item.shingles) or 1)


def shingles(words: np.ndarray, item_size: int) -> frozenset[int]:
    """Distinct runs of five words, or of all words of an item that has fewer."""
    n = min(SHINGLE, item_size)
    at = np.arange(len(words) - n + 1)
    return frozenset(range_hashes(words, at, at + n).tolist())


def _matches(words: Words, bench: Benchmark, threshold: float) -> dict[tuple[int, int], tuple]:
    """Best match per ``(row, item)``: ``(similarity, start, length)``."""
    best: dict[tuple[int, int], tuple] = {}
    tried = set()
    for row, item, start in _candidates(words, bench):
        if (row, item, start) in tried:
            continue
        tried.add((row, item, start))
        first = int(words.first[row])
        low, high = max(start, first), min(start + bench.items[item].size, int(words.first[row + 1]))
        found = (bench.similarity(bench.items[item], words.hashes[low:high]), first - low, high - low)
        if found[0] >= threshold and found > best.get((row, item), (0,)):
            best[row, item] = found
    return best


def _candidates(words: Words, bench: Benchmark):
    """``(row, item, start)`` of every window or shingle that is like one of an item, aligned with the item."""
    for n, index in bench.shingles.items():
        for a in range(0, len(words.hashes) - n + 1, _SLICE):
            at = np.arange(a, min(a + _SLICE, len(words.hashes) - n + 1))
            q, p = index.search(range_hashes(words.hashes, at, at + n))
            row = np.searchsorted(words.first, at[q], "right") - 1
            inside = at[q] + n <= words.first[row + 1]
            yield from zip(*(x[inside].tolist() for x in (row, index.items[p], at[q] - index.offsets[p])))
    sizes, largest = np.diff(words.first), max(bench.indexes, default=0)
    grids = {}
    for size in bench.indexes:
        n = np.maximum(0, (sizes - size) // stride(size) + 1)
        row = np.repeat(np.arange(len(sizes)), n)
        grids[size] = row, words.first[row] + (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)) * stride(size)
    for a in range(0, len(words.hashes) if grids else 0, _SLICE):
        votes = Votes(words.hashes[a : a + _SLICE + largest], largest)
        for size, (index, which, offsets) in bench.indexes.items():
            row, starts = grids[size]
            low, high = np.searchsorted(starts, [a, a + _SLICE])
            q, p = index.search(votes.simhashes(starts[low:high] - a, size))
            yield from zip(row[low + q].tolist(), which[p].tolist(), (starts[low + q] - offsets[p]).tolist())


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, item_id, start, n_words, similarity)``: each item found in each document, at its best place.

    Words are compared without case and ASCII punctuation.  An item matches a
    passage of its own length whose weighted five-word shingles are at least
    ``threshold`` similar.  ``start`` is the passage's first word.  NULL and
    empty texts, on either side, match nothing; repeated documents and items
    are reported each.  Either table may be empty.  Other columns are not read.
    """
    chars = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = max(1, -(-chars // PASS_CHARS))
    deal = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)).cast("int").alias("part")
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").select("*", deal)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    counted = checkpoint(_shingle_counts(items))
    n_items = items.filter(F.col("text").rlike(r"[0-9A-Za-z]|[^\x00-\x7F]")).count()  # items with a word

    def one_pass(i: int) -> DataFrame:
        # At most about PASS_CHARS of items, and their shingles, are on the driver and in each task at once.
        used = {r.shingle & _ALL_BITS: r.n for r in counted.filter(F.array_contains("parts", i)).select("shingle", "n").collect()}
        bench = Benchmark(items.filter(F.col("part") == i).collect(), used, n_items, radius, threshold)

        def run(batches):
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    part = batch.slice(at, 500)
                    best = _matches(plain_words(part.column("text")), bench, threshold)
                    if best:
                        columns = zip(*((r, bench.items[i].item_id, -low, n, s) for (r, i), (s, low, n) in sorted(best.items())))
                        row, item, start, n, similarity = (list(c) for c in columns)
                        yield pa.RecordBatch.from_arrays(
                            [part.column("doc_id").take(pa.array(row)), *(pa.array(c, pa.int64()) for c in (item, start, n)), pa.array(similarity, pa.float64())],
                            ["doc_id", "item_id", "start", "n_words", "similarity"],
                        )

        return docs.mapInArrow(run, MATCHES)

    if passes == 1:
        return one_pass(0)
    # Each pass is run and stored before the next one's items are read.
    return reduce(DataFrame.unionByName, (checkpoint(one_pass(i)) for i in range(passes)))


def _shingle_counts(items: DataFrame) -> DataFrame:
    """``(shingle, n, parts)``: in how many items each shingle occurs, and in which passes."""

    def run(batches):
        for batch in batches:
            words = plain_words(batch.column("text"))
            found = [shingles(words.hashes[a:b], b - a) if b > a else () for a, b in zip(words.first[:-1], words.first[1:])]
            row = np.repeat(np.arange(batch.num_rows), [len(f) for f in found])
            keys = np.array([s for f in found for s in f], np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("part").take(pa.array(row, pa.int64()))], ["shingle", "part"])

    each = items.mapInArrow(run, "shingle bigint, part int")
    return each.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.collect_set("part").alias("parts"))
