"""Exact similarity join of documents by their word n-grams, as linked components.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold.  The join returns components instead of pairs, which lets it skip
whatever other sets' answers already settle:

* A set can only link if most of its n-grams occur elsewhere.  Counting a
  fixed share of all n-grams over the corpus rules out most sets, and counting
  the rest of the n-grams of those that remain rules out nearly all others.
* Equal sets give equal answers; one of them stands for all.
* Sets with a common least n-gram meet in one task.  There each answer follows
  from that of a similar set: a set already linked is never compared again,
  and known distances bound the unknown ones, as Jaccard distance is a metric.
* Index lists of the rarest n-grams then find every pair of different
  components that may still link.  Lists are skipped whole if they hold one
  component, and entries are skipped whose position shows that too few
  n-grams follow.  Every pair that remains is compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.components import components
from tallyline.llm.exchange import Chunks, answer, looked_up
from tallyline.llm.hashing import Words, mix, range_hashes, text_buffer
from tallyline.session import checkpoint

SETS = "doc_id bigint, n_shingles bigint, set_key bigint, prefix int, grams array<bigint>, meetings array<bigint>"
# Orders of the n-grams; a set meets others by the least one it shares with anybody, once per order.
ORDERS = tuple(np.uint64(x) for x in (0x9AE16A3B2F90404F, 0xC949C7DEC1F3B5B7))
# The share of all n-grams, the lowest by fingerprint, that rules out most documents.
SAMPLE = 0.3
GROUP = 4000  # sets compared in one place at a time


def _shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``(keys, first)``: each document's sorted distinct n-grams; document ``i`` has ``keys[first[i]:first[i + 1]]``."""
    at, keys = words.windows(n)
    sizes = np.diff(words.first)
    short = np.flatnonzero((sizes > 0) & (sizes < n))  # fewer words: all of them are one n-gram
    whole = range_hashes(words.hashes, words.first[short], words.first[short + 1]) if len(short) else keys[:0]
    row = np.concatenate((np.searchsorted(words.first, at, "right") - 1, short))
    keys = np.concatenate((keys, whole))
    order = np.lexsort((keys, row))
    row, keys = row[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (row[1:] != row[:-1]) | (keys[1:] != keys[:-1])
    return keys[new], np.searchsorted(row[new], np.arange(len(sizes) + 1))


def _documents_with(keys, notes, chunk):
    """In how many documents each key occurs; 255 stands for more."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    sums = np.minimum(np.add.reduceat(notes[order].astype(np.int64), first), 255)
    out = np.empty(len(keys), np.uint8)
    out[order] = np.repeat(sums, np.diff(np.append(first, len(keys))))
    return out


def document_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, set_key, prefix, grams, meetings)``: ``grams`` rarest first, NULL where no other set can be similar.

    Any two sets that link share one of their first ``prefix`` n-grams;
    ``meetings`` are n-grams by which similar sets are likely to meet.
    """
    chunks = Chunks(docs)
    top = np.uint64(int(SAMPLE * 2**64))

    def read(table):
        return _shingles(Words(*text_buffer(table.column("text")), lower=True), n)

    def counted(keys):
        found, counts = np.unique(keys, return_counts=True)
        return found, counts.astype(np.uint32)

    def ask_some(table, _):
        keys, _ = read(table)
        return counted(keys[keys < top])

    def open_sets(keys, first, replies):
        """Mark n-grams of sets that may still link: at most ``100 - percent`` % of a set may occur nowhere else."""
        some = np.flatnonzero(keys < top)
        alone = np.zeros(len(keys) + 1, np.int64)
        alone[some + 1] = looked_up(keys[some], np.unique(keys[some]), replies.read(1)) == 1
        alone, sizes = np.cumsum(alone), np.diff(first)
        return np.repeat(100 * (alone[first[1:]] - alone[first[:-1]]) <= (100 - percent) * sizes, sizes)

    def ask_open(table, replies):
        keys, first = read(table)
        return counted(keys[open_sets(keys, first, replies)])

    def choose(table, replies):
        keys, first = read(table)
        open_ = open_sets(keys, first, replies)
        used = np.ones(len(keys), np.uint8)
        used[open_] = looked_up(keys[open_], np.unique(keys[open_]), replies.read(2))
        sizes = np.diff(first)
        rows = {"set_key": [], "prefix": [], "grams": [], "meetings": []}
        for a, b in zip(first[:-1], first[1:]):
            own, need = keys[a:b], -(-percent * int(b - a) // 100)
            some = b > a and np.count_nonzero(used[a:b] > 1) >= need
            if not some:
                for column in rows.values():
                    column.append(None)
                continue
            shared = own[used[a:b] > 1]
            rows["set_key"].append(int(range_hashes(own, np.array([0]), np.array([len(own)])).view(np.int64)[0]))
            rows["prefix"].append(int(b - a) - need + 1)
            rows["grams"].append(own[np.lexsort((own, used[a:b]))].view(np.int64))
            rows["meetings"].append([int(shared[np.argmin(mix(shared ^ x))].view(np.int64)) for x in ORDERS])
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "n_shingles": pa.array(sizes, pa.int64()),
                "set_key": pa.array(rows["set_key"], pa.int64()),
                "prefix": pa.array(rows["prefix"], pa.int32()),
                "grams": pa.array(rows["grams"], pa.list_(pa.int64())),
                "meetings": pa.array(rows["meetings"], pa.list_(pa.int64())),
            }
        )

    some = answer(chunks.ask(ask_some), _documents_with, np.uint32, 1)
    return chunks.each(choose, SETS, some.unionByName(answer(chunks.ask(ask_open, some), _documents_with, np.uint32, 2)))


class _Rest:
    """Sets that have no component yet, with all their n-grams in one array."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, codes: np.ndarray):
        self.ids, self.sizes, self.codes = ids, sizes, codes
        self.first = np.concatenate(([0], np.cumsum(sizes)))

    def take(self, which: np.ndarray) -> _Rest:
        sizes = self.sizes[which]
        at = np.arange(int(sizes.sum())) + np.repeat(self.first[which] - (np.cumsum(sizes) - sizes), sizes)
        return _Rest(self.ids[which], sizes, self.codes[at])

    def shared(self, holds: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many n-grams of a marked set each of a block of sets has."""
        a, b = self.first[low], self.first[high]
        return np.add.reduceat(holds[self.codes[a:b]].astype(np.int64), self.first[low:high] - a)


def linked_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The component of each non-empty set, named by the position of one member.

    A component grows from a first set.  All others are put in order of their
    distance from it.  A later member at distance ``d`` can only link to sets
    whose own distance differs from ``d`` by no more than the linking
    distance, so it is compared with that block alone and skips the rest.
    """
    sizes = np.array([len(s) for s in sets])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    every = _Rest(np.arange(len(sets)), sizes, codes)
    holds = np.zeros(len(distinct), bool)
    root = np.full(len(sets), -1)
    reach = 1 - percent / 100 + 1e-9
    rest = every
    while len(rest.ids):
        seed = int(rest.ids[0])
        root[seed] = seed
        queue, away = [(seed, 0.0)], None
        while queue and len(rest.ids):
            pivot, d = queue.pop()
            low, high = (0, len(rest.ids)) if away is None else np.searchsorted(away, [d - reach, d + reach])
            if low == high:
                continue
            own = every.codes[every.first[pivot] : every.first[pivot + 1]]
            holds[own] = True
            shared = rest.shared(holds, low, high)
            holds[own] = False
            union = rest.sizes[low:high] + len(own) - shared
            linked = 100 * shared >= percent * union
            if away is None:
                away = 1 - shared / union
                order = np.argsort(away, kind="stable")
                rest, away, linked = rest.take(order), away[order], linked[order]
            found = np.flatnonzero(linked) + low
            root[rest.ids[found]] = seed
            queue += [(i, x) for i, x in zip(rest.ids[found].tolist(), away[found].tolist()) if i != seed]
            if len(found):
                keep = np.ones(len(rest.ids), bool)
                keep[found] = False
                rest, away = rest.take(np.flatnonzero(keep)), away[keep]
    return root


def _meeting_links(sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: sets found linked among those they meet."""
    met = sets.select("set_key", F.posexplode("meetings").alias("round", "meeting"))
    sizes = met.groupBy("round", "meeting").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    # A crowded meeting is split at random, in another way in each round, so that its parts still connect.
    part = F.pmod(F.xxhash64("set_key", "round"), F.ceil(F.col("n") / GROUP))
    met = met.join(sizes, ["round", "meeting"]).select("set_key", F.xxhash64("round", "meeting", part).alias("place"))
    met = met.join(sets.select("set_key", "grams"), "set_key")
    places = max(1, -(-sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] // GROUP))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("set_key", "ascending")])
        place, keys = table.column("place").to_numpy(), table.column("set_key").to_numpy()
        grams = table.column("grams").combine_chunks()
        values, offsets = grams.flatten().to_numpy(), np.concatenate(([0], np.cumsum(grams.value_lengths().to_numpy())))
        a, b = [], []
        for low, high in zip(*(lambda e: (e[:-1], e[1:]))(np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1], [True]))))):
            if high - low > 1:
                root = linked_roots([values[offsets[i] : offsets[i + 1]] for i in range(low, high)], percent)
                other = np.flatnonzero(root != np.arange(high - low))
                a.append(keys[low + other])
                b.append(keys[low + root[other]])
        join = lambda x: pa.array(np.concatenate([np.zeros(0, np.int64), *x]), pa.int64())
        return pa.table({"a": join(a), "b": join(b)})

    return met.withColumn("task", F.pmod("place", F.lit(places))).groupBy("task").applyInArrow(compare, "a bigint, b bigint")


def _remaining_links(sets: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: links between sets of different components, from the index lists of their prefixes."""
    label = F.coalesce("component", "set_key").alias("label")
    size = F.size("grams").alias("size")
    sets_of = sets.join(found, sets.set_key == found.id, "left").select("set_key", label, size, F.slice("grams", F.lit(1), F.col("prefix")).alias("prefix"))
    entries = sets_of.select("set_key", "label", "size", F.posexplode("prefix").alias("pos", "gram"))
    lists = entries.groupBy("gram", "label").agg(F.count(F.lit(1)).alias("n"))
    lists = lists.groupBy("gram").agg(F.max_by("label", F.struct("n", "label")).alias("most"), F.count(F.lit(1)).alias("labels"))
    entries = entries.join(lists.filter("labels > 1").drop("labels"), "gram")
    # Each pair is met from the side that is not in the list's largest component.
    a, b = entries.filter("label != most").alias("a"), entries.alias("b")
    rest = F.least(F.col("a.size") - F.col("a.pos"), F.col("b.size") - F.col("b.pos"))
    may_link = (
        (F.col("a.gram") == F.col("b.gram"))
        & (F.col("a.label") != F.col("b.label"))
        & ((F.col("b.label") == F.col("b.most")) | (F.col("a.set_key") < F.col("b.set_key")))
        & ((100 + percent) * rest >= percent * (F.col("a.size") + F.col("b.size")))
    )
    pairs = a.join(b, may_link).select(F.least("a.set_key", "b.set_key").alias("a"), F.greatest("a.set_key", "b.set_key").alias("b")).distinct()
    side = lambda k: sets.select(F.col("set_key").alias(k), F.col("grams").alias(f"grams_{k}"))
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    similar = 100 * shared >= percent * (F.size("grams_a") + F.size("grams_b") - shared)
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(similar).select("a", "b")


def linked_documents(docs: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: documents connected by n-gram sets at least ``percent`` % similar.

    Words are runs without ASCII white space, A-Z folded; a text of fewer than
    ``n`` words is one n-gram.  ``component_id`` is the smallest id that links
    reach, the document's own if it links with nothing, as texts without words
    and NULL texts do.  Repeated rows link with each other; an empty table
    gives an empty result.  Other columns are not read.
    """
    documents = checkpoint(document_sets(docs, n, percent))
    sets = documents.filter("grams IS NOT NULL").select("set_key", "prefix", "grams", "meetings").dropDuplicates(["set_key"])
    sets = checkpoint(sets)
    first = components(_meeting_links(sets, percent))
    more = _remaining_links(sets, first, percent)
    joined = components(first.toDF("a", "b").union(more))
    alone = documents.filter("grams IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    linked = documents.filter("grams IS NOT NULL").select("doc_id", "n_shingles", "set_key")
    linked = linked.join(joined, linked.set_key == joined.id, "left").withColumn("component", F.coalesce("component", "set_key"))
    least = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return alone.unionByName(linked.join(least, "component").select("doc_id", "n_shingles", "component_id"))
