"""Draws the documents that look most like a target collection.

Every run of one or two words is hashed into a bucket.  Buckets that are more
frequent in the target than in the corpus gain, others lose; a document weighs
as much as its runs gain on average.  Adding random Gumbel noise to the weights
and taking the highest draws documents in proportion to their weight, without
replacement.

Most runs of a batch repeat, so each distinct one is interned once in an
open-addressed table: xxhash64 gives its slot and the bytes themselves are
compared, so no two runs share one.  Slots keep the bucket and the count, and
the slots of a document's runs look up their gains.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.hashing import text_buffer, text_parts
from tallyline.operators.ordering import number_in_order, with_spread
from tallyline.session import checkpoint

BUCKETS = 10_000
RUNS = 1 << 20  # runs interned at a time

# ASCII digits, letters (folded) and all bytes of other characters make words.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_IN_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
# The primes of the 64-bit xxHash.
_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)


def _rotated(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


class Runs:
    """Byte ranges of one buffer that are read eight bytes at a time."""

    def __init__(self, data: np.ndarray):
        self.data = np.concatenate((data, np.zeros(8, np.uint8)))
        self.lanes = np.ndarray(len(data) + 1, "<u8", self.data, strides=(1,))

    def xxhash64(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The 64-bit xxHash, with seed 0, of every range."""
        out = _P5 + sizes.astype(np.uint64)
        for i in np.flatnonzero(sizes >= 32):  # the long form, for runs that hardly occur
            out[i] = xxhash.xxh64_intdigest(self.data[starts[i] : starts[i] + sizes[i]].tobytes())
        some = np.flatnonzero(sizes < 32)
        h, at, left = out[some], starts[some], sizes[some]
        for _ in range(3):
            more = np.flatnonzero(left >= 8)
            lane = _rotated(self.lanes[at[more]] * _P2, 31) * _P1
            h[more] = _rotated(h[more] ^ lane, 27) * _P1 + _P4
            at[more] += 8
            left[more] -= 8
        more = np.flatnonzero(left >= 4)
        lane = self.lanes[at[more]] & np.uint64(0xFFFFFFFF)
        h[more] = _rotated(h[more] ^ (lane * _P1), 23) * _P2 + _P3
        at[more] += 4
        left[more] -= 4
        for _ in range(3):
            more = np.flatnonzero(left >= 1)
            h[more] = _rotated(h[more] ^ (self.data[at[more]].astype(np.uint64) * _P5), 11) * _P1
            at[more] += 1
            left[more] -= 1
        h = (h ^ (h >> np.uint64(33))) * _P2
        h = (h ^ (h >> np.uint64(29))) * _P3
        out[some] = h ^ (h >> np.uint64(32))
        return out

    def equal(self, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether the ranges from ``a`` and ``b`` hold the same bytes."""
        same = np.ones(len(a), bool)
        open_ = np.arange(len(a))
        for at in range(0, int(sizes.max(initial=0)), 8):
            open_ = open_[sizes[open_] > at]
            unused = np.uint64(8) * np.maximum(0, 8 - (sizes[open_] - at)).astype(np.uint64)
            differ = (self.lanes[a[open_] + at] ^ self.lanes[b[open_] + at]) << unused
            same[open_] &= differ == 0
        return same


class RunTable:
    """Distinct runs of a batch in open addressing: per slot a run, its bucket and how often it occurs."""

    def __init__(self, runs: Runs, starts: np.ndarray, sizes: np.ndarray, buckets: int):
        width = 1 << max(4, (2 * len(starts)).bit_length())
        self.owner = np.full(width, -1)  # the occurrence that took the slot
        keys = runs.xxhash64(starts, sizes)
        self.slots = (keys & np.uint64(width - 1)).astype(np.int64)
        open_ = np.arange(len(starts))
        while len(open_):
            slot = self.slots[open_]
            free = self.owner[slot] < 0
            self.owner[slot[free]] = open_[free]
            owner = self.owner[slot]
            same = (keys[owner] == keys[open_]) & (sizes[owner] == sizes[open_])
            like = np.flatnonzero(same)
            same[like] = runs.equal(starts[owner[like]], starts[open_[like]], sizes[open_[like]])
            open_ = open_[~same]
            self.slots[open_] = (self.slots[open_] + 1) & (width - 1)
        used = np.flatnonzero(self.owner >= 0)
        raw, first = memoryview(runs.data), self.owner[used]
        crc = [zlib.crc32(raw[a:b]) % buckets for a, b in zip(starts[first].tolist(), (starts[first] + sizes[first]).tolist())]
        self.bucket = np.zeros(width, np.int64)
        self.bucket[used] = crc
        self.count = np.bincount(self.slots, minlength=width)

    def per_bucket(self, buckets: int) -> np.ndarray:
        return np.bincount(self.bucket, self.count, buckets).astype(np.int64)


class Texts:
    """Words of a text column, kept in one buffer with one space after each."""

    def __init__(self, column: pa.Array):
        # A line end after each text keeps the last word apart from the next text's first.
        nothing, line_end = (pa.scalar(x, pa.large_string()) for x in ("", "\n"))
        data, offsets = text_buffer(pc.binary_join_element_wise(pc.fill_null(column.cast(pa.large_string()), nothing), line_end, nothing))
        data = _PLAIN[data]
        inside = np.append(_IN_WORD[data], False)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if len(data) and inside[0]:
            edges = np.append(0, edges)
        starts, ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(starts, offsets)  # text i has words first[i]:first[i + 1]
        kept = inside[:-1].copy()
        kept[ends] = True
        data[ends] = 32
        self.sizes = ends - starts
        self.runs = Runs(data[kept])
        self.starts = np.cumsum(self.sizes + 1) - self.sizes - 1

    def tables(self, buckets: int) -> Iterator[tuple[np.ndarray, RunTable]]:
        """``(texts, table)``: runs of one and two words, and the text each belongs to."""
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        for a in range(0, len(text), RUNS // 2):
            one = np.arange(a, min(a + RUNS // 2, len(text)))
            two = one[one + 1 < self.first[text[one] + 1]]
            starts = self.starts[np.concatenate((one, two))]
            sizes = np.concatenate((self.sizes[one], self.sizes[two] + 1 + self.sizes[two + 1]))
            yield text[np.concatenate((one, two))], RunTable(self.runs, starts, sizes, buckets)


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of one or two words fall into each bucket, over all texts."""

    def count(batches):
        sums = np.zeros(buckets, np.int64)
        for part in text_parts(batches):
            for _, table in Texts(part.column("text")).tables(buckets):
                sums += table.per_bucket(buckets)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(sums[used], pa.int64())], ["bucket", "n"])

    counted = docs.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    sums = np.zeros(buckets, np.int64)
    for row in counted.collect():  # one row per bucket
        sums[row["bucket"]] = row["n"]
    return sums


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's frequency in the target to that in the corpus, both plus one."""
    buckets, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    ratio = lambda a, b: float(b + 1) * float(s + buckets) / (float(a + 1) * float(t + buckets))
    return np.array([math.floor(1000 * math.log(ratio(a, b))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weighted_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)``: each text's mean gain, rounded down; 0 without words."""

    def weigh(batches):
        for part in text_parts(batches):
            texts = Texts(part.column("text"))
            total, number = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64)
            for text, table in texts.tables(len(gains)):
                # Sums of whole numbers below 2^53 are exact as doubles.
                total += np.bincount(text, gains[table.bucket[table.slots]], part.num_rows).astype(np.int64)
                number += np.bincount(text, minlength=part.num_rows)
            columns = (np.diff(texts.first), number, total // np.maximum(number, 1))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "n_words", "n_features", "weight"])

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return docs.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def resampled_documents(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)``: ``percent`` % of the documents drawn, those like ``target`` more often.

    Words are runs of ASCII letters, digits and all characters beyond ASCII,
    A-Z folded.  ``score`` is the weight plus noise that depends on ``seed``
    and the id alone.  Of the documents with at least ``least_words`` words the
    highest scores are drawn and numbered from 1, ties to the smaller id;
    ``rank`` is NULL for all others.  NULL and empty texts have no features and
    weigh 0, on either side; a NULL id counts as empty text in the noise.
    Repeated rows are drawn each by itself.  An empty table gives an empty
    result.  Other columns are not read.
    """
    weighted = weighted_documents(docs, bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets)))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = weighted.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    # Stored, as a sort reads its input twice.
    scored = checkpoint(scored)
    scored = with_spread(scored.withColumn("open", F.col("n_words") >= least_words), ["doc_id", "n_features"])
    placed = number_in_order(scored, [F.desc("open"), F.desc("score"), F.asc_nulls_last("doc_id")], "place")
    drawn = placed.agg(F.count_if("open")).first()[0] * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
