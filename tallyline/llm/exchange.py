"""Questions about fingerprints that only the whole corpus can answer.

Documents are dealt into chunks of about equal size.  A chunk sends each of
its distinct fingerprints once, packed by key range; the task that owns a
range sees every chunk's keys, decides, and answers in the order they were
sent.  A fingerprint found in a third of all documents thus costs one entry
per chunk, and no task ever holds a group of rows that grows with one key.

The chunked documents are shuffled once; Spark reuses that exchange for every
round in the same query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

QUESTION = "bucket int, chunk int, keys binary, notes binary"
ANSWER = "chunk int, round int, bucket int, reply binary"
DOCS_PER_CHUNK = 1024
# Long texts make smaller chunks: about this many bytes, unless one text alone is longer.
BYTES_PER_CHUNK = 32 << 20
CHUNKS_PER_BUCKET = 4
# Tallies are filed under their topic's round plus this.
TALLIES = 1 << 20


def pack(values: np.ndarray) -> bytes:
    """An array's bytes, first bytes first, so that those that hardly vary compress away."""
    planes = values.view(np.uint8).reshape(len(values), values.dtype.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(raw, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = pa.decompress(memoryview(raw)[8:], int.from_bytes(memoryview(raw)[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


class Topic(NamedTuple):
    """One of several questions asked in the same pass, and the round its replies are filed under.

    ``decide(keys, notes, chunk)`` answers all entries of one key range.  ``tally(keys, notes, replies)``, if
    given, sums them up in whole numbers, which every chunk hears of every range (:meth:`Replies.tally`).
    """

    round: int
    decide: Callable
    note_type: object
    tally: Callable | None = None


class Replies:
    """What a chunk was told, by round, in the order of its keys."""

    def __init__(self, said: pa.Table | None = None):
        self.parts: dict[int, list[bytes]] = {}
        if said is not None:
            for row in said.sort_by([("round", "ascending"), ("bucket", "ascending")]).select(["round", "reply"]).to_pylist():
                self.parts.setdefault(row["round"], []).append(row["reply"])

    def read(self, round: int, kind=np.uint8) -> np.ndarray:
        return np.concatenate([np.zeros(0, kind), *(unpack(x, kind) for x in self.parts.get(round, []))])

    def tally(self, round: int) -> np.ndarray:
        """A topic's tallies, summed over all key ranges."""
        return np.sum([np.frombuffer(x, np.int64) for x in self.parts[TALLIES + round]], axis=0)


class Chunks:
    """``documents`` dealt into chunks: ``(chunk, doc_id, text)`` and the columns named in ``keep``.

    ``compress`` sends what a task holds of one chunk as a compressed block, which takes half the space.
    """

    def __init__(self, docs: DataFrame, docs_per_chunk: int = DOCS_PER_CHUNK, keep: tuple[str, ...] = (), compress: bool = False):
        size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
        self.count = max(1, math.ceil(size[0] / docs_per_chunk), math.ceil(size[1] / BYTES_PER_CHUNK))
        self.buckets = max(1, math.ceil(self.count / CHUNKS_PER_BUCKET))
        place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.count)).cast("int")
        self.rows = docs.select(place.alias("chunk"), F.col("doc_id").cast("bigint").alias("doc_id"), "text", *keep)
        self.compress = compress
        if compress:
            self.rows = self.rows.mapInArrow(_blocks, "chunk int, block binary")

    def ask(self, question: Callable, answers: DataFrame | None = None) -> DataFrame:
        """Questions of every chunk: ``question(docs, replies) -> (sorted distinct keys, notes or None)``."""
        buckets = self.buckets

        def run(docs, replies):
            keys, notes = question(docs, replies)
            return questions(keys, notes, buckets, docs.column("chunk")[0].as_py())

        return self.each(run, QUESTION, answers)

    def discuss(self, question: Callable, topics: list[Topic], answers: DataFrame | None = None) -> DataFrame:
        """Ask about several topics in one pass and answer them: ``question(docs, replies)`` gives keys and notes for each.

        The replies are dealt by chunk.  A union of such replies needs no further exchange, so each is written once
        however many passes read it.
        """
        buckets = self.buckets

        def ask(docs, replies):
            chunk = docs.column("chunk")[0].as_py()
            asked = zip(topics, question(docs, replies))
            return pa.concat_tables([questions(*x, buckets, chunk, i * buckets, t.tally is not None) for i, (t, x) in enumerate(asked)])

        def run(rows):
            topic = topics[rows.column("bucket")[0].as_py() // buckets]
            return _answered(rows, topic.decide, topic.note_type, topic.round, topic.tally)

        return self.each(ask, QUESTION, answers).groupBy("bucket").applyInArrow(run, ANSWER).repartition("chunk")

    def each(self, work: Callable, schema: str, answers: DataFrame | None = None) -> DataFrame:
        """Run ``work(docs, replies)`` on every chunk, with the :class:`Replies` to its earlier questions."""
        groups = self.rows.groupBy("chunk")
        read = _unpacked if self.compress else lambda docs: docs
        if answers is None:
            return groups.applyInArrow(lambda docs: work(ordered(read(docs)), Replies()), schema)
        nothing = to_arrow_schema(StructType.fromDDL(schema)).empty_table()  # for a chunk without documents

        def run(docs, said):
            return work(ordered(read(docs)), Replies(said)) if docs.num_rows else nothing

        return groups.cogroup(answers.groupBy("chunk")).applyInArrow(run, schema)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One compressed block per chunk and batch."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = batch.take(pc.sort_indices(batch.column("chunk")))
        chunk = batch.column("chunk").to_numpy()
        first = np.flatnonzero(np.append(True, chunk[1:] != chunk[:-1]))
        blocks = []
        for a, b in zip(first.tolist(), [*first[1:].tolist(), len(chunk)]):
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, batch.schema, options=options) as stream:
                stream.write_batch(batch.slice(a, b - a))
            blocks.append(out.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(chunk[first], pa.int32()), pa.array(blocks, pa.binary())], ["chunk", "block"])


def _unpacked(rows: pa.Table) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(x.as_buffer()).read_all() for x in rows.column("block")])


def ordered(docs: pa.Table) -> pa.Table:
    """A chunk's rows in one fixed order, so that a repeated task asks the same questions."""
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def questions(keys: np.ndarray, notes: np.ndarray | None, buckets: int, chunk: int, first: int = 0, every: bool = False) -> pa.Table:
    """One row per key range that has keys, or per range if ``every``; ranges are numbered from ``first``."""
    edges = np.array([(i << 64) // buckets for i in range(buckets)] + [(1 << 64) - 1], np.uint64)
    cuts = np.searchsorted(keys, edges)
    cuts[-1] = len(keys)
    full = [i for i in range(buckets) if every or cuts[i + 1] > cuts[i]]
    return pa.table(
        {
            "bucket": pa.array([first + i for i in full], pa.int32()),
            "chunk": pa.array([chunk] * len(full), pa.int32()),
            "keys": pa.array([pack(np.diff(keys[cuts[i] : cuts[i + 1]], prepend=np.uint64(0))) for i in full], pa.binary()),
            "notes": pa.array([b"" if notes is None else pack(notes[cuts[i] : cuts[i + 1]]) for i in full], pa.binary()),
        }
    )


def _entries(rows: pa.Table, note_type) -> tuple:
    """``(sizes, keys, notes, chunk)`` of all questions about one key range."""
    parts = [np.cumsum(unpack(x.as_buffer(), np.uint64), dtype=np.uint64) for x in rows.column("keys")]
    sizes = np.array([len(x) for x in parts])
    notes = np.concatenate([unpack(x.as_buffer(), note_type) for x in rows.column("notes")]) if note_type else None
    return sizes, np.concatenate(parts), notes, np.repeat(rows.column("chunk").to_numpy(), sizes)


def _answered(rows: pa.Table, decide: Callable, note_type, round: int, tally: Callable | None = None) -> pa.Table:
    """The replies to all questions about one key range."""
    rows = rows.sort_by("chunk")
    sizes, keys, notes, chunk = _entries(rows, note_type)
    replies = decide(keys, notes, chunk)
    ends = np.cumsum(sizes)

    def filed(round, said):
        return pa.table(
            {
                "chunk": rows.column("chunk"),
                "round": pa.array([round] * len(sizes), pa.int32()),
                "bucket": rows.column("bucket"),
                "reply": pa.array(said, pa.binary()),
            }
        )

    out = filed(round, [pack(replies[e - n : e]) for n, e in zip(sizes, ends)])
    if tally is None:
        return out
    return pa.concat_tables([out, filed(TALLIES + round, [np.array(tally(keys, notes, replies), np.int64).tobytes()] * len(sizes))])


def answer(asked: DataFrame, decide: Callable, note_type=None, round: int = 0) -> DataFrame:
    """Answer every question: ``decide(keys, notes, chunk) -> replies`` sees all entries of one key range at once."""
    return asked.groupBy("bucket").applyInArrow(lambda rows: _answered(rows, decide, note_type, round), ANSWER)


def repeated(keys: np.ndarray, notes: np.ndarray | None, chunk: np.ndarray) -> np.ndarray:
    """1 for keys that several chunks sent, or one chunk marked as met more than once."""
    order = np.argsort(keys, kind="stable")
    k = keys[order]
    same = k[1:] == k[:-1]
    hit = np.zeros(len(k), bool)
    hit[1:] |= same
    hit[:-1] |= same
    out = np.empty(len(k), np.uint8)
    out[order] = hit
    return out if notes is None else out | notes


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and 1 where a key occurred more than once."""
    found, counts = np.unique(keys, return_counts=True)
    return found, (counts > 1).astype(np.uint8)


def looked_up(keys: np.ndarray, found: np.ndarray, replies: np.ndarray) -> np.ndarray:
    """The reply to each of ``keys``, which all occur in the sorted ``found``."""
    return replies[np.searchsorted(found, keys)] if len(keys) else replies[:0]
