"""Packs tokenized documents into sequences of one length with little padding.

Texts are encoded by a ``tokenizers`` file and cut where they exceed the
sequence length.  Pieces are dealt into randomised groups; inside each group
first-fit decreasing places them, longest first, into the first sequence with
room.  A tournament tree over the sequences' free space finds that sequence in
logarithmic time.  Groups are independent, so no step sees all pieces, and
each group leaves at most one poorly filled sequence.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
PIECES_PER_GROUP = 4096
_KNOWN = 1 << 20  # encoded strings a task remembers before it starts anew
_AT_ONCE = 10_000  # strings encoded together, to bound the encoder's own objects


class _Encoder:
    """Encodes texts through their distinct space-separated strings.

    These vocabularies fold case, drop white space and end every token between
    a letter or digit and the ASCII punctuation after it.  A text's ids are
    thus those of its lower-case strings in a row, cut at such places; each
    distinct string is encoded once.  Texts with ``<|``, which may open a
    special token, or a combining dot, which changes how a capital I folds,
    are cut at white space alone.
    """

    def __init__(self, tokenizer_path: str):
        # Spark runs a task per core; threads of its own would only cost the encoder time and memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        if self.encode(["Don't stop, 'Sue!"]) != self.encode(["\tdon 't  stop , 'sue !\n"]):
            raise ValueError("the vocabulary keeps case or white space; packing needs one that drops both")
        self.forget()

    def encode(self, texts: list[str]) -> list[list[int]]:
        # Words of ASCII letters need no normalising or splitting, only the merges.
        merges = self.tokenizer.model.tokenize
        plain = [x.isascii() and x.isalpha() and x.islower() for x in texts]
        others = iter(self.tokenizer.encode_batch_fast([x for x, p in zip(texts, plain) if not p], add_special_tokens=False))
        return [[t.id for t in merges(x)] if p else next(others).ids for x, p in zip(texts, plain)]

    def forget(self) -> None:
        self.strings = pa.array([], pa.string())
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)`` of all texts."""
        texts = texts.fill_null("")
        plain = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z0-9])([!-/:-@\[-`{-~])", r"\1 \2")
        plain = pc.if_else(pc.match_substring_regex(texts, "<\\||\u0307"), texts, plain)
        lists = pc.split_pattern(pc.replace_substring_regex(plain, r"[\t\n\v\f\r]", " "), " ")
        flat = lists.flatten().dictionary_encode()
        if len(self.strings) > _KNOWN:
            self.forget()
        which = pc.index_in(flat.dictionary, self.strings)
        new = flat.dictionary.filter(pc.is_null(which))
        if len(new):
            for at in range(0, len(new), _AT_ONCE):
                found = self.encode(new.slice(at, _AT_ONCE).to_pylist())
                sizes = np.fromiter(map(len, found), np.int64, len(found))
                self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes)))
                self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))))
            self.strings = pa.concat_arrays([self.strings, new])
            which = pc.index_in(flat.dictionary, self.strings)
        code = which.to_numpy()[flat.indices.to_numpy()]
        first, sizes = self.ends[code], np.diff(self.ends)[code]
        total = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.arange(total[-1]) + np.repeat(first - total[:-1], sizes)]
        return ids, total[lists.offsets.to_numpy() - lists.offsets[0].as_py()]


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """``(doc_id, start, length, doc_tokens, ids)``: every text's ids and ``end_id``, cut after each ``capacity``.

    ``ids`` holds unsigned little-endian 32-bit ids; ``start`` counts the
    document's ids before the piece and ``doc_tokens`` all of them.  NULL and
    empty texts are their end id alone; repeated rows give pieces each.  An
    empty table gives an empty result.
    """

    def run(batches):
        encode = _Encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield cut(part.column("doc_id"), *encode(part.column("text")))

    def cut(doc_ids, ids, offsets):
        rows = {k: [] for k in ("doc", "start", "length", "tokens", "ids")}
        end = np.array([end_id], "<u4")
        for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            own = np.concatenate((ids[a:b], end)).astype("<u4", copy=False)
            for s in range(0, len(own), capacity):
                piece = own[s : s + capacity]
                for k, v in zip(rows, (i, s, len(piece), len(own), piece.tobytes())):
                    rows[k].append(v)
        return pa.RecordBatch.from_arrays(
            [doc_ids.take(pa.array(rows["doc"], pa.int64())), *(pa.array(rows[k], pa.int64()) for k in ("start", "length", "tokens")), pa.array(rows["ids"], pa.binary())],
            ["doc_id", "start", "length", "doc_tokens", "ids"],
        )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, PIECES)


class FreeSpace:
    """Tournament tree: each inner node holds the larger free space of its two children."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.tree = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Put ``size`` into the first bin with room and return that bin."""
        tree, node = self.tree, 1
        while node < self.leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        found = node - self.leaves
        tree[node] -= size
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
        return found


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """``(bin, offset)`` of each size; equal sizes keep their order."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    space, used = FreeSpace(len(sizes), capacity), [0] * len(sizes)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        b = space.place(size)
        bins[i], offsets[i] = b, used[b]
        used[b] += size
    return bins, offsets


def most_pieces(docs: DataFrame, capacity: int) -> int:
    """Upper bound on the pieces of all documents, as no text has more tokens than bytes."""
    pieces = 1 + F.floor(F.coalesce(F.octet_length("text"), F.lit(0)) / capacity)
    return docs.agg(F.sum(pieces)).first()[0] or 0


def pack(pieces: DataFrame, count: int, capacity: int = 4096, pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length`` (at most ``capacity``).

    ``count`` is the number of pieces or a bound on it (:func:`most_pieces`); it
    only sizes the groups, each of which one task packs in memory.  Other
    columns are carried along.  Offsets inside a sequence have no gaps.
    Groups depend on ``doc_id`` and ``start`` alone, and ties go by them, so a
    repeated task packs alike.  An empty table gives an empty result.
    """
    groups = max(1, -(-count // pieces_per_group))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        bins, offsets = first_fit_decreasing(table.column("length").to_numpy(), capacity)
        group = table.column("group")[0].as_py()
        return table.drop_columns("group").append_column("sequence_id", pa.array((group << 32) + bins)).append_column("offset", pa.array(offsets))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(run, f"{fields}, sequence_id bigint, offset bigint")
