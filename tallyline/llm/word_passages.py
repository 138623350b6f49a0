"""Removes word passages that occur more than once in the corpus.

Fingerprinting every window would send one key per word.  Instead, positions
are sampled by a difference cover: a set ``D`` modulo ``PERIOD`` such that any
two positions reach ``D`` together after the same small shift.  Two equal
passages of ``window`` words therefore share an anchor of
``window - PERIOD + 1`` words at aligned cover positions.  The first round
finds anchors that occur elsewhere; the second extends them, asking only for
the full windows that hold such an anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyline.llm.exchange import Chunks, answer, distinct, looked_up, repeated
from tallyline.llm.hashing import Words, covered, text_buffer

PERIOD = 21
# Every difference modulo 21 occurs between two of these.
COVER = (3, 6, 7, 12, 14)
SPANS = "doc_id bigint, n_words bigint, removed array<struct<start:bigint,end:bigint>>, text string"


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    at, hashes = words.windows(window - PERIOD + 1)
    document = np.searchsorted(words.first, at, "right") - 1
    cover = np.isin((at - words.first[document]) % PERIOD, COVER)
    return at[cover], hashes[cover]


def _candidates(words: Words, window: int, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows with an anchor among their first ``PERIOD`` words."""
    near = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(near, np.maximum(anchors - PERIOD + 1, 0), 1)
    np.add.at(near, anchors + 1, -1)
    at, hashes = words.windows(window)
    chosen = np.cumsum(near)[at] > 0
    return at[chosen], hashes[chosen]


def repeated_word_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``(doc_id, n_words, removed, text)``: each document without its repeated passages.

    A word is removed if a run of ``window`` words that covers it also starts
    anywhere else, in this document or another; every copy goes, the first
    included.  ``removed`` lists the removed runs as word positions, end
    exclusive; ``text`` is the kept words joined by one space.  NULL and empty
    texts give no words and an empty text; repeated rows count as copies of
    each other.  An empty table gives an empty result.  Other columns are not
    read.  ``window`` must be at least 26.
    """
    if window < PERIOD + 5:
        raise ValueError(f"window must be at least {PERIOD + 5} words")
    chunks = Chunks(docs)

    def read(table):
        data, offsets = text_buffer(table.column("text"))
        return data, offsets, Words(data, offsets)

    def ask_anchors(table, _):
        return distinct(_anchors(read(table)[2], window)[1])

    def survivors(words, replies):
        at, keys = _anchors(words, window)
        hit = looked_up(keys, np.unique(keys), replies.read(1))
        return _candidates(words, window, at[hit > 0])

    def ask_windows(table, replies):
        return distinct(survivors(read(table)[2], replies)[1])

    def cut(table, replies):
        data, _, words = read(table)
        at, keys = survivors(words, replies)
        hit = looked_up(keys, np.unique(keys), replies.read(2))
        gone = covered(at[hit > 0], window, len(words.hashes))
        return _kept(table.column("doc_id"), data, words, gone)

    first = answer(chunks.ask(ask_anchors), repeated, np.uint8, 1)
    second = answer(chunks.ask(ask_windows, first), repeated, np.uint8, 2)
    return chunks.each(cut, SPANS, first.unionByName(second))


def _kept(doc_ids, data: np.ndarray, words: Words, gone: np.ndarray) -> pa.Table:
    raw = data.tobytes()
    texts, removed = [], []
    for a, b in zip(words.first[:-1], words.first[1:]):
        out = gone[a:b]
        edges = np.flatnonzero(np.diff(np.concatenate(([0], out.view(np.int8), [0]))))
        removed.append([{"start": int(s), "end": int(e)} for s, e in edges.reshape(-1, 2)])
        kept = np.flatnonzero(~out) + a
        texts.append(b" ".join([raw[s:e] for s, e in zip(words.starts[kept].tolist(), words.ends[kept].tolist())]))
    return pa.table(
        {
            "doc_id": doc_ids.cast(pa.int64()),
            "n_words": pa.array(np.diff(words.first), pa.int64()),
            "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            "text": pa.array(texts, pa.binary()).cast(pa.string()),
        }
    )
