"""Counts tokens per section of a document, encoding each document once.

Encoding sections apart would change tokens at their edges and repeat work.
Here the whole text is encoded, each token keeps its span of bytes, and the
spans are joined with the sections' spans.  Tokens that cross a boundary are
allocated by a stated rule, so the counts always add up to the document's.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.hashing import text_buffer

# How these rank files split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The split pattern goes back from the end of a run of white space, too deep for a long one.
LONG_GAP = re.compile(r"[^\S\x1c-\x1f]{1000,}")
RULES = ("start", "end", "largest")
SECTIONS = "doc_id bigint, section bigint, start bigint, end bigint, n_tokens bigint, crossing bigint"


class Encoder:
    """Token ids of whole texts and the bytes of each id."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)
        make = lambda pattern: tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.split, self.whole = make(SPLIT), make(r"[\s\S]+")

    def encode(self, text: str) -> np.ndarray:
        return np.array([i for part in self._parts(text) for i in part], np.int64)

    def _parts(self, text: str) -> Iterator[list[int]]:
        at = 0
        for gap in LONG_GAP.finditer(text):
            # The last space of a gap goes with the word after it, if there is one.
            end = gap.end() - (gap.end() < len(text))
            yield self.split.encode_ordinary(text[at : gap.start()])
            yield self.whole.encode_ordinary(text[gap.start() : end])
            at = end
        yield self.split.encode_ordinary(text[at:])


def allocate(token_ends: np.ndarray, bounds: np.ndarray, rule: str = "largest") -> tuple[np.ndarray, np.ndarray]:
    """``(section of each token, whether it crosses a boundary)``; both sides are sorted and gapless from 0.

    ``start`` and ``end`` choose the section of the token's first or last
    byte, ``largest`` the one with most of its bytes, the earlier one on a tie.
    """
    starts = np.concatenate(([0], token_ends[:-1])).astype(np.int64)
    first = np.searchsorted(bounds, starts, "right")
    last = np.searchsorted(bounds, token_ends - 1, "right")
    if rule == "start":
        return first, first != last
    if rule == "end":
        return last, first != last
    chosen = first.copy()
    for i in np.flatnonzero(first != last):
        edges = np.concatenate(([starts[i]], bounds[first[i] : last[i]], [token_ends[i]]))
        chosen[i] += int(np.argmax(np.diff(edges)))
    return chosen, first != last


def paragraph_bounds(data: np.ndarray) -> np.ndarray:
    """Where sections end: after each run of line feeds."""
    feed = data == 10
    return np.flatnonzero(feed[:-1] & ~feed[1:]) + 1


def tokens_per_section(docs: DataFrame, ranks_path: str, rule: str = "largest", bounds=paragraph_bounds) -> DataFrame:
    """``(doc_id, section, start, end, n_tokens, crossing)``, one row per section of every text.

    ``bounds(bytes)`` gives the sorted inner boundaries of a text; sections
    cover all of it, numbered from 0, with byte spans.  ``n_tokens`` counts the
    tokens allocated to the section by ``rule`` and ``crossing`` those of them
    that cross a boundary; a section inside one token may get none.  NULL and
    empty texts have one empty section; repeated rows are counted each time.
    An empty table gives an empty result.  Other columns are not read.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def run(batches):
        encoder = Encoder(ranks_path)
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            parts = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                own = bounds(data[offsets[i] : offsets[i + 1]])
                ends = np.cumsum(encoder.sizes[encoder.encode(text or "")])
                section, crosses = allocate(ends, own, rule) if len(ends) else (np.zeros(0, np.int64), np.zeros(0, bool))
                edges = np.concatenate(([0], own, [offsets[i + 1] - offsets[i]]))
                n = len(own) + 1
                parts.append((np.full(n, i), np.arange(n), edges[:-1], edges[1:], np.bincount(section, minlength=n), np.bincount(section[crosses], minlength=n)))
            if parts:
                row, *columns = (np.concatenate(x) for x in zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), *(pa.array(c, pa.int64()) for c in columns)],
                    ["doc_id", "section", "start", "end", "n_tokens", "crossing"],
                )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, SECTIONS)
