"""Repeated passages and similar documents against brute force, over made-up texts with copies, edits and odd rows."""

from __future__ import annotations

import random
import re

import pytest

from tallyline.llm.byte_passages import earlier_byte_passages
from tallyline.llm.similarity_join import linked_documents, linked_roots
from tallyline.llm.word_passages import repeated_word_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, chunk int, bucket string"


def _rows():
    r = random.Random(4)
    base = [r.choice(["ba", "né", "tu", "x"]) + str(r.randrange(300)) for _ in range(130)]
    texts = [None, "", " \n ", "a b", "A  b", "a" * 400, "ab" * 300, "é" * 90, " ".join(base), " ".join(base), "same words " * 60]
    for _ in range(60):
        edited = list(base)
        for _ in range(r.randrange(6)):
            edited[r.randrange(130)] = "new" + str(r.randrange(999))
        texts.append(" ".join(edited[r.randrange(3) * 20 :]))
    return [(i, t, 7, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), DOCS)


def test_repeated_word_passages(docs):
    words = {k: WORD.findall(t or "") for k, t, *_ in _rows()}
    seen: dict[tuple, int] = {}
    for w in words.values():
        for i in range(len(w) - 34):
            seen[tuple(w[i : i + 35])] = seen.get(tuple(w[i : i + 35]), 0) + 1
    got = {r.doc_id: r.text for r in repeated_word_passages(docs).collect()}
    for k, w in words.items():
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert got[k] == " ".join(x for j, x in enumerate(w) if j not in gone)


def test_earlier_byte_passages(docs):
    seen: set[bytes] = set()
    got = {r.doc_id: bytes(r.kept) for r in earlier_byte_passages(docs).collect()}
    for k, t, *_ in _rows():
        b, gone = (t or "").encode(), set()
        for i in range(len(b) - 99):
            if b[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(b[i : i + 100])
        assert got[k] == bytes(x for j, x in enumerate(b) if j not in gone)


def _sets():
    out = {}
    for k, t, *_ in _rows():
        w = WORD.findall((t or "").lower())
        out[k] = {tuple(w[i : i + 4]) for i in range(len(w) - 3)} if len(w) >= 4 else {tuple(w)} if w else set()
    return out


def test_linked_documents(docs):
    sets = _sets()
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in linked_documents(docs).collect()}
    assert got == {k: (len(s), root[k]) for k, s in sets.items()}


@pytest.mark.parametrize("operator", [repeated_word_passages, earlier_byte_passages, linked_documents])
def test_empty_table_and_missing_ids(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0
    assert operator(spark.createDataFrame([(None, "a b", 1, ""), (None, None, 1, ""), (3, "c", 1, ""), (3, "c", 1, "")], DOCS)).count() == 4
