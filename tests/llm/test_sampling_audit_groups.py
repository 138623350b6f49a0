"""Resampling, filter orders and near-duplicate groups against plain Python over whole tables and made-up odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
import xxhash

from tallyline.llm import queries
from tallyline.llm.filter_audit import failure_counts, filter_interactions, removal_intervals
from tallyline.llm.importance import Runs, RunTable, resampled_documents
from tallyline.llm.minhash_groups import CHUNKS, WIDTH, chunk_keys, near_duplicate_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
ODD = "doc_id long, text string, lang string, n int, word string, copy string, bucket string"


def _odd_documents():
    """Made-up texts: NULL, empty, without words, very long, equal, nearly equal, and columns with clashing names."""
    r = random.Random(9)
    base = [r.choice(["Ba", "né", "tu", "x-"]) + str(r.randrange(300)) for _ in range(260)]
    texts = [None, "", " \n ", "a", "A", "a b", "one, two\x00three\x7ffour", "B" * 50, " ".join(base), " ".join(base), "same words " * 200, " " * 100_000 + "x", "long " * 300_000]
    for i in range(80):
        edited = list(base)
        for _ in range(r.randrange(40)):
            edited[r.randrange(260)] = "new" + str(r.randrange(999))
        texts.append(" ".join(edited) + "#" * (i % 5 == 0))
    rows = [(i, t, (None, "en", "")[i % 3], 1, "w", "c", "b") for i, t in enumerate(texts)]
    return [*rows, rows[8], (None, "only this text has no id", "en", 1, "w", "c", "b")]


def _odd_labels():
    return [(i, i % 2, int(i % 3 == 0)) for i in range(0, 90, 2)] + [(4, 1, 1), (None, 1, 1), (6, None, None)]


@pytest.fixture(params=["odd rows", "odd", "sf0.01"])
def tables(request, spark, odd, sf001):
    """``(documents, labels, benchmark, folder)``; the folder is None for rows made here."""
    if request.param == "odd rows":
        target = [(1, "tu12 x-5 né7 ba3"), (2, None), (3, "new5 new7")]
        made = (_odd_documents(), ODD), (_odd_labels(), "doc_id long, quality int, toxic int"), (target, "item_id long, text string")
        return (*(spark.createDataFrame(*m) for m in made), None)
    folder = odd if request.param == "odd" else sf001
    return (*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels", "benchmark")), folder)


def _texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def test_resampling(spark, tables):
    docs, _, target, folder = tables
    buckets = 10_000

    def runs(text):
        w = PLAIN_WORD.findall(text.translate(LOWER))
        return len(w), [zlib.crc32(f.encode()) % buckets for f in [*w, *map(" ".join, zip(w, w[1:]))]]

    split = [(d, *runs(t)) for d, t in _texts(docs)]
    s = Counter(b for *_, f in split for b in f)
    t = Counter(b for r in target.collect() for b in runs(r.text or "")[1])
    S, T = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets))))
    want = []
    for d, n, f in split:
        h = int(hashlib.sha256(f"7:{'' if d is None else d}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f)) // len(f) if f else 0
        want.append((d, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n >= 20))
    able = sorted((-w[3], math.inf if w[0] is None else w[0]) for w in want if w[4])
    drawn = Counter(able[: len(able) * 25 // 100])
    got = (queries.documents_like_benchmark(spark, folder) if folder else resampled_documents(docs, target)).collect()
    assert Counter(tuple(r)[:4] for r in got) == Counter(w[:4] for w in want)
    ranked = sorted((r for r in got if r.rank is not None), key=lambda r: r.rank)
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
    assert [(-r.score, math.inf if r.doc_id is None else r.doc_id) for r in ranked] == sorted(drawn.elements())


def test_runs_are_hashed_and_told_apart():
    r = random.Random(3)
    words = [bytes(r.choices(b"ab", k=r.randrange(1, 70))) for _ in range(3000)]
    data = np.frombuffer(b"".join(words), np.uint8)
    sizes = np.array([len(w) for w in words])
    starts = np.cumsum(sizes) - sizes
    assert Runs(data).xxhash64(starts, sizes).tolist() == [xxhash.xxh64_intdigest(w) for w in words]

    class Colliding(Runs):
        def xxhash64(self, starts, sizes):  # all runs want one slot and look alike but for their bytes
            return np.full(len(starts), 5, np.uint64)

    for kind in (Runs, Colliding):
        table = RunTable(kind(data), starts[:300], sizes[:300], 100)
        slots = defaultdict(set)
        for word, slot in zip(words, table.slots.tolist()):
            slots[slot].add(word)
        assert all(len(w) == 1 for w in slots.values()) and len(slots) == len(set(words[:300]))
        assert sorted(table.count[list(slots)]) == sorted(Counter(words[:300]).values())


def _failures(docs):
    """Failed filters of each document, as a set of letters."""
    least = {}
    for r in docs:
        least[r.text or ""] = min(least.get(r.text or "", math.inf), math.inf if r.doc_id is None else r.doc_id)
    seen = set()
    for r in sorted(docs, key=lambda r: (math.inf if r.doc_id is None else r.doc_id, r.lang or "")):
        t = r.text or ""
        w = WORD.findall(t)
        rules = (len(w) < 200, 100 * len(set(w)) < 50 * len(w), 100 * sum("A" <= c <= "Z" for c in t) > 3 * len(t), any(c in "#$%&*|" for c in t), t in seen)
        seen.add(t)
        yield r, {f for f, failed in zip("ABCDE", rules) if failed}


def test_filter_orders(spark, tables):
    docs, labels, _, folder = tables
    good, toxic = ({r.doc_id for r in labels.collect() if r[c] == 1 and r.doc_id is not None} for c in ("quality", "toxic"))
    parts = defaultdict(list)
    for r, failed in _failures(docs.collect()):
        parts[r.lang or ""].append((r.doc_id, failed))
    want = {}
    for part, rows in parts.items():
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                shapley[f] += len(gone)
                fails = sum(f in failed for _, failed in rows)
                only = sum(failed == {f} for _, failed in rows)
                want[part, order, step] = (len(left), len(gone), fails - len(gone), only, sum(d in good for d, _ in gone), sum(d in toxic for d, _ in gone))
        want |= {k: (*v, shapley[k[1][k[2] - 1]]) for k, v in want.items() if k[0] == part}
    got = queries.filter_orders(spark, folder) if folder else filter_interactions(failure_counts(docs, labels), "ABCDE")
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == want


def test_intervals_cover_every_order_once():
    covered = Counter((failed, rank) for failed, _, a, b in removal_intervals(4) for rank in range(a, b))
    assert covered == Counter((failed, rank) for failed in range(1, 16) for rank in range(24))


def _components(texts, n, percent):
    sets = []
    for d, t in texts:
        w = WORD.findall(t.translate(LOWER))
        sets.append((d, {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()))
    holders = defaultdict(list)
    for i, (_, s) in enumerate(sets):
        for g in s:
            holders[g].append(i)
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, s) in enumerate(sets):
        for j, shared in Counter(j for g in s for j in holders[g] if j < i).items():
            if 100 * shared >= percent * (len(s) + len(sets[j][1]) - shared):
                root[find(i)] = find(j)
    least = {}
    for i, (d, _) in enumerate(sets):
        least[find(i)] = min(least.get(find(i), math.inf), math.inf if d is None else d)
    return Counter((d, len(s), None if least[find(i)] == math.inf else least[find(i)]) for i, (d, s) in enumerate(sets))


def test_near_duplicate_groups(spark, tables):
    docs, *_, folder = tables
    got = (queries.near_duplicates(spark, folder) if folder else near_duplicate_groups(docs)).collect()
    assert Counter(tuple(r)[:3] for r in got) == _components(_texts(docs), 2, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_every_signature_within_the_radius_shares_a_key():
    r = np.random.default_rng(1)
    size = CHUNKS * WIDTH
    one = r.integers(0, 256, (500, size), dtype=np.uint8)
    other = one.copy()
    for row in other:
        row[r.choice(size, 2 * CHUNKS - 1, replace=False)] += np.uint8(1)
    assert all(np.intersect1d(a, b).size for a, b in zip(chunk_keys(one), chunk_keys(other)))


def test_empty_tables(spark):
    docs, labels, target = (spark.createDataFrame([], s) for s in (ODD, "doc_id long, quality int, toxic int", "item_id long, text string"))
    assert resampled_documents(docs, target).count() == 0
    assert filter_interactions(failure_counts(docs, labels), "ABCDE").count() == 0
    assert near_duplicate_groups(docs).count() == 0
    some = spark.createDataFrame([(1, "word " * 30)], "doc_id long, text string")
    assert resampled_documents(some, target).first().weight < 0
