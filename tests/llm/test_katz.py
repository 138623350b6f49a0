"""Katz scores against a plain-Python model that enumerates its own vocabulary."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm import katz
from tallyline.llm.hashing import range_hashes, run_hashes, sort_order
from tallyline.llm.katz import SLIGHT, TRUSTED, discounts, katz_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")


class PlainKatz:
    """Dictionary version: ``p(history, word)`` with histories of start marks and words."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = [Counter() for _ in range(order + 1)]
        for t in texts:
            s = ["<s>"] * (order - 1) + t + ["</s>"]
            for i in range(order - 1, len(s)):
                for n in range(1, order + 1):
                    self.counts[n][tuple(s[i + 1 - n : i + 1])] += 1
        self.d = [None] + [discounts([sum(v == r for v in c.values()) for r in range(1, TRUSTED + 2)]) for c in self.counts[1:]]
        self.after = defaultdict(list)
        for n in range(2, order + 1):
            for g in self.counts[n]:
                self.after[g[:-1]].append(g)

    def kept(self, g):
        c = self.counts[len(g)][g]
        return c - SLIGHT if c > TRUSTED else c * self.d[len(g)][c]

    def p(self, g):
        if len(g) == 1:
            total = sum(self.counts[1].values())
            freed = sum(c - self.kept(w) for w, c in self.counts[1].items())
            return (self.kept(g) if g in self.counts[1] else freed) / total
        seen = self.after.get(g[:-1])
        if not seen:
            return self.p(g[1:])
        total = sum(self.counts[len(g)][x] for x in seen)
        freed = total - sum(self.kept(x) for x in seen)
        if g in self.counts[len(g)]:
            return self.kept(g) / total
        lower = sum(self.p(x[1:]) for x in seen)
        return freed / total / (1 - lower) * self.p(g[1:])

    def score(self, t):
        s = ["<s>"] * (self.order - 1) + t + ["</s>"]
        return sum(math.log10(self.p(tuple(s[i + 1 - self.order : i + 1]))) for i in range(self.order - 1, len(s)))


def _rows():
    words = "the cat sat on the mat and the dog sat by the door while rain fell on the old roof".split()
    rows = [(i, " ".join(words[(i * j) % len(words)] for j in range(1, 3 + i % 23))) for i in range(120)]
    return rows + [(900, None), (901, ""), (902, "  \n "), (903, "Unseen words HERE"), (904, "the " * 400), (905, "the cat")]


@pytest.mark.parametrize(("order", "chunk"), [(1, 2048), (2, 2048), (3, 2048), (3, 7), (4, 30)])
def test_scores_match_a_dictionary_model(spark, monkeypatch, order, chunk):
    monkeypatch.setattr(katz, "DOCS_PER_CHUNK", chunk)
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in katz_scores(docs, F.col("doc_id") % 5 != 3, order).collect()}
    split = {k: WORD.findall((t or "").lower()) for k, t in rows}
    model = PlainKatz([w for k, w in split.items() if k % 5 != 3], order)
    vocabulary = {w for (w,) in model.counts[1]}
    for k, w in split.items():
        assert got[k].n_tokens == len(w) + 1
        assert got[k].n_known == sum(x in vocabulary for x in [*w, "</s>"])
        assert got[k].learned == (k % 5 != 3)
        assert got[k].score == pytest.approx(model.score(w), rel=1e-9), (k, w[:8])
    assert got[900].vocabulary == len(vocabulary)


@pytest.mark.parametrize("history", ["the", "cat", "never"])
def test_probabilities_after_a_history_sum_to_one(history):
    texts = [WORD.findall((t or "").lower()) for _, t in _rows()]
    model = PlainKatz(texts, 2)
    events = [w for (w,) in model.counts[1]] + ["a word outside the vocabulary"]
    assert sum(model.p((history, w)) for w in events) == pytest.approx(1)


def test_held_out_text_is_more_likely_than_under_add_one_unigrams(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    r = katz_scores(docs, F.col("doc_id") % 5 != 3).filter("not learned").agg(F.sum("score"), F.sum("add_one_score")).first()
    assert r[0] > r[1]


def test_empty_table_and_nothing_learnt(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, learned int")
    assert katz_scores(docs).count() == 0
    one = katz_scores(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(False)).first()
    assert (one.n_tokens, one.n_known, one.train_tokens) == (3, 0, 0)


def test_each_reply_is_exchanged_once_and_texts_are_read_in_five_passes(spark, monkeypatch, capsys):
    passes = []
    each = katz.Chunks.each
    monkeypatch.setattr(katz.Chunks, "each", lambda self, *a: passes.append(1) or each(self, *a))
    katz_scores(spark.createDataFrame(_rows(), "doc_id long, text string"), order=3).explain()
    assert len(passes) == 5
    plan = capsys.readouterr().out
    assert "Union" in plan
    assert not re.search(r"Exchange hashpartitioning\(chunk[^\n]*\n[^\n]*- Union", plan)


@pytest.mark.parametrize("keys", [[], [5], [3, 1, 2, 1, 3, 0], [1 << 63, 7, (1 << 64) - 1, 7, (1 << 63) + 1, 1 << 63]])
def test_sort_order_is_stable_where_keys_differ_in_their_last_bits(keys):
    keys = np.array(keys, np.uint64)
    order, found = sort_order(keys)
    assert order.tolist() == np.argsort(keys, kind="stable").tolist()
    assert found.tolist() == sorted(keys.tolist())


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_fingerprints_of_short_runs_equal_those_of_ranges(n):
    values = np.random.default_rng(3).integers(0, 1 << 64, 40, dtype=np.uint64)
    at = np.arange(len(values) - n + 1)
    assert run_hashes(values, n).tolist() == range_hashes(values, at, at + n).tolist() == range_hashes(values, at, at + n, 8).tolist()
    assert not len(run_hashes(values[: n - 1], n))
