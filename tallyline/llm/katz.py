"""Katz backoff language model: discounted n-gram counts, evaluated per token.

A seen n-gram keeps its relative frequency times a Good-Turing discount; the
mass that discounting frees in a history goes to the words not seen after it,
in proportion to the next lower order.  The backoff weight of each history is
computed from the very n-grams the model holds, so its probabilities over the
vocabulary and the one unknown word sum to one.

Count tables are partitioned by n-gram fingerprint.  Each order asks twice: for
counts over all chunks, then, per history, for the freed mass and the
lower-order mass of its seen words, in one pass with the counts of the next
order.  A history as frequent as ``the`` is one entry per chunk.

Most longer n-grams need no exchange.  One that holds a shorter n-gram which
occurs once in the corpus occurs once too, and one that holds an n-gram never
seen in training is never seen there either.  Chunks settle those themselves
and report only how many they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.exchange import Chunks, Topic
from tallyline.llm.hashing import Words, mix, range_hashes, run_hashes, sort_order, text_buffer

# Counts above this are trusted as they are.
TRUSTED = 5
DOCS_PER_CHUNK = 4096
_START, _END = mix(np.array([1, 2], np.uint64))
# Larger counts give up this much of one occurrence, so that every history can back off.
SLIGHT = 0.01
# Chunks exchange masses as whole multiples of these, so that no order of summing changes a score.
FREED_UNIT, LOWER_UNIT = 2.0**-36, 2.0**-40
# Replies leave out the last two bytes of each mass, a share of 1e-11 that would cost a quarter of their space.
_EXACT_ENOUGH = np.uint64(0xFFFFFFFFFFFF0000)
_SHARE = np.dtype([("freed", "<u8"), ("lower", "<u8"), ("wanted", "u1")])
# N-grams are told apart by 56 bits; the byte left out would cost a sixth of all that is exchanged.
_KEY = np.uint64(0xFFFFFFFFFFFFFF00)
# The key under which a chunk reports its settled n-grams; the last byte of all others is 0.
_SETTLED = np.uint64(1)
SCORES = (
    "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, vocabulary bigint, "
    "add_one_score double, score double"
)


def discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Good-Turing discount for counts 0 to ``TRUSTED``.

    ``count_of_counts[r - 1]`` n-grams occur ``r`` times.  Where too few
    n-grams make the estimate fall outside (0, 1), half a count is taken off.
    """
    n = np.asarray(count_of_counts, float)
    r = np.arange(1, TRUSTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        tail = (TRUSTED + 1) * n[TRUSTED] / n[0]
        d = ((r + 1) * n[1:] / (r * n[:-1]) - tail) / (1 - tail)
    d = np.where(np.isfinite(d) & (d > 0) & (d < 1), d, (r - 0.5) / r)
    return np.concatenate(([1.0], d))


def discounted(counts: np.ndarray, discount: np.ndarray) -> np.ndarray:
    """What is left of each count."""
    return np.where(counts > TRUSTED, counts - SLIGHT, counts * discount[np.minimum(counts, TRUSTED).astype(np.int64)])


def _totals(keys, notes, chunk):
    """Four times the training count of each key, plus 2 if it occurs outside training, plus 1 for the first chunk that sent it."""
    if not len(keys):
        return np.zeros(0, np.uint64)
    order, found = sort_order(keys)
    noted = notes[order]
    new = np.append(True, found[1:] != found[:-1])
    first = np.flatnonzero(new)
    sums = np.add.reduceat(noted >> np.uint64(1), first) * np.uint64(2) + np.bitwise_or.reduceat(noted & np.uint64(1), first)
    out = np.empty(len(keys), np.uint64)
    out[order] = np.repeat(sums, np.diff(np.append(first, len(keys)))) * np.uint64(2) + new
    return out


def _tally(keys, notes, totals):
    """How many keys occur 1, 2, ... times in training, how many occur at all, and all occurrences."""
    asked = keys != _SETTLED
    once = int(notes[~asked].sum()) // 2  # reported as occurring once each
    sums = totals[asked & ((totals & np.uint64(1)) > 0)] >> np.uint64(2)
    several = np.bincount(np.minimum(sums, TRUSTED + 2).astype(np.int64), minlength=TRUSTED + 2)[1 : TRUSTED + 2]
    return [several[0] + once, *several[1:], np.count_nonzero(sums) + once, int(sums.sum()) + once]


def _masses(keys, notes, chunk):
    """Freed mass of each history over the mass not seen after it, summed over all chunks, for those chunks that need it."""
    order, found = sort_order(keys)
    first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
    freed, lower = (np.add.reduceat(notes[name][order], first) * unit for name, unit in (("freed", FREED_UNIT), ("lower", LOWER_UNIT)))
    masses = freed / np.maximum(1 - lower, LOWER_UNIT)
    out = np.empty(len(keys))
    out[order] = np.repeat((masses.view(np.uint64) & _EXACT_ENOUGH).view(float), np.diff(np.append(first, len(keys))))
    return np.where(notes["wanted"] > 0, out, 0.0)


class _Level:
    """Distinct n-grams of one order in a chunk, which of them each token ends, and a token that ends each."""

    def __init__(self, keys: np.ndarray, learn: np.ndarray):
        order, found = sort_order(keys)
        new = np.append(True, found[1:] != found[:-1])[: len(keys)]
        first = np.flatnonzero(new)
        self.found, self.some = found[first], order[first].astype(np.int32)
        del found
        number = np.cumsum(new, dtype=np.int32)
        number -= 1
        self.which = np.empty(len(keys), np.int32)
        self.which[order] = number
        training = np.add.reduceat(learn[order], first, dtype=np.int32)
        self.uses = 2 * training + (np.diff(first, append=len(keys)) > training)


class _Chunk:
    """The tokens of a chunk and, as far as the replies go, their probabilities."""

    def __init__(self, table: pa.Table, order: int, replies):
        words = Words(*text_buffer(table.column("text")), lower=True)
        pad, size = order - 1, np.diff(words.first)
        self.sizes = size + 1
        ends = np.cumsum(size + order)  # every text: start marks, words, end
        tokens = np.full(int(ends[-1]) if len(ends) else 0, _START, np.uint64)
        tokens[ends - 1] = _END
        real = np.ones(len(tokens), bool)
        for i in range(pad):
            real[ends - size - order + i] = False
        word = real.copy()
        word[ends - 1] = False
        tokens[word] = words.hashes
        self.real = real
        self.tokens = tokens
        learn = np.asarray(table.column("learn").combine_chunks().fill_null(False).to_numpy(zero_copy_only=False), bool)
        self.learn_docs = learn
        self.learn = np.repeat(learn, self.sizes)
        self.replies = replies
        self._levels: dict[int, _Level] = {}
        self._said: dict[int, np.ndarray] = {}

    def grams(self, n: int) -> np.ndarray:
        """Fingerprint of the ``n`` tokens that end with each token."""
        return run_hashes(self.tokens, n)[self.real[n - 1 :]] & _KEY

    def level(self, n: int) -> _Level:
        if n not in self._levels:
            self._levels[n] = _Level(self.grams(n), self.learn)
        return self._levels[n]

    def numbers(self, n: int) -> np.ndarray:
        """Counts of counts, distinct n-grams and all n-grams of order ``n``."""
        return self.replies.tally(n)

    def probabilities(self, upto: int) -> np.ndarray:
        """Probability of each token by the model of order ``upto``."""
        self.said(upto)  # the largest step, taken while little else is held
        level, counts, _, _, discount = self.counted(1)
        *count_of_counts, _, total = self.numbers(1)
        known = discounted(counts, discount)
        r = np.arange(1, TRUSTED + 1)
        small = np.array(count_of_counts[:TRUSTED])
        freed = float(((1 - discount[1:]) * r * small).sum() + SLIGHT * (self.numbers(1)[-2] - small.sum()))
        p = (np.where(counts > 0, known, freed) / total if total else np.ones(len(counts)))[level.which]
        for n in range(2, upto + 1):
            level, counts, _, _, discount = self.counted(n)
            seen, (total, _) = counts[level.which], self.before(n)
            back = np.flatnonzero((seen == 0) & (total > 0))
            if len(back):
                place = self.histories(n)[1]
                p[back] *= self.replies.read(1000 + n, float)[place[back]] / total[back]
            p = np.where(seen > 0, discounted(seen, discount) / np.maximum(total, 1), p)
        return p

    def settled(self, n: int) -> np.ndarray:
        """What would be said about each n-gram if it can be told from the shorter ones it holds, else 0."""
        level = self.level(n)
        if n < 2:
            return np.zeros(len(level.found), np.uint64)
        said = self.said(n - 1)
        rare = (said >> np.uint64(1) == 2).astype(np.uint8)  # once, in training
        rare[said >> np.uint64(2) == 0] = 2  # outside training only
        shorter = rare[self.level(n - 1).which]
        earlier = np.roll(shorter, 1)
        earlier[np.cumsum(self.sizes) - self.sizes] = 0  # no n-gram ends before a text's first token
        return np.array([0, 5, 2], np.uint64)[np.maximum(shorter, earlier)[level.some]]

    def counts_to_ask(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """N-grams that only the whole corpus can count, and their uses here; first the number of settled ones that occur once."""
        level, told = self.level(n), self.settled(n)
        once = np.uint64(2 * np.count_nonzero(told == 5))
        return np.append(_SETTLED, level.found[told == 0]), np.append(once, level.uses[told == 0].astype(np.uint64))

    def said(self, n: int) -> np.ndarray:
        """The totals (see :func:`_totals`) of all n-grams of order ``n``."""
        if n not in self._said:
            told = self.settled(n)
            told[told == 0] = self.replies.read(n, np.uint64)[1:]
            self._said[n] = told
        return self._said[n]

    def counted(self, n: int):
        """N-grams of order ``n``, their training counts, which are this chunk's to add up, which occur outside training, and the discounts."""
        said = self.said(n)
        return self.level(n), (said >> np.uint64(2)).astype(float), (said & np.uint64(1)) > 0, (said & np.uint64(2)) > 0, discounts(self.numbers(n)[: TRUSTED + 1])

    def before(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """How often each token's history occurs in training, and whether it does outside."""
        level, counts, _, outside, _ = self.counted(n - 1)
        first = np.cumsum(self.sizes) - self.sizes
        total, open_ = np.roll(counts[level.which], 1), np.roll(outside[level.which], 1)
        level, counts, *_ = self.counted(1)
        end = range_hashes(np.array([_END]), np.array([0]), np.array([1]))[0] & _KEY
        total[first] = counts[np.searchsorted(level.found, end)]  # as many texts begin as end
        open_[first] = True
        return total, open_

    def histories(self, n: int) -> tuple[np.ndarray, ...]:
        """Distinct histories whose masses this chunk needs or adds to, each token's place among them, who needs one, and the n-grams that add."""
        level, counts, owned, *_ = self.counted(n)
        total, open_ = self.before(n)
        # A token's history is the shorter n-gram that ends before it, or start marks alone.
        shorter = self.level(n - 1)
        marks = range_hashes(np.full(n - 1, _START), np.array([0]), np.array([n - 1])) & _KEY
        begin = np.searchsorted(shorter.found, marks)[0]
        names = np.insert(shorter.found, begin, marks)
        history = np.roll(shorter.which, 1)
        history += history >= begin
        history[np.cumsum(self.sizes) - self.sizes] = begin
        backs_off = (counts[level.which] == 0) & (total > 0)
        mine = np.flatnonzero(owned & (counts > 0) & open_[level.some])
        used = np.zeros(len(names), bool)
        used[history[backs_off]] = True
        used[history[level.some[mine]]] = True
        return names[used], (np.cumsum(used, dtype=np.int32) - 1)[history], backs_off, mine

    def shares(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Per such history: the masses of the n-grams that are this chunk's to add up, and whether it needs the sums."""
        level, counts, *_, discount = self.counted(n)
        found, place, backs_off, mine = self.histories(n)
        ends = level.some[mine]
        notes = np.zeros(len(found), _SHARE)
        notes["wanted"][place[backs_off]] = 1
        history = place[ends]
        freed, lower = counts[mine] - discounted(counts[mine], discount), self.probabilities(n - 1)[ends]
        notes["freed"] = np.rint(np.bincount(history, freed, len(found)) / FREED_UNIT)
        notes["lower"] = np.rint(np.bincount(history, lower, len(found)) / LOWER_UNIT)
        return found, notes


def katz_scores(docs: DataFrame, learn: Column | None = None, order: int = 2) -> DataFrame:
    """Score every whole text by a model learnt from the texts where ``learn`` is true (default: all).

    Tokens are words (runs without ASCII white space, A-Z folded) and one end
    per text.  ``score`` is the sum of log10 probabilities under the Katz
    model of the given order, ``add_one_score`` the same under add-one
    unigrams, for comparison.  ``n_known`` counts tokens that occur in
    training, ``train_tokens`` and ``vocabulary`` describe all of it.
    NULL and empty texts hold only their end; repeated rows count each time; a
    NULL ``learn`` is false.  If nothing is learnt, every token is unknown.
    An empty table gives an empty result.  Other columns are not read.
    """
    docs = docs.select("doc_id", "text", (F.lit(True) if learn is None else F.coalesce(learn, F.lit(False))).alias("learn"))
    chunks = Chunks(docs, DOCS_PER_CHUNK, ("learn",), compress=True)
    known = None
    # The masses of one order and the counts of the next need the same replies, so one pass asks for both.
    for n in range(1, order + 1 + (order > 1)):
        topics = []
        if n <= order:
            topics.append(Topic(n, _totals, np.uint64, _tally))
        if n > 2:
            topics.append(Topic(1000 + n - 1, _masses, _SHARE))

        def ask(table, replies, n=n):
            c = _Chunk(table, order, replies)
            return ([c.counts_to_ask(n)] if n <= order else []) + ([c.shares(n - 1)] if n > 2 else [])

        said = chunks.discuss(ask, topics, known)
        known = said if known is None else known.unionByName(said)

    def score(table, replies):
        c = _Chunk(table, order, replies)
        level, counts, *_ = c.counted(1)
        *_, vocabulary, total = c.numbers(1)
        first = np.cumsum(c.sizes) - c.sizes
        seen = counts[level.which]
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "learned": pa.array(c.learn_docs),
                "n_tokens": pa.array(c.sizes, pa.int64()),
                "n_known": pa.array(np.add.reduceat((seen > 0).astype(np.int64), first), pa.int64()),
                "train_tokens": pa.array([int(total)] * len(first), pa.int64()),
                "vocabulary": pa.array([int(vocabulary)] * len(first), pa.int64()),
                "add_one_score": np.add.reduceat(np.log10((seen + 1) / (total + vocabulary + 1)), first),
                "score": np.add.reduceat(np.log10(c.probabilities(order)), first),
            }
        )

    return chunks.each(score, SCORES, known)
