"""Finds and sanitises personal data, including words that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Removing them is not enough when the words around them identify the same
person.  How much a word reveals is estimated from the corpus: the pointwise
mutual information between the word and the protected value, as a share of the
value's own information content.  It is 1 if the word occurs nowhere but beside
the value and 0 if it occurs there no more often than chance would have it.
Words above one threshold are replaced by their kind, above a second removed,
wherever they occur: one left elsewhere would still name the person.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable
from itertools import accumulate
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.session import checkpoint

KINDS = ("email", "ip", "card", "phone")
GENERALISE, REMOVE = 0.85, 0.97
# Different contexts that must agree before a word counts as revealing; copies of a text are one context.
SUPPORT = 3
NEAR_WORDS = 4
FOUND = (
    "doc_id bigint, text_hash bigint, base array<struct<kind:string,start:int,end:int>>, "
    "near array<struct<value:bigint,context:bigint,term:string>>"
)
PLACES = "doc_id bigint, text_hash bigint, term string, start int, end int"

# Possessive repeats and look-behinds give the same leftmost matches in linear time.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")
_COUNTED = 400_000  # distinct words a task holds before it passes their counts on
_BITS = 1 << 26  # size of the filter that tells revealing words from nearly all others
_BROADCAST_TERMS = 500_000  # up to so many revealing words go to every executor


def _emails(text: str):
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_values(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each value, by kind and place, in code points."""
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(("phone", *m.span()))
    return found


def _number(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _outside(base: list[tuple[str, int, int]]) -> Callable[[re.Match], bool]:
    """Tells whether a match overlaps none of the values."""
    spans = sorted((s, e) for _, s, e in base)
    starts, ends = [s for s, _ in spans], [0, *accumulate((e for _, e in spans), max)]
    return lambda m: ends[bisect_left(starts, m.end())] <= m.start()


def _terms_near(text: str, base: list[tuple[str, int, int]]) -> list[dict]:
    """The nearest words on both sides of each value, outside all values; a name often stands on the line above."""
    outside = _outside(base)
    out = []
    for kind, start, end in base:
        low, high = max(0, start - 40 * NEAR_WORDS), min(len(text), end + 40 * NEAR_WORDS)
        terms = [*_TERM.finditer(text, low, start)][-NEAR_WORDS:] + [*_TERM.finditer(text, end, high)][:NEAR_WORDS]
        terms = [m[0].lower() for m in terms if outside(m)]
        value = _number(kind + ":" + re.sub(r"[ ().-]", "", text[start:end]).lower() if kind != "email" else text[start:end].lower())
        context = _number(" ".join(terms))
        out += [{"value": value, "context": context, "term": term} for term in terms]
    return out


def _find(batches):
    for batch in batches:
        base, near = [], []
        for text in batch.column("text").to_pylist():
            found = find_values(text or "")
            base.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
            near.append(_terms_near(text, found) if found else [])
        span = [("start", pa.int32()), ("end", pa.int32())]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_hash"),
                pa.array(base, pa.list_(pa.struct([("kind", pa.string()), *span]))),
                pa.array(near, pa.list_(pa.struct([("value", pa.int64()), ("context", pa.int64()), ("term", pa.string())]))),
            ],
            ["doc_id", "text_hash", "base", "near"],
        )


def _count_terms(batches):
    counts: Counter[str] = Counter()

    def rows():
        out = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["term", "n"])
        counts.clear()
        return out

    for batch in batches:
        for text in batch.column("text"):
            counts.update(map(str.lower, _TERM.findall(text.as_py() or "")))
            if len(counts) > _COUNTED:
                yield rows()
    yield rows()


def _filter_of(terms: DataFrame) -> np.ndarray:
    """A bit for the hash of each term, in 64-bit words: of fixed size, however many terms there are."""
    bit = F.crc32(F.col("term").cast("binary")) % _BITS
    words = terms.select(F.floor(bit / 64).alias("word"), (bit % 64).cast("int").alias("bit"))
    words = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    out = np.zeros(_BITS // 64, np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out.view(np.uint64)


class _Listed(dict):
    """Whether a word passes the filter, remembered for each spelling."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __missing__(self, word: str) -> bool:
        at = crc32(word.lower().encode()) % _BITS
        self[word] = found = bool(int(self.bits[at >> 6]) >> (at & 63) & 1)
        return found


def _places(bits: np.ndarray):
    """Finds every occurrence, outside all values, of the words that pass the filter."""

    def run(batches):
        listed, rows = _Listed(bits), []

        def out():
            table = pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32()))],
                ["doc_id", "text_hash", "term", "start", "end"],
            )
            rows.clear()
            return table

        for batch in batches:
            for doc_id, text_hash, text in zip(*(batch.column(c) for c in ("doc_id", "text_hash", "text"))):
                text = text.as_py() or ""
                if any(map(listed.__getitem__, set(_TERM.findall(text)))):
                    outside, key = _outside(find_values(text)), (doc_id.as_py(), text_hash.as_py())
                    rows += [(*key, m[0].lower(), *m.span()) for m in _TERM.finditer(text) if listed[m[0]] and outside(m)]
                if len(listed) > _COUNTED:
                    listed.clear()
                if len(rows) > _COUNTED // 4:
                    yield out()
        if rows:
            yield out()

    return run


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")


def term_disclosure(near: DataFrame, counts: DataFrame) -> DataFrame:
    """``(value, term, disclosure)`` for words seen beside a value in enough different contexts.

    ``near`` has a row ``(value, context, term)`` per word beside a value and
    ``counts`` the corpus count ``n`` of each term.
    """
    pairs = near.groupBy("value", "term", "context").agg(F.count(F.lit(1)).alias("beside"))
    pairs = pairs.groupBy("value", "term").agg(F.sum("beside").alias("beside"), F.count(F.lit(1)).alias("contexts"))
    around = near.groupBy("value").agg(F.count(F.lit(1)).alias("around"))
    likely = pairs.filter(F.col("contexts") >= SUPPORT).join(around, "value").join(counts, "term")
    chance = F.log(F.least(F.col("around") / counts.agg(F.sum("n")).scalar(), F.lit(0.5)))
    given = F.log(F.least(F.col("beside") / F.col("n"), F.lit(1.0)))
    return likely.select("value", "term", (1 - given / chance).alias("disclosure"))


def private_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, base, revealing)`` for every document.

    ``base`` lists the values found by pattern, ``revealing`` all occurrences of
    the words that disclose any value of the corpus, each with ``kind`` (``generalise`` or ``remove``),
    ``start`` and ``end`` in code points.  NULL and empty texts have neither.
    Repeated rows give repeated rows; an empty table gives an empty result.
    Other columns are not read.
    """
    docs = _keyed(docs)
    # Read three times below; a small table beside the texts.
    found = checkpoint(docs.mapInArrow(_find, FOUND))
    near = found.select(F.inline("near"))
    counts = docs.select("text").mapInArrow(_count_terms, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    revealing = term_disclosure(near, counts).filter(F.col("disclosure") >= GENERALISE)
    kind = F.when(F.max("disclosure") >= REMOVE, "remove").otherwise("generalise").alias("kind")
    revealing = checkpoint(revealing.groupBy("term").agg(kind))
    places = docs.mapInArrow(_places(_filter_of(revealing)), PLACES)
    spans = places.join(F.broadcast(revealing) if revealing.count() <= _BROADCAST_TERMS else revealing, "term")
    # A set, as repeated rows bring the same places.
    spans = spans.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("start", "end", "kind"))).alias("revealing"))
    spans = spans.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    return found.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("text_hash").eqNullSafe(F.col("_hash")), "left").select(
        "doc_id", "text_hash", "base", F.coalesce("revealing", none).alias("revealing")
    )


def replace_spans(text: str, spans: list[tuple[int, int, str]]) -> str:
    """Put each span's label in its place; of overlapping spans the first one covers the others."""
    out, done = [], 0
    for start, end, label in sorted(spans):
        if start >= done:
            out += [text[done:start], label]
        done = max(done, end)
    return "".join(out) + text[done:]


def sanitised_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced: ``[EMAIL]``, ``[TERM]`` or nothing; all columns are kept.

    Texts without findings, NULL among them, stay as they are.
    """
    spans = private_spans(docs).filter((F.size("base") > 0) | (F.size("revealing") > 0)).dropDuplicates(["doc_id", "text_hash"])
    label = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("label"))
    term = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.when(s["kind"] == "remove", "").otherwise("[TERM]").alias("label"))
    spans = spans.select("doc_id", "text_hash", F.concat(F.transform("base", label), F.transform("revealing", term)).alias("spans"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        return texts.combine(found, lambda t, s: t if s is None else replace_spans(t, [(x["start"], x["end"], x["label"]) for x in s]))

    # The row travels as one column, so that no column of the table can clash with those of the join.
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("bigint").alias("id"), F.xxhash64("text").alias("hash"))
    joined = rows.join(spans, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left")
    text = F.when(F.col("spans").isNull(), F.col("document.text")).otherwise(cut("document.text", "spans"))
    return joined.select(F.col("document").withField("text", text).alias("document")).select("document.*")
