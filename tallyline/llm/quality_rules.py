"""Quality rules with a ledger: measure once, decide as often as policies change.

Every rule is evaluated once per document.  Its outcome is a bit of ``failed``
and its measurements stay beside it, so a new policy, or the question what a
rule contributes, reads one small table instead of the corpus.

All measurements are built-in functions on the document's own row: no shuffle
and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space as Java's \s has it: space, TAB, LF, VT, FF and CR.
_SPACE = r"\s+"
SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A named check; ``fails`` is an SQL condition over the measurements."""

    name: str
    fails: str


# Bit i of a ledger's ``failed`` is rule i.  Append new rules; never reorder.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_words", "n_words > 1000000"),
    Rule("long_words", "word_chars > 20 * n_words"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("shouting", "2 * n_capitals > word_chars"),
)
# Each version names the rules that reject a document.  Length alone never does; ``many_words`` is there to be counted.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(r.name for r in RULES if r.name != "many_words"),
}


def mask(policy: str) -> int:
    """The bits of ``failed`` that a policy looks at."""
    return sum(1 << i for i, r in enumerate(RULES) if r.name in POLICIES[policy])


def _repeated_windows(words: Column, n: Column, bits: Column) -> Column:
    """Sorted codes of all three-word windows: fingerprint above ``bits``, position below."""
    code = lambda i: F.call_function("shiftleft", F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)), bits).bitwiseOR(i.cast("bigint"))
    return F.when(n >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), code))).otherwise(F.array().cast("array<bigint>"))


def measure(docs: DataFrame) -> DataFrame:
    """Add the measurements that the rules read.

    ``n_repeat_words`` counts words inside three-word windows that occur at
    least twice in the text.  Windows are compared by a fingerprint of 63 bits
    less those that number the words, so two different windows of one text of
    20,000 words are taken for equal with a chance below one in a million.
    ``n_dup_lines`` counts lines with a word that equal an earlier line.
    """
    own = docs.columns
    text = F.coalesce(F.col("text"), F.lit(""))
    # Arrays are referenced more than once in the next step, so each step is computed once per row.
    d = docs.withColumn("_words", F.array_remove(F.split(text, _SPACE), ""))
    d = d.withColumn("_lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(r"\S")))
    d = d.withColumns({"n_words": F.size("_words").cast("bigint"), "_bits": F.length(F.bin(F.size("_words")))})
    d = d.withColumn("_codes", _repeated_windows(F.col("_words"), F.size("_words"), F.col("_bits")))
    group = lambda x: F.call_function("shiftright", x, F.col("_bits"))
    twice = lambda x, i: F.coalesce(group(x) == group(F.get("_codes", i - 1)), F.lit(False)) | F.coalesce(group(x) == group(F.get("_codes", i + 1)), F.lit(False))
    place = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_bits")) - 1)
    d = d.withColumn("_starts", F.sort_array(F.transform(F.filter("_codes", twice), place)))
    step = lambda s, i: F.least(F.lit(3).cast("bigint"), F.coalesce(F.get("_starts", i + 1) - s, F.lit(3).cast("bigint")))
    # A generator, because a filter on a measurement must not be pushed below it: there it would
    # recompute the arrays for each of their elements.
    measured = F.struct(
        "n_words",
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.aggregate(F.transform("_starts", step), F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n_repeat_words"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("bigint").alias("n_capitals"),
    )
    return d.select(*own, F.inline(F.array(measured)))


MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")


def ledger(docs: DataFrame) -> DataFrame:
    """``(doc_id, measurements..., failed)``: one row per document, a bit of ``failed`` per failed rule.

    NULL and empty texts have no words and fail ``few_words``; repeated rows
    are judged each.  An empty table gives an empty ledger.  Only ``doc_id``
    and ``text`` are read, so other columns cannot clash.
    """
    m = measure(docs.select("doc_id", "text")).drop("text")
    failed = F.lit(0).cast("bigint")
    for i, rule in enumerate(RULES):
        failed = failed.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint"))
    return m.withColumn("failed", failed)


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """``(rule, failed, only)`` per rule of a policy: documents that fail it, and those that it alone rejects.

    One aggregate over the ledger; the corpus is not read again.
    """
    seen = F.col("failed").bitwiseAND(F.lit(mask(policy)))
    chosen = [(1 << i, r.name) for i, r in enumerate(RULES) if r.name in POLICIES[policy]]
    row = lambda bit, name: F.struct(F.lit(name).alias("rule"), F.count_if(seen.bitwiseAND(F.lit(bit)) != 0).alias("failed"), F.count_if(seen == bit).alias("only"))
    return entries.agg(F.array(*[row(*x) for x in chosen]).alias("rows")).select(F.inline("rows"))


def passing_documents(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that pass a policy, with their own columns unchanged."""
    kept = measure(docs.select(F.struct("*").alias("document"), "text"))
    for rule in RULES:
        if rule.name in POLICIES[policy]:
            kept = kept.filter(~F.expr(rule.fails))
    return kept.select("document.*")
