"""How quality filters interact: what each removes in every possible order.

Running a corpus through every order of its filters would take ``n!`` runs.
Which filters a document fails never changes, so documents are first counted
by that set.  A document is removed by the first filter of an order that it
fails, and all orders that begin with the same filters lie side by side in
lexicographic rank.  Each set thus covers a few intervals of ranks; its count
is added where an interval begins and taken off where it ends, and one running
sum over the ranks gives every order's result.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ("n", "good", "toxic")


def removal_intervals(n_filters: int) -> list[tuple[int, int, int, int]]:
    """``(failed, step, start, end)``: orders ``start`` to ``end - 1`` remove documents of that set at ``step``."""
    out = []
    for step in range(1, n_filters + 1):
        width = factorial(n_filters - step)
        # Beginnings of one length come in the order of the ranks they open.
        for i, begin in enumerate(permutations(range(n_filters), step)):
            before = sum(1 << f for f in begin[:-1])
            for failed in range(1, 1 << n_filters):
                if failed >> begin[-1] & 1 and not failed & before:
                    out.append((failed, step, i * width, (i + 1) * width))
    return out


def filter_interactions(documents: DataFrame, filters: str) -> DataFrame:
    """``(part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley)``.

    ``documents`` holds ``part``, ``failed`` (bit ``i`` set: fails
    ``filters[i]``) and the counts ``n``, ``good`` and ``toxic`` of such
    documents, in any number of rows.  Every part gets a row per order and
    step, zeros included: documents ``kept`` after the step and ``removed`` by
    it, those that fail its filter but were removed earlier (``redundant``) or
    fail no other (``unique_fails``), good and toxic ones removed, and the
    filter's removals summed over all orders.  ``filters`` has one letter per
    filter, in alphabetical order.  No documents, no parts.
    """
    spark, size = documents.sparkSession, len(filters)
    orders = ["".join(p) for p in permutations(filters)]
    patterns = documents.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in COUNTS])

    intervals = spark.createDataFrame(removal_intervals(size), "failed int, step int, start int, end int")
    ends = F.array(F.struct(F.col("start").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("rank"), F.lit(-1).alias("sign")))
    changes = patterns.join(F.broadcast(intervals), "failed").select("part", "step", *COUNTS, F.inline(ends))
    changes = changes.groupBy("part", "step", "rank").agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in COUNTS])

    fails = lambda i: F.sum(F.when(F.col("failed").bitwiseAND(1 << i) > 0, F.col("n")).otherwise(0))
    only = lambda i: F.sum(F.when(F.col("failed") == 1 << i, F.col("n")).otherwise(0))
    parts = patterns.groupBy("part").agg(
        F.sum("n").alias("total"), F.array(*map(fails, range(size))).alias("fails"), F.array(*map(only, range(size))).alias("only")
    )
    # Every order and step of every part: a number that grows with the filters alone.
    every = parts.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(orders) * size - 1))).alias("i"))
    every = every.select("part", "total", "fails", "only", F.expr(f"i div {size}").cast("int").alias("rank"), (F.col("i") % size + 1).cast("int").alias("step"))
    ranks = Window.partitionBy("part", "step").orderBy("rank")
    removed = every.join(changes, ["part", "step", "rank"], "left").withColumns({c: F.coalesce(F.sum(c).over(ranks), F.lit(0)) for c in COUNTS})

    order = F.get(F.array(*map(F.lit, orders)), F.col("rank"))
    named = removed.withColumn("filter_order", order).withColumn("letter", F.substring("filter_order", F.col("step"), F.lit(1)))
    place = F.instr(F.lit(filters), F.col("letter")) - 1
    gone = F.sum("n").over(Window.partitionBy("part", "rank").orderBy("step"))
    return named.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - gone).alias("kept"),
        F.col("n").alias("removed"),
        (F.get("fails", place) - F.col("n")).alias("redundant"),
        F.get("only", place).alias("unique_fails"),
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("n").over(Window.partitionBy("part", "letter")).alias("shapley"),
    )


def failed_filters(text: Column, words: Column) -> Column:
    """Bits of the filters that a text fails by itself: short, repetitive, shouting, symbols (``A`` to ``D``)."""
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    n_words = F.size(words)
    rules = (
        n_words < 200,
        100 * F.size(F.array_distinct(words)) < 50 * n_words,
        100 * capitals > 3 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    )
    return sum((F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(rules)), F.lit(0))


COPY = 1 << 4  # filter E: the text of a document with a smaller id


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, failed, n, good, toxic)`` of all documents by language and set of failed filters.

    Filters ``A`` to ``E``: fewer than 200 words; fewer than half of the words
    distinct; over 3 % capitals; a character of ``#$%&*|``; the same text as a
    document with a smaller id.  A NULL text is empty and a NULL language the
    empty string.  Of repeated rows, all but one are copies; a row without an
    id is a copy of any other.  A label counts if any row of that id has it.
    Copies are merged in every task, so a text that fills a third of the
    corpus is a few rows in the shuffle.  Other columns are not read.
    """
    flags = [F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(c) for c in ("quality", "toxic")]
    known = labels.groupBy(F.col("doc_id").cast("bigint").alias("id")).agg(*flags)
    text = F.coalesce("text", F.lit(""))
    # A generator's output is computed once, however many filters read it.
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), F.inline(F.array(F.struct(words.alias("words")))))
    judged = docs.select("id", "part", F.sha2("text", 256).alias("copy"), failed_filters(F.col("text"), F.col("words")).alias("failed"))
    judged = judged.join(known, "id", "left").fillna(False, ["quality", "toxic"])

    kinds = ["part", "failed", "quality", "toxic"]
    rank = F.coalesce(F.col("id").cast("decimal(20,0)"), F.lit(str(1 << 63)).cast("decimal(20,0)"))  # no id: after all others
    groups = judged.groupBy("copy", *kinds).agg(F.count(F.lit(1)).alias("n"), F.min(rank).alias("least"))
    # Kinds of one text: a row per language and label, however many copies there are.
    place = F.row_number().over(Window.partitionBy("copy").orderBy("least", *kinds))
    first = groups.withColumn("first", F.when(place == 1, 1).otherwise(0))
    split = F.array(
        F.struct(F.col("failed").alias("set"), F.col("first").cast("bigint").alias("count")),
        F.struct((F.col("failed") + COPY).alias("set"), (F.col("n") - F.col("first")).alias("count")),
    )
    counted = first.select("part", "quality", "toxic", F.inline(split))
    of = lambda flag: F.sum(F.when(F.col(flag), F.col("count")).otherwise(0))
    return counted.groupBy("part", F.col("set").alias("failed")).agg(F.sum("count").alias("n"), of("quality").alias("good"), of("toxic").alias("toxic"))
