"""Sorts with positions, group extremes, joins, file and JDBC sources, estimators and user code."""

from __future__ import annotations

import os
import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyline.operators import joins as jn
from tallyline.operators import numbers as nb
from tallyline.operators.custom import flat_map_rows, group_value_summary
from tallyline.operators.ordering import number_in_groups, number_in_order
from tallyline.operators.sketches import heavy_hitters, whitespace_token_column
from tallyline.operators.traffic import approx_distinct_subscribers
from tallyline.sources.files import read_numbered_lines
from tallyline.sources.generated import generated_lines
from tallyline.sources.tables import read_table


def lines_df(spark, lines, source="p00/pairs/pairs-00000.txt"):
    rows = [(source, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


PAIRS = ["3\t3\r", "3\t2\r", "3\t1\r", "2\t2\r", "2\t1\r", "1\t1\r", "------\r", "9\tnotes\r"]


def test_group_extremes_and_sorts(spark):
    pairs = nb.parse_int_fields(lines_df(spark, PAIRS))
    assert sorted(tuple(r) for r in nb.group_min(pairs).collect()) == [(1, 1), (2, 1), (3, 1)]
    assert sorted(tuple(r) for r in nb.group_min_max(pairs, key="b", value="a").collect()) == [(1, 1, 3), (2, 2, 3), (3, 3, 3)]
    more = nb.parse_int_fields(lines_df(spark, PAIRS + ["0\t0", "4294967296\t0", "3\t3"]))
    got = [tuple(r) for r in nb.sort_distinct_pairs(more).orderBy("position").collect()]
    assert got == [(0, 0, 1), (1, 1, 2), (2, 1, 3), (2, 2, 4), (3, 1, 5), (3, 2, 6), (3, 3, 7), (4294967296, 0, 8)]
    sec = sorted((r.a, r.position, r.b) for r in nb.secondary_sort(pairs).collect())
    assert sec == [(1, 1, 1), (2, 1, 1), (2, 2, 2), (3, 1, 1), (3, 2, 2), (3, 3, 3)]
    assert nb.rejected_int_lines(lines_df(spark, PAIRS)).count() == 2


def test_descending_triples_from_any_order(spark):
    triples = ["3\t3\t3", "3\t2\t4", "3\t2\t0", "2\t2\t1", "2\t1\t4", "1\t1\t0"]
    shuffled = triples[:]
    random.Random(7).shuffle(shuffled)
    rows = nb.parse_int_fields(lines_df(spark, shuffled), ("a", "b", "c"))
    got = [(r.a, r.b, r.c) for r in nb.sort_descending(rows).orderBy("position").collect()]
    assert got == [tuple(int(x) for x in t.split("\t")) for t in triples]


def test_positions_with_a_hot_group_span_partitions(spark):
    # Made-up skewed pairs: key 7 holds a third of the rows.
    rnd = random.Random(3)
    rows = [(7 if i % 3 == 0 else rnd.randint(1, 50), rnd.randint(-5, 400)) for i in range(30000)]
    df = spark.createDataFrame(rows, "a bigint, b bigint").repartition(13)
    # Keep the sort's partitions apart so the hot group really spans several.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = number_in_groups(df, ["a"], ["b"])
        parts = ranked.select(F.spark_partition_id().alias("p"), "a").filter("a = 7").select("p").distinct().count()
        assert parts > 1
        got = Counter((r.a, r.b, r.position) for r in ranked.collect())
        glob_rank = number_in_order(df, [F.col("a").desc(), "b"])
        positions = sorted(r.position for r in glob_rank.collect())
        ordered = [(r.a, r.b) for r in glob_rank.orderBy("position").collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = Counter()
    for a in {r[0] for r in rows}:
        for pos, b in enumerate(sorted(b for x, b in rows if x == a), 1):
            want[(a, b, pos)] += 1
    assert got == want
    assert positions == list(range(1, len(rows) + 1))
    assert ordered == sorted(rows, key=lambda t: (-t[0], t[1]))


def test_reduce_groups_with_hot_key(spark):
    rnd = random.Random(5)
    rows = [(1 if i % 3 == 0 else rnd.randint(2, 20), rnd.randint(0, 50)) for i in range(20000)]
    df = spark.createDataFrame(rows, "a bigint, b bigint").repartition(9)
    got = {r.a: (r.n_values, r.min_b, r.max_b, r.distinct_b) for r in group_value_summary(df).collect()}
    want = {}
    for a in {x for x, _ in rows}:
        bs = [b for x, b in rows if x == a]
        want[a] = (len(bs), min(bs), max(bs), len(set(bs)))
    assert got == want


def test_reduce_groups_merges_many_pieces(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        df = spark.range(4000).selectExpr("id % 2 AS a", "id div 8 AS b", "id AS line_no")
        got = {tuple(r) for r in group_value_summary(df, ["line_no"]).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {(0, 2000, 0, 499, 500), (1, 2000, 0, 499, 500)}


def test_copies_of_one_pair_are_sorted_in_several_tasks(spark):
    # Made up: one pair holds a third of the rows.
    lines = spark.range(60_000).selectExpr("'f' AS source_file", "id AS line_no", "if(id % 3 = 0, 7, id) AS a", "if(id % 3 = 0, 7, id) AS b")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in nb.secondary_sort(lines).groupBy(F.spark_partition_id()).count().collect()]
        positions = nb.secondary_sort(lines).filter("a = 7").select("position").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(sizes) < 15_000
    assert sorted(r.position for r in positions) == list(range(1, len(positions) + 1))


def test_flat_map_rows_keeps_large_integers_beside_null(spark):
    df = spark.createDataFrame([(2**53 + 1,), (None,)], "n bigint").coalesce(1)
    assert {r.text for r in flat_map_rows(df, lambda r: [(str(r["n"]),)], "text string").collect()} == {"9007199254740993", "None"}


def test_tagged_values_add_up_and_bad_text_fails(spark):
    integers = spark.createDataFrame([(1, 5), (2, 2**63 - 1)], "key bigint, value bigint")
    texts = spark.createDataFrame([(1, "+12"), (1, "007"), (2, "-1")], "key bigint, value string")
    assert {tuple(r) for r in nb.sum_tagged_values(integers, texts).collect()} == {(1, 24), (2, 2**63 - 2)}
    for bad in ("1.0", "", None):
        with pytest.raises(Exception, match="not an integer"):
            nb.sum_tagged_values(integers, spark.createDataFrame([(1, bad)], "key bigint, value string")).collect()


def test_flat_map_rows(spark):
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, "c")], "id bigint, text string")
    out = flat_map_rows(df, lambda r: [(r["id"], w) for w in r["text"].split()], "id bigint, word string")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (1, "b"), (3, "c")]


def test_joins_agree_and_plan_as_intended(spark):
    roster = lines_df(spark, ["1\tzhangsan", "2\tlisi", "3\twangwu", "2\tLISI ", "\\N\tnobody", "5 spaced"], "roster/names-000.tsv")
    scores = lines_df(spark, ["1\t45", "2\t56", "3\t89", "3\t90", "4\t1", "\\N\t3", "1\t1.0", ""], "p00/scores/scores-0000.tsv")
    names, values = jn.parse_names(roster), jn.parse_values(scores)
    shuffle = jn.join_shuffle(names, values)
    bcast = jn.join_broadcast(names, values)
    want = [("LISI ", 56), ("lisi", 56), ("wangwu", 89), ("wangwu", 90), ("zhangsan", 45)]
    assert sorted(tuple(r) for r in shuffle.collect()) == want
    assert sorted(tuple(r) for r in bcast.collect()) == want
    assert "SortMergeJoin" in shuffle._jdf.queryExecution().executedPlan().toString()
    bplan = bcast._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in bplan
    assert jn.rejected_names(roster).count() == 2 and jn.rejected_values(scores).count() == 3
    fallback = jn.join_broadcast(names, values, checked=False)
    assert sorted(tuple(r) for r in fallback.collect()) == want


def test_generated_lines_match_formula(spark):
    df = generated_lines(spark, splits=3, rows_per_split=10, seed=42)
    assert df.rdd.getNumPartitions() == 3
    got = sorted(r.line for r in df.collect())
    want = sorted(
        r[0]
        for r in duckdb.sql(
            "SELECT 'Text' || CAST(((range % 999999) * 2654435761 + 42) % 999999 AS VARCHAR) FROM range(30)"
        ).fetchall()
    )
    assert got == want and len(got) == 30


def test_numbered_lines_across_many_splits(spark, scratch):
    root = os.path.join(scratch, "files")
    os.makedirs(os.path.join(root, "sub"))
    # Made-up files: one with a byte-order mark and CRLF endings, one long LF file.
    a = ["ab", "cd", "", "ééé", "x"]
    with open(os.path.join(root, "a.txt"), "wb") as fh:
        fh.write(b"\xef\xbb\xbf" + "".join(l + "\r\n" for l in a).encode())
    b = [f"line {i} " + "z" * (i % 37) for i in range(3000)]
    with open(os.path.join(root, "sub", "b.txt"), "wb") as fh:
        fh.write("".join(l + "\n" for l in b).encode())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_numbered_lines(spark, root, root=root).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    rows = {(r.source_file, r.line_no): (r.offset, r.line) for r in got}
    assert len(rows) == len(a) + len(b)
    off = 0
    for i, line in enumerate(a):
        assert rows[("a.txt", i + 1)] == (off, line)
        off += len(line.encode()) + 2 + (3 if i == 0 else 0)
    off = 0
    for i, line in enumerate(b):
        assert rows[("sub/b.txt", i + 1)] == (off, line)
        off += len(line.encode()) + 1


def test_heavy_hitters_guarantee(spark, sf001):
    lines = read_table(spark, sf001, "text_lines").repartition(5)
    tokens = whitespace_token_column(lines)
    phi, eps = 0.01, 0.002
    got = {r.word: r.n_estimate for r in heavy_hitters(tokens, phi, eps).collect()}
    exact = {r.token: r["count"] for r in tokens.groupBy("token").count().collect()}
    total = sum(exact.values())
    for word, n in exact.items():
        if n >= phi * total:
            assert word in got
        if n < (phi - eps) * total:
            assert word not in got
    for word, est in got.items():
        assert exact[word] - eps * total <= est <= exact[word]


def test_approx_distinct_within_error(spark, sf001):
    log = read_table(spark, sf001, "access_log")
    got = {r.hour: r.subscribers for r in approx_distinct_subscribers(log).collect()}
    parts = F.split(F.regexp_replace("line", "\r$", ""), "\t", -1)
    ex = log.filter(F.size(parts) >= 2).select(
        F.regexp_extract("source_file", "([0-9]{10})", 1).alias("hour"), F.get(parts, 1).alias("s")
    )
    exact = {r.hour: r.n for r in ex.groupBy("hour").agg(F.countDistinct("s").alias("n")).collect()}
    exact[None] = ex.select("s").distinct().count()
    assert set(got) == set(exact)
    errors = [abs(got[h] - exact[h]) / exact[h] for h in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
