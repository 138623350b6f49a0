"""Tokenizers, word counts and text sinks on small hand-made lines."""

from __future__ import annotations

import glob
import gzip
import os

import pytest

from tallyline.operators import text as tx
from tallyline.plans.text import (
    last_token_count_custom_export_job,
    main,
    sink_compressed_job,
    word_count_binary_export_job,
    word_count_prefix_routed_job,
)
from tallyline.sinks.binary import binary_record, read_binary_records, write_binary_records
from tallyline.sources.tables import key_value_lines, n_line_batches


def lines_df(spark, lines, source="f.tsv"):
    rows = [(source, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def counts(df):
    return sorted((r["word"], r["n"]) for r in df.collect())


EDGES = [
    # line, tab tokens, whitespace tokens, last token, (key, value)
    ("", [""], [], "", ("", "")),
    ("\t\t", [], [], "", ("", "\t")),
    ("\ta", ["", "a"], ["a"], "a", ("", "a")),
    ("a\t\tb\t", ["a", "", "b"], ["a", "b"], "b", ("a", "\tb\t")),
    ("A a,", ["A a,"], ["A", "a,"], "a,", ("A a,", "")),
    ("x\u000by z", ["x\u000by z"], ["x\u000by z"], "x\u000by z", ("x\u000by z", "")),
    ("﻿hello\tyou\r", ["hello", "you"], ["hello", "you"], "you", ("hello", "you")),
]


@pytest.mark.parametrize("line,tab,ws,last,kv", EDGES)
def test_tokenizer_edges(spark, line, tab, ws, last, kv):
    df = lines_df(spark, [line])
    got_tab = [r.token for r in tx.explode_delimited(df).orderBy("idx").collect()]
    got_ws = [r.token for r in tx.explode_whitespace(df).orderBy("idx").collect()]
    got_last = tx.last_token_count(df).collect()[0]["word"]
    cleaned = df.withColumn("line", tx.clean_line("line"))
    got_kv = key_value_lines(cleaned).select("key", "value").collect()[0]
    assert got_tab == tab
    assert got_ws == ws
    assert got_last == last
    assert (got_kv["key"], got_kv["value"]) == kv


def test_two_line_word_count(spark):
    df = lines_df(spark, ["hello\tyou", "hello\tme"])
    assert counts(tx.word_count_delimited(df)) == [("hello", 2), ("me", 1), ("you", 1)]
    assert counts(tx.word_count_whitespace(df)) == [("hello", 2), ("me", 1), ("you", 1)]
    assert counts(tx.word_count_combined(df)) == [("hello", 2), ("me", 1), ("you", 1)]
    assert counts(tx.last_token_count(df)) == [("me", 1), ("you", 1)]


def test_last_token_counts_sum_to_line_count(spark):
    df = lines_df(spark, ["a b", "", "  ", "b", "c\ta"])
    assert sum(n for _, n in counts(tx.last_token_count(df))) == 5


def test_sensitive_line_counter(spark):
    df = lines_df(spark, ["hello\tyou", "hello\tme", "hello hello", "othello", "Hello"])
    row = tx.count_matching_lines(df, ["hello", "absent"]).orderBy("counter_name").collect()
    assert [(r.counter_group, r.counter_name, r.n) for r in row] == [
        ("Sensitive Words", "absent", 0),
        ("Sensitive Words", "hello", 4),
    ]
    result, obs = tx.word_count_with_line_counter(df)
    assert result.count() == 6
    assert obs.get["hello"] == 4


def test_key_value_ones_and_mixed_union(spark):
    kv = lines_df(spark, ["hello\tyou\thello\tyou", "hello\tme"], "a.kv")
    rows = tx.key_value_token_ones(kv).orderBy("line_no", "side").collect()
    assert [(r.side, r.token, r.n) for r in rows] == [
        ("key", "hello", 1), ("value", "you\thello\tyou", 1), ("key", "hello", 1), ("value", "me", 1)
    ]
    plan = tx.key_value_token_ones(kv)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    f1 = lines_df(spark, ["hello\tyou", "hello\tme"], "a.kv")
    csv = lines_df(spark, ["hello,you"], "b.csv")
    assert counts(tx.mixed_input_word_count(f1, csv)) == [("hello", 3), ("me", 1), ("you", 2)]


def test_n_line_batches(spark):
    df = lines_df(spark, ["a", "b", "c", "d", "e"])
    assert [r.batch_id for r in n_line_batches(df, 2).orderBy("line_no").collect()] == [0, 0, 1, 1, 2]


def test_prefix_routes_and_two_outputs(spark):
    df = spark.createDataFrame([("hello", 1), ("hello2", 1), ("Hello", 1), ("me", 1)], "word string, n bigint")
    routes = {r.word: r.route for r in tx.route_by_prefix(df).collect()}
    assert routes == {"hello": "hello", "hello2": "hello", "Hello": "Hello", "me": "me"}
    outs = {r.word: r.output for r in tx.split_two_ways(df).collect()}
    assert set(outs.values()) <= {"a", "b"} and len(outs) == 4


def _read_bytes(folder, pattern="part-*"):
    data = b""
    for path in sorted(glob.glob(os.path.join(folder, pattern))):
        with open(path, "rb") as fh:
            data += fh.read()
    return data


def test_custom_export_single_file(spark, scratch):
    df = lines_df(spark, ["a b", "c b", "x"])
    out = os.path.join(scratch, "export")
    last_token_count_custom_export_job(df, out, compression="gzip")
    files = glob.glob(os.path.join(out, "part-*"))
    assert len(files) == 1 and files[0].endswith(".gz")
    with gzip.open(files[0]) as fh:
        assert fh.read() == b"b----------2/n/nx----------1/n/n"


def test_binary_record_bytes(spark, scratch):
    df = spark.createDataFrame([("hello", 2), ("tab", 9), ("nl", 10)], "word string, n bigint")
    recs = {r.word: bytes(r.record) for r in df.select("word", binary_record("word", "n").alias("record")).collect()}
    assert recs["hello"] == bytes.fromhex("68656c6c6f090000000000000002")
    assert recs["tab"] == b"tab\t" + (9).to_bytes(8, "big")
    assert recs["nl"] == b"nl\t" + (10).to_bytes(8, "big")
    out = os.path.join(scratch, "bin")
    write_binary_records(df.repartition(2).select(binary_record("word", "n").alias("record")), out)
    assert not os.path.exists(os.path.join(out, "_temporary")) or not os.listdir(os.path.join(out, "_temporary"))
    back = sorted((r.key, r.value) for r in read_binary_records(spark, out).collect())
    assert back == [("hello", 2), ("nl", 10), ("tab", 9)]
    with pytest.raises(FileExistsError):
        write_binary_records(df.select(binary_record("word", "n").alias("record")), out)


def test_binary_record_rejects_tab_in_key(spark):
    df = spark.createDataFrame([("a\tb", 1)], "word string, n bigint")
    with pytest.raises(Exception):
        df.select(binary_record("word", "n")).collect()


def test_binary_export_and_compressed_round_trip(spark, scratch):
    df = lines_df(spark, ["hello\tyou", "hello\tme"])
    res = word_count_binary_export_job(df, os.path.join(scratch, "b")).result
    assert sorted((r.word, r.n) for r in res.collect()) == [("hello", 2), ("me", 1), ("you", 1)]
    back = sink_compressed_job(df, os.path.join(scratch, "gz")).result
    assert sorted(r.line for r in back.collect()) == ["hello\t2", "me\t1", "you\t1"]
    assert all(p.endswith(".gz") for p in glob.glob(os.path.join(scratch, "gz", "part-*")))


def test_command_line_reports_failure(spark, tmp_path):
    """A missing input or argument gives a non-zero exit status; a good run gives 0 and its counts."""
    run = lambda *args: main([str(a) for a in args])
    assert run(tmp_path / "only-one") == 2
    assert run(tmp_path / "missing", tmp_path / "out") == 1
    (tmp_path / "in.txt").write_text("b a\nb\n")
    assert run(tmp_path / "in.txt", tmp_path / "out") == 0
    lines = [line for part in (tmp_path / "out").glob("part-*") for line in part.read_text().splitlines()]
    assert sorted(lines) == ["a\t1", "b\t2"]


def test_routes_are_written_by_several_tasks(spark, scratch):
    words = ["hello", "hello2", "Hello", "", "it's", "a b", "50%", "über", *(f"w{i}" for i in range(40))]
    out = f"{scratch}/routes"
    for _ in range(2):  # the second run replaces the first
        job = word_count_prefix_routed_job(lines_df(spark, ["\t".join([*words, "end"]), "hello"]), out)
    back = spark.read.parquet(out)
    assert sorted(map(tuple, back.select("route", "word", "n").collect())) == sorted(map(tuple, job.result.collect()))
    folders = {r["word"]: r["route_folder"] for r in back.collect()}
    assert folders["hello2"] == folders["hello"] == "hello" and folders["it's"] == "it's" and folders["a b"] == "a b"
    files = glob.glob(f"{out}/*/*")
    assert len(files) == len(glob.glob(f"{out}/route_folder=*")) == len(words)  # with "end", but hello and hello2 share one
    assert len({os.path.basename(f)[:10] for f in files}) > 1
