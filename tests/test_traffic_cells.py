"""Traffic-log parsing, totals, row keys and the cell table on small hand-made lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyline.operators import cells as cl
from tallyline.operators import traffic as tr
from tallyline.plans.cells import bulk_import_job, delete_job, upsert_job
from tallyline.plans.traffic import traffic_totals_job, traffic_totals_partitioned_job

LOG = [
    "1704067207100\t13800000001\t-\t-\t-\t-\t1\t2\t100\t200",
    "1704067207900\t13800000001\t-\t-\t-\t-\t3\t4\t300\t400\textra",
    "1704067260000\t84000005\t-\t-\t-\t-\t5\t6\t500\t600",
]


def log_df(spark, lines):
    rows = [("gw01a/access-2024010100.log", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def test_totals_and_buckets(spark, scratch):
    df = log_df(spark, LOG)
    got = sorted(tuple(r) for r in tr.traffic_totals(df).collect())
    assert got == [("13800000001", 4, 6, 400, 600), ("84000005", 5, 6, 500, 600)]
    res = traffic_totals_partitioned_job(df, os.path.join(scratch, "b"), os.path.join(scratch, "q"))
    assert sorted((r.subscriber, r.bucket, r.position) for r in res.result.collect()) == [
        ("13800000001", 0, 1),
        ("84000005", 1, 1),
    ]
    assert sorted(d for d in os.listdir(os.path.join(scratch, "b")) if d.startswith("bucket=")) == ["bucket=0", "bucket=1"]


def test_totals_job_writes_lines_and_quarantine(spark, scratch):
    df = log_df(spark, LOG + ["", "# note", "1\t2\t3", "1\tx\t-\t-\t-\t-\t1.5\t2\t3\t4"])
    res = traffic_totals_job(df, os.path.join(scratch, "t"), os.path.join(scratch, "q"))
    assert res.counters["invalid_lines"] == 4
    assert sorted(tuple(r) for r in res.result.collect()) == [("13800000001", 4, 6, 400, 600), ("84000005", 5, 6, 500, 600)]
    q = spark.read.parquet(os.path.join(scratch, "q"))
    assert sorted(r.line_no for r in q.collect()) == [4, 5, 6, 7]


def test_field_zero_is_not_read_by_totals(spark):
    df = log_df(spark, ["oops\t13800000001\t-\t-\t-\t-\t1\t2\t3\t4"])
    assert tr.traffic_totals(df).count() == 1
    assert tr.rejected_time(df).count() == 1


def test_strict_mode_fails_on_bad_line(spark):
    df = log_df(spark, LOG + ["1\t2\t3\t4\t5\t6\t1.5\t1\t1\t1"])
    with pytest.raises(Exception, match="invalid traffic line"):
        tr.parse_traffic(df, strict=True).collect()
    with pytest.raises(Exception):
        tr.parse_traffic(log_df(spark, ["1\t2\t3\t4\t5\t6\t7\t8\t9"]), strict=True).collect()


def test_sum_overflow_raises(spark):
    big = "9223372036854775807"
    df = log_df(spark, [f"1\ts\t-\t-\t-\t-\t{big}\t0\t0\t0", f"2\ts\t-\t-\t-\t-\t1\t0\t0\t0"])
    with pytest.raises(Exception, match="64-bit"):
        tr.traffic_totals(df).collect()


def test_strict_numbers(spark):
    values = ["+12", "-3", " 1", "1.0", "１", "", "99999999999999999999", "-9223372036854775808", "007"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    from tallyline.functions.lines import strict_long, trimmed_strict_long

    got = [(r.a, r.b) for r in df.select(strict_long("v").alias("a"), trimmed_strict_long("v").alias("b")).collect()]
    assert got == [
        (12, 12), (-3, -3), (None, 1), (None, None), (None, None), (None, None), (None, None),
        (-9223372036854775808, -9223372036854775808), (7, 7),
    ]


def test_row_keys_ignore_session_time_zone(spark):
    df = log_df(spark, LOG)
    keys = {}
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            keys[zone] = sorted(r.row_key for r in tr.derive_row_keys(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert keys["UTC"] == ["13800000001:20240101000007", "13800000001:20240101000007", "84000005:20240101000100"]
    assert keys["UTC"] == keys["Asia/Kolkata"] == keys["America/New_York"]


def test_bulk_import_collision_keeps_newest(spark, scratch):
    df = log_df(spark, LOG + ["oops\t1\t2"])
    res = bulk_import_job(df, os.path.join(scratch, "cells"), os.path.join(scratch, "q"))
    cells = {(r.row_key, r.qualifier): (r.value, r.version) for r in res.result.collect()}
    assert len(cells) == 4
    assert cells[("13800000001:20240101000007", "date")] == ("1704067207900", 1704067207900)
    assert res.counters["BatchImport/ErrorFormat"] == 1


def cell_table(spark):
    rows = [("rk1", "f1", "c1", "张三", 1), ("rk1", "f1", "c2", "x", 1), ("rk10", "f1", "c1", "y", 1), ("rk2", "f1", "c2", "z", 1)]
    return spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, version bigint")


def test_cell_operations(spark, scratch):
    cells = cell_table(spark)
    base = os.path.join(scratch, "base")
    cl.write_snapshot(cells, base)
    puts = spark.createDataFrame([("rk1", "f1", "c1", "new", 2)], cells.schema)
    merged = upsert_job(base, puts, os.path.join(scratch, "v2")).result
    got = {(r.row_key, r.qualifier): r.value for r in merged.collect()}
    assert got[("rk1", "c1")] == "new" and got[("rk1", "c2")] == "x"
    again = cl.upsert(merged, puts)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    with pytest.raises(ValueError):
        upsert_job(base, puts, base)

    rows = cl.scan_rows(cells).orderBy("position").collect()
    assert [(r.row_key, r.position) for r in rows] == [("rk1", 1), ("rk10", 2), ("rk2", 3)]
    assert rows[0].cells == {"f1:c1": "张三", "f1:c2": "x"}
    assert sorted(r.row_key for r in cl.range_scan(cells, "rk1", "rk2").select("row_key").distinct().collect()) == ["rk1", "rk10"]
    assert sorted(r.row_key for r in cl.column_scan(cells, "f1", "c1").collect()) == ["rk1", "rk10"]

    reqs = spark.createDataFrame(
        [(1, "get", "rk1", "f1", "c1"), (2, "get", "rk1 ", "f1", "c1"), (3, "delete", "rk1", None, None), (4, "delete", "rk1", None, None)],
        "request_id bigint, kind string, row_key string, family string, qualifier string",
    )
    assert [tuple(r) for r in cl.get_cells(cells, reqs).collect()] == [(1, "rk1", "张三")]
    res = delete_job(cells, reqs, os.path.join(scratch, "deleted"))
    assert sorted(r.row_key for r in res.result.collect()) == ["rk10", "rk2"]


def test_range_scan_pushes_filter_to_snapshot(spark, scratch):
    path = os.path.join(scratch, "snap")
    cl.write_snapshot(cell_table(spark), path)
    plan = cl.range_scan(spark.read.parquet(path), "rk1", "rk2")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(row_key), GreaterThanOrEqual(row_key,rk1), LessThan(row_key,rk2)]" in plan


def test_latest_cell_tie_goes_to_greatest_value(spark):
    puts = spark.createDataFrame(
        [("k", "cf", "q", "a", 5), ("k", "cf", "q", "b", 5), ("k", "cf", "q", "z", 4), ("k", "cf", "q", "", 5)],
        "row_key string, family string, qualifier string, value string, version bigint",
    )
    assert [tuple(r) for r in cl.latest_cells(puts).collect()] == [("k", "cf", "q", "b", 5)]


def test_row_key_collisions_use_more_partitions_for_a_longer_log(spark, monkeypatch):
    monkeypatch.setattr(tr, "LINES_PER_PARTITION", 2)
    found = tr.row_key_collisions(log_df(spark, LOG * 10))
    assert found.rdd.getNumPartitions() == 15
    assert sorted(map(tuple, found.collect())) == [
        ("13800000001:20240101000007", 20, 1704067207100, 1704067207900),
        ("84000005:20240101000100", 10, 1704067260000, 1704067260000),
    ]
