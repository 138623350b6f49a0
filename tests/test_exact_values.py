"""Values that text readers, clocks and partial sums tend to change must come through as they are."""

from __future__ import annotations

import glob

import pytest

from tallyline.functions.timefmt import utc_compact_time
from tallyline.operators import traffic as tr
from tallyline.operators.custom import group_value_summary
from tallyline.operators.numbers import secondary_sort
from tallyline.plans import text as text_plans
from tallyline.plans import traffic as traffic_plans
from tallyline.sources.files import read_tagged_lines

LINES = "source_file string, line_no long, line string"
# Made up: a carriage return, a line separator and a byte-order mark inside values.
ODD = ("a\rb", "c d", "﻿e", "plain")


def _line(ms, subscriber, up=1):
    return "\t".join([str(ms), subscriber, "", "", "h", "", "1", "1", str(up), "1", "200"])


def test_subscribers_keep_every_character(spark, scratch):
    lines = spark.createDataFrame([("f", i, _line(0, s)) for i, s in enumerate(ODD)], LINES)
    job = traffic_plans.traffic_totals_job(lines, f"{scratch}/out", f"{scratch}/bad")
    assert {r.subscriber for r in job.result.collect()} == set(ODD)


def test_counted_tokens_keep_every_character(spark, scratch):
    rows = [("p/tsv/a.tsv", i, "x\t" + s) for i, s in enumerate(ODD)]
    lines = spark.createDataFrame(rows, LINES)
    counts = text_plans.word_count_tab_job(lines, f"{scratch}/tab").result
    assert {r.word: r.n for r in counts.collect()} == {"x": 4, **dict.fromkeys(ODD, 1)}
    job = text_plans.word_count_with_line_counter_job(lines, f"{scratch}/counted", "plain")
    assert {r.word for r in job.result.collect()} == {"x", *ODD}
    assert list(job.counters.values()) == [1]


def test_only_line_feeds_end_a_tagged_line(spark, scratch):
    with open(f"{scratch}/in.txt", "wb") as f:
        f.write(b"a\rb\r\nc\n")
    assert sorted(r.line for r in read_tagged_lines(spark, f"{scratch}/in.txt").collect()) == ["a\rb", "c"]


@pytest.mark.parametrize("order", [(2**63 - 1, 1, -1), (2**63 - 1, -1, 1), (1, 2**63 - 1, -1)])
def test_totals_do_not_depend_on_row_order(spark, order):
    lines = spark.createDataFrame([("f", i, _line(0, "s", up)) for i, up in enumerate(order)], LINES)
    assert tr.traffic_totals(lines.coalesce(1)).first().up_payload == 2**63 - 1


def test_a_total_outside_the_range_still_fails(spark):
    lines = spark.createDataFrame([("f", i, _line(0, "s", up)) for i, up in enumerate((2**63 - 1, 1))], LINES)
    with pytest.raises(Exception, match="leaves the 64-bit range"):
        tr.traffic_totals(lines).collect()


def test_every_instant_has_a_compact_time(spark):
    cases = {
        0: "19700101000000",
        -1: "19691231235959",
        1_740_787_199_999: "20250228235959",
        253_402_300_799_999: "99991231235959",
        253_402_300_800_000: "100000101000000",
        -62_135_596_800_000: "00010101000000",
        -62_135_596_800_001: "00001231235959",
        2**63 - 1: "2922789940817071255",
        -(2**63): "-2922750550516164704",
    }
    rows = spark.createDataFrame([(k,) for k in cases], "ms long").select("ms", utc_compact_time("ms").alias("t")).collect()
    assert {r.ms: r.t for r in rows} == cases


def test_lines_after_year_9999_are_kept(spark):
    lines = spark.createDataFrame([("f", 1, _line(253_402_300_800_000, "s"))], LINES)
    assert tr.subscriber_first_last_seen(lines).first().first_ms == 253_402_300_800_000
    assert tr.rejected_time(lines).count() == 0
    assert tr.derive_row_keys(lines).first().row_key == "s:100000101000000"


def test_bucket_files_are_in_position_order(spark, scratch):
    lines = spark.createDataFrame([("f", i, _line(0, f"{i * 7919 % 5000:0{11 if i % 2 else 8}d}")) for i in range(5000)], LINES)
    traffic_plans.traffic_totals_partitioned_job(lines, f"{scratch}/out", f"{scratch}/bad")
    for path in glob.glob(f"{scratch}/out/bucket=*/*.parquet"):
        positions = [r.position for r in spark.read.parquet(path).coalesce(1).collect()]
        assert positions == sorted(positions)


def test_a_carriage_return_inside_a_line_keeps_the_mark_after_it(spark, scratch):
    with open(f"{scratch}/in.txt", "wb") as f:
        f.write("a\r﻿b\r\n﻿c\n".encode())
    counts = text_plans.word_count_cli_job(spark, [f"{scratch}/in.txt"], f"{scratch}/out").result
    assert {r.word: r.n for r in counts.collect()} == {"a": 1, "﻿b": 1, "c": 1}


# Neighbours above 2^53 that are equal as floating-point numbers.
CLOSE = (2**53, 2**53 + 1, 2**63 - 2, 2**63 - 1, -(2**63), -(2**63) + 1)


@pytest.mark.parametrize("batch", [1, 3, 10_000])
def test_close_integers_are_told_apart_in_groups(spark, with_settings, batch):
    pairs = spark.createDataFrame([("f", i, a, b) for a in CLOSE for b in CLOSE for i in range(2)], "source_file string, line_no long, a long, b long")
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch), "spark.sql.adaptive.enabled": "false"})
    ranked = secondary_sort(pairs).collect()
    reduced = group_value_summary(pairs, ("source_file", "line_no")).collect()
    want = [(a, b, 2 * i + k) for a in CLOSE for i, b in enumerate(sorted(CLOSE)) for k in (1, 2)]
    assert sorted((r.a, r.b, r.position) for r in ranked) == sorted(want)
    assert sorted(map(tuple, reduced)) == sorted((a, 12, -(2**63), 2**63 - 1, 6) for a in CLOSE)
