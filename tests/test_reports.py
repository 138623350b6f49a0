"""Hourly, host and status reports and the cell history on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyline.operators import traffic as tr
from tallyline.operators.cells import version_history
from tallyline.operators.text import file_word_relevance

LINES = "source_file string, line_no long, line string"


def _lines(spark, *rows):
    lines = [("f", i, "\t".join([str(ms), s, "", "", host, site, "1", "2", "3", "4", *status])) for i, (ms, s, host, site, status) in enumerate(rows)]
    return spark.createDataFrame(lines, LINES)


def test_traffic_reports(spark):
    lines = _lines(
        spark,
        (3_600_000, "a", "EXAMPLE.test", "web", ["200"]),
        (7_199_999, "a", "example.TEST", "", ["200\r"]),
        (-1, "a", "İ", "", [""]),
        ("x", "a", "ΑΣ", "web", []),
    )
    hours = tr.subscriber_hourly_totals(lines).orderBy("epoch_hour").collect()
    assert [(r.subscriber, r.epoch_hour, r.up_packets, r.down_payload) for r in hours] == [("a", -1, 1, 4), ("a", 1, 2, 8)]
    hosts = {r.host: (r.up_payload, r.down_payload) for r in tr.host_traffic_totals(lines).collect()}
    assert hosts == {"example.test": (6, 8), "i̇": (3, 4), "ας": (3, 4)}
    status = {(r.status, r.site_type): r.n for r in tr.status_counts(lines).collect()}
    assert status == {("200", "web"): 1, ("200", ""): 1, ("", ""): 1}


def test_cell_history_is_newest_first(spark):
    rows = [("k", "cf", "q", "old", 1), ("k", "cf", "q", "a", 2), ("k", "cf", "q", "é", 2), ("k", "cf", "q", "a", 2), ("k", "cf", "r", "", 9)]
    got = version_history(spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, version long"))
    assert sorted((r.qualifier, r.position, r.version, r.value) for r in got.collect()) == [("q", 1, 2, "é"), ("q", 2, 2, "a"), ("q", 3, 1, "old"), ("r", 1, 9, "")]


def test_sessions_end_after_half_an_hour_of_silence(spark):
    times = (0, 1_800_000, 3_600_001, -(2**63), 2**63 - 1, 5_000_000)
    lines = _lines(spark, *[(ms, "a", "h", "", []) for ms in times])
    got = tr.subscriber_sessions(lines).orderBy("start_ms").collect()
    assert [(r.start_ms, r.end_ms, r.records, r.up_payload) for r in got] == [
        (-(2**63), -(2**63), 1, 3),
        (0, 1_800_000, 2, 6),
        (3_600_001, 5_000_000, 2, 6),
        (2**63 - 1, 2**63 - 1, 1, 3),
    ]


def test_capacity_leaves_out_the_busiest_fourteen_slots(spark):
    # Slot i of the first day holds i + 1 lines of 7 bytes each; the day before has one line.
    lines = _lines(spark, *[(i * 300_000, "a", "h", "", []) for i in range(20) for _ in range(i + 1)], (-1, "a", "h", "", []))
    got = {r.day: tuple(r)[2:] for r in tr.gateway_p95_traffic(lines).collect()}
    assert got == {0: (7 * 210, 7 * 20, 7 * 6), -1: (7, 7, 0)}


def test_words_of_every_file_have_no_relevance(spark):
    rows = [("a", 1, "\ufeffthe,cat the\r"), ("b", 1, "the"), ("c", 1, "")]
    got = {(r.source_file, r.word): (r.n, r.files, round(r.relevance, 6)) for r in file_word_relevance(spark.createDataFrame(rows[:2], LINES)).collect()}
    assert got == {("a", "the"): (2, 2, 0.0), ("a", "cat"): (1, 1, 0.693147), ("b", "the"): (1, 2, 0.0)}
    assert file_word_relevance(spark.createDataFrame(rows, LINES)).filter("relevance = 0").count() == 0


def test_versions_of_one_busy_cell_are_numbered_in_several_tasks(spark):
    puts = spark.range(20_000).selectExpr("'r' AS row_key", "'f' AS family", "string(NULL) AS qualifier", "'v' AS value", "id AS version")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = version_history(puts).select("position", "version", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len({r.task for r in rows}) > 1
    assert sorted((r.position, r.version) for r in rows) == [(i + 1, 19_999 - i) for i in range(20_000)]
