"""Usage reports, joins by time and snapshot comparison against plain Python on small rows."""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyline.operators import usage
from tallyline.operators.asof import join_as_of
from tallyline.operators.cells import CELL_COLUMNS, changed_cells
from tallyline.plans import traffic

LINES = "source_file string, line_no long, line string"
DAY = 86_400_000


def _lines(spark, rows):
    """Rows ``(gateway, ms, subscriber, host, up, down)`` as log lines."""
    lines = [(f"{g}/f", i, "\t".join([str(ms), s, "", "", host, "", "1", "1", str(up), str(down)])) for i, (g, ms, s, host, up, down) in enumerate(rows)]
    return spark.createDataFrame(lines, LINES)


def test_allowance_is_passed_at_the_first_moment_above_it(spark):
    rows = [("g", 5, "a", "h", 60, 0), ("g", 5, "a", "h", 40, 0), ("g", 60_000, "a", "h", 0, 1), ("g", 60_001, "a", "h", -5, 0), ("g", 90_000, "a", "h", 5, 0)]
    rows += [("g", DAY + 1, "a", "h", 100, 0), ("g", -1, "a", "h", 100, 1), ("g", 7, "b", "h", 101, -1)]
    lines = _lines(spark, rows)
    got = usage.daily_allowance_exceeded(lines.unionByName(lines), allowance=100)
    assert sorted(map(tuple, got.collect())) == [("a", -1, -1, 101), ("a", 0, 60_000, 101)]


def test_most_open_sessions_in_every_hour(spark):
    half = 1_800_000
    long = [("g", i * half, "a", "h", 1, 1) for i in range(8)]  # open without a pause for three and a half hours
    rows = long + [("g", 10, "b", "h", 1, 1), ("g", 11, "c", "h", 1, 1), ("g", 2 * half, "d", "h", 1, 1), ("x", -1, "a", "h", 1, 1)]
    got = {(r.gateway, r.epoch_hour): r.peak_sessions for r in usage.gateway_peak_sessions(_lines(spark, rows)).collect()}
    assert got == {("g", 0): 2, ("g", 1): 2, ("g", 2): 1, ("g", 3): 1, ("x", -1): 1}


def test_subscribers_that_come_back(spark):
    rows = [("g", day * DAY, s, "h", 1, 1) for s, days in (("a", (0, 2)), ("b", (0, 0)), ("", (-1, 0))) for day in days]
    got = sorted(map(tuple, usage.subscriber_retention(_lines(spark, rows)).collect()))
    assert got == [(-1, 0, 1), (-1, 1, 1), (0, 0, 2), (0, 2, 1)]


def _within(payloads, value, rank, error=0.01):
    n = len(payloads)
    return value in payloads and sum(p < value for p in payloads) <= (rank + error) * n and sum(p <= value for p in payloads) >= (rank - error) * n


def test_quantiles_keep_their_error_for_small_hosts(spark):
    rng = random.Random(5)
    rows = [("g", 0, "s", f"h{i % 9}" if i % 3 else "Hot", rng.randint(-50, 50), rng.choice([0, 7, 2**40])) for i in range(3000)]
    payloads = defaultdict(list)
    for *_, host, up, down in rows:
        payloads[host.lower()].append(up + down)
    got = usage.host_payload_quantiles(_lines(spark, rows)).collect()
    assert {r.host: r.n for r in got} == {h: len(p) for h, p in payloads.items()}
    assert all(_within(payloads[r.host], r.p50, 0.5) and _within(payloads[r.host], r.p95, 0.95) for r in got)


def test_quantiles_keep_their_error_on_the_log(spark, sf001):
    payload = (F.element_at("p", 9).cast("bigint") + F.element_at("p", 10).cast("bigint")).alias("payload")
    valid = traffic.project_delimited(spark, sf001).select("source_file", "line_no").distinct()
    log = spark.read.parquet(f"{sf001}/access_log.parquet").join(valid, ["source_file", "line_no"])
    split = log.select(F.split(F.regexp_replace("line", r"\r\z", ""), "\t", -1).alias("p"))
    payloads = {r.host: r.all for r in split.select(F.lower(F.element_at("p", 5)).alias("host"), payload).groupBy("host").agg(F.collect_list("payload").alias("all")).collect()}
    got = traffic.host_payload_quantiles(spark, sf001).collect()
    assert {r.host: r.n for r in got} == {h: len(p) for h, p in payloads.items()}
    assert all(_within(payloads[r.host], r.p50, 0.5) and _within(payloads[r.host], r.p95, 0.95) for r in got)


def _host_sets(baskets, needed):
    counts = Counter(s for hosts in baskets for n in range(2, len(hosts) + 1) for s in combinations(sorted(hosts), n))
    return {s: n for s, n in counts.items() if n >= needed}


@pytest.mark.parametrize("percent", [1, 20, 70])
def test_host_sets_match_all_combinations(spark, percent):
    rng = random.Random(3)
    rows = [("g", rng.randint(-1, 2) * DAY, f"s{rng.randint(0, 20)}", rng.choice(["a", "B", "b", "c", "d", "e", "f", ""]), 1, 1) for _ in range(400)]
    baskets = defaultdict(set)
    for _, ms, s, host, *_ in rows:
        if host:
            baskets[s, ms // DAY].add(host.lower())
    got = {tuple(r.hosts): r.baskets for r in usage.frequent_host_sets(_lines(spark, rows), least=10, percent=percent).collect()}
    assert got == _host_sets(baskets.values(), max(10, -(-len(baskets) * percent // 100)))


def test_no_hosts_no_sets(spark):
    assert usage.frequent_host_sets(_lines(spark, [("g", 0, "s", "", 1, 1)])).count() == 0
    assert usage.frequent_host_sets(spark.createDataFrame([], LINES)).count() == 0


@pytest.mark.parametrize("batch", [7, 10_000])
def test_values_in_force_are_carried_over_tasks(spark, with_settings, batch):
    rng = random.Random(1)
    values = [("hot", i * 1000, f"v{i}", None) for i in (0, 1, 5)] + [("hot", 5000, "v4", None), ("é", -5, "", 1), (None, 0, "x", 1), ("late", 10**9, "z", 1)]
    rows = [("hot" if i % 10 else rng.choice(["é", "late", "none", None]), rng.choice([rng.randint(-100, 9000), None if i % 50 == 0 else 5000]), i) for i in range(4000)]
    # Without these, few rows would end up in one task.
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch), "spark.sql.adaptive.enabled": "false"})
    asked = spark.createDataFrame(rows, "k string, at long, id long")
    known = spark.createDataFrame(values, "k string, since long, v string, extra int")
    found = join_as_of(asked, known, "k", "at", "since", ("v", "extra"), ("id",)).withColumn("task", F.spark_partition_id()).collect()
    got = {r.id: (r.k, r.at, r.v, r.extra) for r in found}
    assert len({r.task for r in found if r.k == "hot" and r.at is not None}) > 1

    def held(k, at):
        known = sorted((s, v, e or 0, e) for key, s, v, e in values if key == k and k is not None)
        i = bisect_right([x[0] for x in known], at) if at is not None else 0
        return (known[i - 1][1], known[i - 1][3]) if i else (None, None)

    assert got == {i: (k, at, *held(k, at)) for k, at, i in rows}


def _snapshot(spark, cells):
    return spark.createDataFrame([(*k, v, 1) for k, v in cells.items()], "row_key string, family string, qualifier string, value string, version long").select(*CELL_COLUMNS)


@pytest.mark.parametrize("buckets", [1, 3, 1 << 20])
def test_changes_turn_the_old_snapshot_into_the_new(spark, buckets):
    rng = random.Random(2)
    make = lambda: {(f"r{rng.randint(0, 30)}", "cf", rng.choice("abc")): rng.choice(["", "x", "é"]) for _ in range(60)}
    old, new = make(), make()
    changes = changed_cells(_snapshot(spark, old), _snapshot(spark, new), buckets).collect()
    applied = dict(old)
    for r in changes:
        key = (r.row_key, r.family, r.qualifier)
        assert (r.old_value, r.new_value) == (old.get(key), new.get(key))
        assert r.change == ("added" if key not in old else "removed" if key not in new else "changed")
        applied.pop(key, None) if r.change == "removed" else applied.update({key: r.new_value})
    assert applied == new
    assert len(changes) == len({k for k in old.keys() | new.keys() if old.get(k) != new.get(k)})
    assert changed_cells(_snapshot(spark, old), _snapshot(spark, old), buckets).count() == 0
