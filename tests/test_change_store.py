"""A stored table built from small changes: replays, restarts and compaction."""

from __future__ import annotations

import os

from tallyline.operators.text import merge_partial_counts
from tallyline.streaming.jobs import COUNT_SCHEMA
from tallyline.streaming.snapshots import ChangeStore


def _store(spark, root):
    return ChangeStore(spark, root, COUNT_SCHEMA, merge_partial_counts, compact_every=3)


def test_changes_add_up_through_replays_and_restarts(spark, scratch):
    store = _store(spark, scratch)
    assert store.latest().count() == 0
    for batch in range(8):
        if batch in (3, 5):
            store = _store(spark, scratch)
        for _ in range(2 if batch in (2, 3, 5) else 1):
            store.publish(spark.createDataFrame([("a", 1), (f"w{batch}", 2)], COUNT_SCHEMA), batch)
        assert {r.word: r.n for r in store.latest().collect()} == {"a": batch + 1} | {f"w{b}": 2 for b in range(batch + 1)}


def test_a_batch_writes_only_its_changes_and_old_folders_go(spark, scratch):
    store = _store(spark, scratch)
    store.publish(spark.createDataFrame([(str(i), 1) for i in range(100)], COUNT_SCHEMA), 0)
    store.publish(spark.createDataFrame([("0", 1)], COUNT_SCHEMA), 1)
    assert spark.read.parquet(f"{scratch}/changes-{1:012d}").count() == 1
    for batch in range(2, 9):
        store.publish(spark.createDataFrame([("0", 1)], COUNT_SCHEMA), batch)
    left = {name for name in os.listdir(scratch) if not name.startswith("state")}
    assert f"changes-{0:012d}" not in left and f"base-{2:012d}" not in left
    assert {r.word: r.n for r in store.latest().collect()}["0"] == 9
