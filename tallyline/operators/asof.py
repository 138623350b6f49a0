"""Joins each row with the value that was in force at its time.

A window per key would put a busy key into one task.  Here both sides are
sorted together by key and time over all tasks; a value is carried forward
inside a task, and one row per task tells the next ones what was in force at
its end.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.operators.ordering import sorted_with_ids, with_spread
from tallyline.session import checkpoint_small


def _carry_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``_held``, the last value of the same key, and ``_open`` where the task has seen none of its first key."""
    key, held, open_ = None, None, True
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        keys, values = batch.column("_key"), batch.column("_value")
        if key is None:
            key, held = keys[:1], pa.nulls(1, values.type)
        new = pc.not_equal(keys, pa.concat_arrays([key, keys[: n - 1]])).to_numpy(zero_copy_only=False)
        is_value = batch.column("_is_value").to_numpy(zero_copy_only=False)
        # The last place where something changed: a value, or a new key that has none yet.
        place = np.maximum.accumulate(np.where(is_value | new, np.arange(n), -1))
        source = np.where(place < 0, n, np.where(is_value[place], place, n + 1))
        known = pa.concat_arrays([values, held, pa.nulls(1, values.type)])
        result = known.take(pa.array(source))
        opened = (place < 0) & open_
        yield pa.RecordBatch.from_arrays([*batch.columns, result, pa.array(opened)], names=[*batch.schema.names, "_held", "_open"])
        key, held, open_ = keys[n - 1 :], result[n - 1 :], bool(opened[-1])


def join_as_of(rows: DataFrame, values: DataFrame, key: str, time: str, since: str, take: Sequence[str], origin: Sequence[str]) -> DataFrame:
    """``rows`` with the columns ``take`` of the value in force: the latest of its ``key`` with ``since <= time``.

    ``values`` holds ``key``, ``since`` and ``take``; among values of one key
    and instant the greatest counts, compared by ``take`` from left to right.
    Columns are NULL where no value is in force, also for a NULL key or time.
    All rows are kept.  ``take`` must differ from the columns of ``rows``;
    ``origin`` names columns of ``rows`` that tell equal rows apart.
    """
    kept = F.struct(*[F.col(c) for c in rows.columns]).alias("_row")
    row_type = rows.select(kept).schema["_row"].dataType
    value_type = T.StructType([values.schema[c] for c in take])
    none = lambda kind: F.lit(None).cast(kind)
    matchable = F.col(key).isNotNull() & F.col(time).isNotNull()

    latest = values.select(F.col(key).alias("_key"), F.col(since).alias("_time"), F.struct(*take).alias("_value"))
    latest = latest.filter("_key IS NOT NULL AND _time IS NOT NULL").groupBy("_key", "_time").agg(F.max("_value").alias("_value"))
    known = latest.select("_key", "_time", F.lit(True).alias("_is_value"), "_value", none(row_type).alias("_row"), F.lit(0).cast("bigint").alias("_spread"))
    asked = with_spread(rows.filter(matchable), origin)
    asked = asked.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(False).alias("_is_value"), none(value_type).alias("_value"), kept, "_spread")
    both = known.unionByName(asked)
    # A value holds from its own instant on, so it comes before the rows of that instant.
    s = sorted_with_ids(both, [F.col("_key"), F.col("_time"), F.col("_is_value").desc()])

    ends = s.groupBy("_pid").agg(
        F.min_by("_key", "_local").alias("first_key"),
        F.max_by("_key", "_local").alias("last_key"),
        F.max_by(F.struct("_key", "_value"), F.when(F.col("_is_value"), F.col("_local"))).alias("last"),
    )
    left_over = F.when(F.col("last._key") == F.col("last_key"), F.col("last._value"))
    marks = ends.select("_pid", F.col("last_key").alias("k"), left_over.alias("v"), F.lit(False).alias("asks")).unionByName(
        ends.select("_pid", F.col("first_key").alias("k"), none(value_type).alias("v"), F.lit(True).alias("asks"))
    )
    # One row per task and side, so the window runs over a bounded table.
    earlier = Window.partitionBy("k").orderBy("_pid", F.desc("asks")).rowsBetween(Window.unboundedPreceding, -1)
    carried = marks.select("_pid", "asks", F.last("v", ignorenulls=True).over(earlier).alias("_carried")).filter("asks").drop("asks")
    carried = checkpoint_small(carried.filter("_carried IS NOT NULL"))

    schema = T.StructType([*s.schema.fields, T.StructField("_held", value_type), T.StructField("_open", T.BooleanType())])
    filled = s.mapInArrow(_carry_forward, schema).filter("NOT _is_value").join(F.broadcast(carried), "_pid", "left")
    found = F.when(F.col("_open"), F.col("_carried")).otherwise(F.col("_held"))
    out = filled.select("_row", found.alias("_found"))
    without = rows.filter(~matchable).select(kept, none(value_type).alias("_found"))
    return out.unionByName(without).select("_row.*", *[F.col("_found")[c].alias(c) for c in take])
