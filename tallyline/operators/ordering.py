"""Sorts that number their output: global and per-group positions.

``row_number()`` over a window without ``partitionBy`` runs in one task, and
one partitioned by a skewed group key sends the whole hot group to one task.
Positions here come from a range-partitioned sort instead:

1. ``orderBy`` range-partitions on the full sort key (a hot group is split
   across many tasks, since the range bounds include the ordering columns),
   then a row id ``(partition << 33) + index`` is attached and the sorted rows
   are checkpointed so every later pass sees the same order;
2. per-partition counts (one row per partition, a proven bound) are
   prefix-summed and broadcast back;
3. for per-group positions, rows are ranked inside each partition's runs of
   equal groups (Arrow batches, no shuffle) and a group that continues from an
   earlier partition adds that partition's count; the carry table holds at
   most two rows per partition.

The result keeps the sorted partitioning, so writing it gives part files in
position order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.session import checkpoint, checkpoint_small

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_spread(df: DataFrame, origin: Sequence[str]) -> DataFrame:
    """Add ``_spread``, a hash of where a row came from.

    As the last sort column it lets a range partitioning cut between equal
    rows; without it all copies of one value land in one task.
    """
    return df.withColumn("_spread", F.xxhash64(*origin))


def sorted_with_ids(df: DataFrame, sort: Sequence[Column]) -> DataFrame:
    """Stored rows in the order of ``sort``, with their task ``_pid`` and their place ``_local`` in it."""
    spread = ["_spread"] if "_spread" in df.columns else []
    s = df.orderBy(*sort, *spread).drop("_spread").withColumn("_rid", F.monotonically_increasing_id())
    s = checkpoint(s)
    return s.withColumn("_pid", F.shiftright("_rid", _LOCAL_BITS)).withColumn("_local", F.col("_rid").bitwiseAND(F.lit(_LOCAL_MASK)))


def number_in_order(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Sort by ``order`` and add the 1-based global ``position`` of every row.

    Ties take consecutive positions in arbitrary order; where a few values hold
    many rows, add :func:`with_spread` first.
    """
    s = sorted_with_ids(df, [_as_col(o) for o in order])
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the window runs in one task over a bounded table.
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    base = checkpoint_small(counts.select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base")))
    out = s.join(F.broadcast(base), "_pid").withColumn(name, (F.col("_local") + F.col("_base") + 1).cast("bigint"))
    return out.drop("_rid", "_pid", "_local", "_base")


def _differs(column: pa.Array, before: pa.Array) -> np.ndarray:
    """Where two columns hold different values; NULLs are equal to each other only."""
    both = pc.and_(column.is_null(), before.is_null())
    return pc.if_else(both, False, pc.fill_null(pc.not_equal(column, before), True)).to_numpy(zero_copy_only=False)


def _rank_runs(groups: Sequence[str]):
    keys = ["_pid", *groups]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, carry = None, 0
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            # Arrow columns keep every digit of a 64-bit integer.
            new = np.zeros(n, bool)
            for name in keys:
                column = batch.column(name)
                new |= _differs(column, pa.concat_arrays([column[:1] if last is None else last.column(name), column[: n - 1]]))
            new[0] |= last is None
            at = np.arange(n)
            ranks = at - np.maximum.accumulate(np.where(new, at, -carry))
            last, carry = batch.slice(n - 1), int(ranks[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ranks, pa.int64())], names=[*batch.schema.names, "_grank"])

    return rank


def number_in_groups(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    name: str = "position",
) -> DataFrame:
    """Sort by ``groups`` then ``order``; ``position`` is the 1-based rank within each group.

    Equal values take consecutive positions.  Groups are stored together and
    in position order.  Where a few pairs hold many rows, add
    :func:`with_spread` first.
    """
    s = sorted_with_ids(df, [F.col(g) for g in groups] + [_as_col(o) for o in order])
    schema = T.StructType(s.schema.fields + [T.StructField("_grank", T.LongType())])
    # The sorted rows are stored, so ranking them once more costs less than storing them again.
    ranked = s.mapInArrow(_rank_runs(list(groups)), schema)

    key = F.struct(*[F.col(g) for g in groups])
    per_part = ranked.groupBy("_pid").agg(
        F.min_by(key, "_local").alias("_first"),
        F.max_by(key, "_local").alias("_last"),
        F.count_if(F.col("_grank") == F.col("_local")).alias("_first_n"),
        (F.max_by("_grank", "_local") + 1).alias("_last_n"),
    )
    # At most two rows per partition: its first group and, if different, its last.
    entries = per_part.select(
        "_pid",
        F.explode(
            F.array(
                F.struct(F.col("_first").alias("g"), F.col("_first_n").alias("n"), F.lit(True).alias("is_first")),
                F.when(
                    F.col("_first") != F.col("_last"),
                    F.struct(F.col("_last").alias("g"), F.col("_last_n").alias("n"), F.lit(False).alias("is_first")),
                ),
            )
        ).alias("e"),
    ).filter(F.col("e").isNotNull())
    earlier = Window.partitionBy("e.g").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    bases = entries.select(
        "_pid",
        F.col("e.g").alias("_g"),
        F.col("e.is_first").alias("_is_first"),
        F.coalesce(F.sum("e.n").over(earlier), F.lit(0)).alias("_base"),
    ).filter(F.col("_is_first")).select("_pid", "_g", "_base")
    bases = checkpoint_small(bases)

    joined = ranked.join(F.broadcast(bases), "_pid", "left")
    carry = F.when(key == F.col("_g"), F.col("_base")).otherwise(F.lit(0))
    out = joined.withColumn(name, (F.col("_grank") + F.coalesce(carry, F.lit(0)) + 1).cast("bigint"))
    return out.drop("_rid", "_pid", "_local", "_grank", "_g", "_base")
