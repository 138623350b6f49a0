"""A keyed cell table kept as Parquet snapshots.

Cells are ``(row_key, family, qualifier, value, version)``.  The table holds
one current cell per ``(row_key, family, qualifier)``: the put with the
highest version, ties going to the greatest value in UTF-8 byte order.  That
rule is a ``max`` over ``struct(version, value)``, an algebraic aggregate, so
puts are pre-reduced in every task and repeated or replayed puts change
nothing (applying the same puts twice is a no-op).

Updates and deletes produce a new snapshot; it is written to a new location
and never over the one being read.  Snapshots are range-partitioned and
sorted by row key so range scans read few files and row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.asof import join_as_of
from tallyline.operators.ordering import number_in_groups, number_in_order
from tallyline.operators.traffic import rejected_time, row_key, timed_records
from tallyline.session import checkpoint_small

CELL_KEY = ("row_key", "family", "qualifier")
CELL_COLUMNS = ("row_key", "family", "qualifier", "value", "version")
IMPORT_FAMILY = "cf"
IMPORT_COUNTER = ("BatchImport", "ErrorFormat")


def latest_cells(puts: DataFrame) -> DataFrame:
    """Reduce puts to one current cell per key: highest version, then greatest value."""
    best = F.max(F.struct("version", "value")).alias("best")
    return puts.groupBy(*CELL_KEY).agg(best).select(*CELL_KEY, "best.value", "best.version")


def upsert(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Insert or replace cells; cells no put touches survive unchanged."""
    return latest_cells(cells.select(*CELL_COLUMNS).unionByName(puts.select(*CELL_COLUMNS)))


def import_puts(lines: DataFrame) -> DataFrame:
    """Puts of the traffic-log import: ``cf:date`` (raw field 0) and ``cf:phonenum`` per valid line.

    Both carry the line's report time as version, under the row key
    ``subscriber:yyyyMMddHHmmss`` (UTC).
    """
    t = timed_records(lines).withColumn("row_key", row_key("subscriber", "report_ms"))
    cells = F.array(
        F.struct(F.lit("date").alias("qualifier"), F.col("raw_time").alias("value")),
        F.struct(F.lit("phonenum").alias("qualifier"), F.col("subscriber").alias("value")),
    )
    return t.select(
        "row_key",
        F.lit(IMPORT_FAMILY).alias("family"),
        F.inline(cells),
        F.col("report_ms").alias("version"),
    ).select(*CELL_COLUMNS)


def bulk_import(lines: DataFrame) -> DataFrame:
    """The cell table loaded from a traffic log (see :func:`import_puts`)."""
    return latest_cells(import_puts(lines))


def import_rejects(lines: DataFrame) -> DataFrame:
    """Lines the import rejects: too few fields or a bad timestamp."""
    return rejected_time(lines)


def get_cells(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """For each get request, the requested cell's value: ``(request_id, row_key, value)``.

    Keys compare exactly; a request without such a cell gives no row.
    """
    gets = requests.filter(F.col("kind") == "get").select("request_id", *CELL_KEY)
    return gets.join(cells.select(*CELL_KEY, "value"), list(CELL_KEY), "inner").select("request_id", "row_key", "value")


def delete_rows(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Remove every cell of each row named by a delete request (anti join on ``row_key``)."""
    deletes = requests.filter(F.col("kind") == "delete").select("row_key").distinct()
    return cells.join(deletes, "row_key", "left_anti")


def range_scan(cells: DataFrame, start: str, stop: str, predicate=None) -> DataFrame:
    """Cells with ``start <= row_key < stop`` (UTF-8 byte order), optionally filtered further.

    On a snapshot sorted by row key the bounds prune files and row groups.
    """
    out = cells.filter((F.col("row_key") >= F.lit(start)) & (F.col("row_key") < F.lit(stop)))
    return out.filter(predicate) if predicate is not None else out


def column_scan(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """``(row_key, value)`` of one column; rows without it are skipped."""
    return cells.filter((F.col("family") == family) & (F.col("qualifier") == qualifier)).select("row_key", "value")


def scan_rows(cells: DataFrame) -> DataFrame:
    """Every row with all its cells as a map ``family:qualifier -> value``, numbered by row key."""
    entry = F.struct(F.concat_ws(":", "family", "qualifier").alias("k"), F.col("value").alias("v"))
    rows = cells.groupBy("row_key").agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("cells"))
    return number_in_order(rows, ["row_key"]).select("row_key", "cells", "position")


def write_snapshot(cells: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write a snapshot clustered by row key: range-partitioned, sorted inside each file.

    ``path`` must be a new location: the caller never overwrites the snapshot
    it is reading from.
    """
    n = partitions or cells.sparkSession.conf.get("spark.sql.shuffle.partitions")
    out = cells.select(*CELL_COLUMNS).repartitionByRange(int(n), "row_key").sortWithinPartitions(*CELL_KEY)
    out.write.mode("errorifexists").parquet(path)


def version_history(puts: DataFrame) -> DataFrame:
    """Every version of each cell, newest first: ``(row_key, family, qualifier, position, version, value)``.

    Exact repeats count once; equal versions are ordered by greatest value in
    UTF-8 byte order, so position 1 is the current cell.
    """
    rows = puts.select("row_key", "family", "qualifier", "version", "value").distinct()
    # As text, NULL keys and versions pass the numbering unchanged.
    rows = rows.withColumns({"_cell": F.to_json(F.struct(*CELL_KEY)), "version": F.col("version").cast("string")})
    numbered = number_in_groups(rows, ["_cell"], [F.desc(F.col("version").cast("bigint")), F.desc("value")])
    return numbered.select(*CELL_KEY, "position", F.col("version").cast("bigint").alias("version"), "value")


def status_as_of(lines: DataFrame, puts: DataFrame, family: str = IMPORT_FAMILY, qualifier: str = "status") -> DataFrame:
    """``(source_file, line_no, subscriber, report_ms, version, status)``: each line with its subscriber's status at that time.

    A put belongs to the subscriber named before the last colon of its row key
    and holds from its version on.
    """
    asked = timed_records(lines).select("source_file", "line_no", "subscriber", "report_ms")
    owner = F.regexp_extract("row_key", r"(?s)\A(.*):", 1).alias("subscriber")
    column = puts.filter((F.col("family") == family) & (F.col("qualifier") == qualifier) & F.col("row_key").contains(":"))
    statuses = column.select(owner, "version", F.col("value").alias("status"))
    return join_as_of(asked, statuses, "subscriber", "report_ms", "version", ("version", "status"), ("source_file", "line_no"))


def changed_cells(old: DataFrame, new: DataFrame, buckets: int = 1 << 20) -> DataFrame:
    """Cells that differ between two snapshots: ``(row_key, family, qualifier, change, old_value, new_value)``.

    ``change`` is ``added``, ``removed`` or ``changed``; a newer version of the
    same value is no change.  Both snapshots are first reduced to two
    fingerprints per bucket of rows.  Only buckets that differ are exchanged
    and compared cell by cell, so two snapshots that are nearly equal cost
    little more than reading them.
    """
    place = F.pmod(F.xxhash64("row_key"), F.lit(buckets)).cast("int").alias("bucket")
    columns = [*CELL_KEY, "value"]
    # Cells of a snapshot are distinct, so no two of them cancel out.
    prints = [F.bit_xor(F.xxhash64(F.lit(seed), *columns)).alias(f"print_{seed}") for seed in (1, 2)]
    digests = old.groupBy(place).agg(*prints).unionByName(new.groupBy(place).agg(*prints))
    same = digests.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), *[F.count_distinct(f"print_{seed}").alias(f"n_{seed}") for seed in (1, 2)])
    # One number per bucket at most.
    differ = F.broadcast(checkpoint_small(same.filter("n < 2 OR n_1 > 1 OR n_2 > 1").select("bucket")))
    side = lambda cells, name: cells.select(place, *CELL_KEY, F.struct("value").alias(name)).join(differ, "bucket", "left_semi").drop("bucket")
    both = side(old, "old").join(side(new, "new"), list(CELL_KEY), "full_outer")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    values = [F.col(f"{name}.value").alias(f"{name}_value") for name in ("old", "new")]
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select(*CELL_KEY, change.alias("change"), *values)
