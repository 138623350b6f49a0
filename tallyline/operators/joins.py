"""Equi-joins of an id/name roster with an id/value score file.

Both sides come from line files.  Roster lines split at the first TAB (the
name is the verbatim rest); score lines need exactly two fields.  Ids and
values must be strict 64-bit integers; other lines are quarantined.  The
join is a SQL inner join: repeated ids multiply, unmatched ids vanish and
NULL ids never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.lines import clean_line, is_strict_long

# Largest roster (rows) that may be broadcast to every task.
MAX_BROADCAST_ROWS = 5_000_000
# Largest roster payload (bytes of id and name text) that may be broadcast.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def _names_parts(lines: DataFrame):
    text = clean_line("line", bom=False)
    return F.split(text, "\t", 2)


def parse_names(lines: DataFrame) -> DataFrame:
    """Valid roster lines as ``(source_file, id, name)``."""
    parts = _names_parts(lines)
    ok = (F.size(parts) == 2) & is_strict_long(F.get(parts, 0))
    return lines.filter(ok).select("source_file", F.get(parts, 0).try_cast("bigint").alias("id"), F.get(parts, 1).alias("name"))


def rejected_names(lines: DataFrame) -> DataFrame:
    parts = _names_parts(lines)
    ok = (F.size(parts) == 2) & is_strict_long(F.get(parts, 0))
    return lines.filter(~F.coalesce(ok, F.lit(False))).select("source_file", "line_no", "line")


def _values_parts(lines: DataFrame):
    return F.split(clean_line("line", bom=False), "\t", -1)


def _values_ok(parts):
    return F.coalesce((F.size(parts) == 2) & is_strict_long(F.get(parts, 0)) & is_strict_long(F.get(parts, 1)), F.lit(False))


def parse_values(lines: DataFrame) -> DataFrame:
    """Valid score lines as ``(source_file, id, value)``."""
    parts = _values_parts(lines)
    return lines.filter(_values_ok(parts)).select(
        "source_file",
        F.get(parts, 0).try_cast("bigint").alias("id"),
        F.get(parts, 1).try_cast("bigint").alias("value"),
    )


def rejected_values(lines: DataFrame) -> DataFrame:
    parts = _values_parts(lines)
    return lines.filter(~_values_ok(parts)).select("source_file", "line_no", "line")


def join_shuffle(names: DataFrame, values: DataFrame) -> DataFrame:
    """Reduce-side join: both tagged sides are shuffled on ``id`` and merged sorted.

    Each record keeps its source file as its tag.  The sort-merge hint forces
    the shuffle join even for a small roster; AQE's skew handling splits a hot
    id's partition across tasks.
    """
    left = names.select(F.col("source_file").alias("name_file"), "id", "name")
    right = values.select(F.col("source_file").alias("value_file"), "id", "value")
    return left.hint("merge").join(right, "id", "inner").select("name", "value")


def roster_fits_broadcast(names: DataFrame) -> bool:
    """Check the roster's row count and text size before broadcasting it."""
    row = names.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("name") + 8).alias("b")).first()
    return row["n"] <= MAX_BROADCAST_ROWS and (row["b"] or 0) <= MAX_BROADCAST_BYTES


def join_broadcast(names: DataFrame, values: DataFrame, checked: bool | None = None) -> DataFrame:
    """Map-side join: the roster is held in memory on every task; the scores are not shuffled.

    The roster's size is measured first; beyond the bounds the join falls
    back to a shuffle join with the same result.
    """
    fits = roster_fits_broadcast(names) if checked is None else checked
    small = names.select("id", "name")
    small = F.broadcast(small) if fits else small
    return values.select("id", "value").join(small, "id", "inner").select("name", "value")
