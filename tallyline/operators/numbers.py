"""Integer-pair and triple files: parsing, group extremes and sorts.

Lines are ``a TAB b`` or ``a TAB b TAB c``; a line is valid when it has
enough fields and each used field is a strict 64-bit integer (no blanks,
decimals, full-width digits or leading spaces).  Invalid lines are
quarantined with their origin rather than silently dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.lines import clean_line, fields, is_strict_long, strict_long
from tallyline.functions.sums import checked_sum
from tallyline.operators.ordering import number_in_groups, number_in_order, with_spread

# Where a parsed row came from; keeps equal rows apart in sorts.
ORIGIN = ("source_file", "line_no")


def _valid(parts, width: int):
    ok = F.size(parts) >= width
    for i in range(width):
        ok = ok & is_strict_long(F.get(parts, i))
    return F.coalesce(ok, F.lit(False))


def split_int_fields(lines: DataFrame, width: int = 2) -> DataFrame:
    """``(source_file, line_no, parts)``: the fields of valid lines as written."""
    parts = fields(clean_line("line", bom=False))
    return lines.select("source_file", "line_no", parts.alias("parts")).filter(_valid(F.col("parts"), width))


def parse_int_fields(lines: DataFrame, names: Sequence[str] = ("a", "b")) -> DataFrame:
    """``(source_file, line_no, *names)`` for valid lines; later fields are ignored."""
    p = split_int_fields(lines, len(names))
    return p.select("source_file", "line_no", *[F.get("parts", i).try_cast("bigint").alias(n) for i, n in enumerate(names)])


def rejected_int_lines(lines: DataFrame, width: int = 2) -> DataFrame:
    """Lines that fail the integer check: ``(source_file, line_no, line)``."""
    parts = fields(clean_line("line", bom=False))
    return lines.filter(~_valid(parts, width)).select("source_file", "line_no", "line")


def group_min(pairs: DataFrame, key: str = "a", value: str = "b", out: str = "min_b") -> DataFrame:
    """Least ``value`` per ``key`` (partially aggregated, so skewed keys are cheap)."""
    return pairs.groupBy(key).agg(F.min(value).alias(out))


def group_min_max(pairs: DataFrame, key: str = "b", value: str = "a") -> DataFrame:
    """``(key, min_<value>, max_<value>)`` per key."""
    return pairs.groupBy(key).agg(F.min(value).alias(f"min_{value}"), F.max(value).alias(f"max_{value}"))


def sum_tagged_values(integers: DataFrame, texts: DataFrame) -> DataFrame:
    """``(key, total)`` over values that one input delivers as integers and the other as numeric text.

    Both inputs are ``(key, value)``.  A text that is not a strict 64-bit
    integer fails the job, and so does a total outside the 64-bit range.
    """
    number = strict_long("value")
    failed = F.raise_error(F.concat(F.lit("not an integer: "), F.coalesce("value", F.lit("NULL"))))
    read = texts.select("key", F.when(number.isNotNull(), number).otherwise(failed).alias("value"))
    return integers.select("key", "value").unionByName(read).groupBy("key").agg(checked_sum("value", "total"))


def sort_distinct_pairs(pairs: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """Distinct ``(first, second)`` pairs numbered in ascending numeric order.

    ``distinct`` is a partial aggregate, so repeated pairs collapse inside each
    task before the shuffle.
    """
    d = pairs.select(F.col(first).alias("first"), F.col(second).alias("second")).distinct()
    return number_in_order(d, ["first", "second"]).select("first", "second", "position")


def sort_descending(rows: DataFrame, columns: Sequence[str] = ("a", "b", "c")) -> DataFrame:
    """All rows, duplicates kept, numbered in descending order of ``columns`` left to right."""
    rows = with_spread(rows, ORIGIN).select(*columns, "_spread")
    return number_in_order(rows, [F.col(c).desc() for c in columns]).select(*columns, "position")


def secondary_sort(pairs: DataFrame, group: str = "a", order: str = "b") -> DataFrame:
    """Every row with its 1-based ``position`` inside its ``group``, ordered by ``order``.

    Rows of a group are stored together in position order; a hot group, even a
    hot pair, spans several tasks instead of one.
    """
    rows = with_spread(pairs, ORIGIN).select(group, order, "_spread")
    return number_in_groups(rows, [group], [order]).select(group, order, "position")
