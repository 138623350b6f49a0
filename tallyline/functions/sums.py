"""Sums of 64-bit integers that neither wrap nor depend on the order of rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wide_sum(column: str) -> Column:
    """The sum as a decimal wide enough for partial sums outside the 64-bit range."""
    return F.sum(F.col(column).cast("decimal(28,0)"))


def checked_long(total: Column, name: str) -> Column:
    """A wide total as a long; one outside the range raises and names the column."""
    least, greatest = (F.lit(n).cast("decimal(20,0)") for n in (-(1 << 63), (1 << 63) - 1))
    failed = F.raise_error(F.lit(f"{name} total leaves the 64-bit range"))
    return F.when(total.isNull() | total.between(least, greatest), total.cast("bigint")).otherwise(failed)


def checked_sum(column: str, name: str | None = None) -> Column:
    """The 64-bit sum of ``column``, range-checked once at the end."""
    return checked_long(wide_sum(column), name or column).alias(name or column)
