"""Generated input: ``Text<n>`` lines made on the executors, one split per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Values are drawn from [0, 999999); the multiplier is Knuth's multiplicative hash constant.
GENERATED_MODULUS = 999_999
GENERATED_MULTIPLIER = 2_654_435_761


def generated_lines(spark: SparkSession, splits: int = 3, rows_per_split: int = 10, seed: int = 42) -> DataFrame:
    """``splits * rows_per_split`` lines ``Text<n>`` with a seeded pseudo-random n.

    Rows are made by ``spark.range`` inside the tasks, so nothing is held on
    the driver.  The row id is reduced modulo the range first to keep the
    product inside 64 bits.
    """
    ids = spark.range(0, splits * rows_per_split, 1, splits)
    n = F.pmod(F.pmod(F.col("id"), F.lit(GENERATED_MODULUS)) * F.lit(GENERATED_MULTIPLIER) + F.lit(seed), F.lit(GENERATED_MODULUS))
    return ids.select(F.concat(F.lit("Text"), n.cast("string")).alias("line"))
