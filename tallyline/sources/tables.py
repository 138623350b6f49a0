"""Line tables: ``(source_file, line_no, line)`` rows stored in Parquet.

A line table is how raw files are kept once landed: one row per line, the
file it came from and its 1-based position.  Operators downstream only see
these three columns, so they work the same over landed tables and over
files read with :mod:`tallyline.sources.files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.lines import _quote, clean_line

LINE_COLUMNS = ("source_file", "line_no", "line")


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed line table, keeping only the line columns."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def key_value_lines(lines: DataFrame, sep: str = "\t", line_col: str = "line") -> DataFrame:
    """Split each line at the first ``sep`` only: key before it, value after it.

    Further separators stay in the value; a line without one is all key and
    an empty value.  Nothing is trimmed.  Narrow: no shuffle.
    """
    parts = F.split(F.col(line_col), _quote(sep), 2)
    return lines.withColumn("key", F.get(parts, 0)).withColumn(
        "value", F.coalesce(F.get(parts, 1), F.lit(""))
    )


def n_line_batches(lines: DataFrame, n: int = 2) -> DataFrame:
    """Tag each line with ``batch_id = floor((line_no - 1) / n)`` within its file.

    Batches hold ``n`` consecutive lines and only a file's last batch may be
    short.  The position comes from ``line_no``, so no window or shuffle is
    needed however large a file is.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    return lines.withColumn("batch_id", F.floor((F.col("line_no") - 1) / F.lit(n)).cast("bigint"))


def cleaned(lines: DataFrame, bom: bool = True) -> DataFrame:
    """Replace ``line`` by its text: one trailing CR and (optionally) a leading BOM removed."""
    return lines.withColumn("line", clean_line("line", bom=bom))
