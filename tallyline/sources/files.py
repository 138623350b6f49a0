"""Text file readers.

``spark.read.text`` gives lines but neither their number nor their byte
offset.  Both come from a two-pass scheme that never moves the lines:

1. count lines and bytes per input split ``(file, block_start)``; this table
   has one row per split, so its size is bounded by the input's split count;
2. a prefix sum over each file's splits gives every split its first line
   number and first byte;
3. an Arrow-batched pass numbers lines inside each split in read order and
   adds the split's base from a broadcast of step 2.

Splits are fixed by the file listing and ``spark.sql.files.maxPartitionBytes``,
so both passes see the same boundaries.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.lines import strip_bom, strip_cr
from tallyline.session import checkpoint_small

# UTF-8 byte-order mark length; Hadoop's line reader drops it from a file's first line.
BOM_BYTES = 3
# Most split rows broadcast to every task when line numbers are added.
MAX_BROADCAST_SPLITS = 2_000_000


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _root_prefix(root: str) -> str:
    if "://" in root or root.startswith("file:"):
        return root.rstrip("/") + "/"
    return "file:" + os.path.abspath(root).rstrip("/") + "/"


def _relative(path_col, root: str | None):
    if root is None:
        return path_col
    prefix = _root_prefix(root)
    return F.when(path_col.startswith(prefix), F.substring(path_col, len(prefix) + 1, 1 << 30)).otherwise(path_col)


def _reader(spark: SparkSession):
    # Folders are read with everything below them, whatever the layout.
    return spark.read.option("recursiveFileLookup", "true")


def _lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    # By default the reader would also end lines at a lone CR.
    return _reader(spark).option("lineSep", "\n").text(_paths(paths))


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line (``line``) of the given files or folders.

    Blank lines are kept; LF and CRLF end a line, a CR inside it does not.  A
    leading byte-order mark is dropped.  A missing path raises.
    """
    return _lines(spark, paths).select(strip_bom(strip_cr("value")).alias("line"))


def read_tagged_lines(spark: SparkSession, paths: str | Sequence[str], root: str | None = None) -> DataFrame:
    """Lines labelled with the file they came from: ``(source_file, line)``.

    ``source_file`` is the path relative to ``root`` when given, else the full
    path.  The label is Spark's per-file metadata column, so tagging costs no
    extra pass.
    """
    return _lines(spark, paths).select(
        _relative(F.col("_metadata.file_path"), root).alias("source_file"),
        strip_bom(strip_cr("value")).alias("line"),
    )


def _number_within_splits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per row: its index inside its split and the bytes of the split's earlier lines.

    Rows of one split arrive together and in file order; a split may continue
    from one Arrow batch into the next, so the running counts carry over.
    """
    last_key = None
    carry_lines = 0
    carry_bytes = 0
    for pdf in batches:
        if pdf.empty:
            continue
        f = pdf["file_path"]
        b = pdf["block_start"]
        new_run = (f != f.shift()) | (b != b.shift())
        run = new_run.cumsum()
        idx = pdf.groupby(run).cumcount().astype("int64")
        before = pdf.groupby(run)["nbytes"].cumsum() - pdf["nbytes"]
        first = run == 1
        if last_key is not None and (f.iloc[0], b.iloc[0]) == last_key:
            idx = idx + first * carry_lines
            before = before + first * carry_bytes
        last_run = run == run.iloc[-1]
        carry_lines = int(idx[last_run].iloc[-1]) + 1
        carry_bytes = int(before[last_run].iloc[-1] + pdf["nbytes"][last_run].iloc[-1])
        last_key = (f.iloc[-1], b.iloc[-1])
        yield pd.DataFrame(
            {
                "file_path": f,
                "block_start": b,
                "raw": pdf["raw"],
                "idx": idx,
                "bytes_before": before.astype("int64"),
            }
        )


def read_numbered_lines(spark: SparkSession, paths: str | Sequence[str], root: str | None = None) -> DataFrame:
    """Lines with their file, 1-based number and starting byte offset.

    Columns ``source_file, line_no, offset, line``.  ``offset`` counts the
    UTF-8 bytes of all earlier lines of the file plus their LF (a CR before
    the LF and a leading BOM are counted as stored).  ``line`` has the CR and
    BOM removed.  The lines themselves are never shuffled: only the one-row
    per split summary is aggregated and broadcast.
    """
    raw = _lines(spark, paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("value").alias("raw"),
    )
    raw = raw.withColumn("nbytes", (F.octet_length("raw") + 1).cast("bigint"))

    splits = raw.groupBy("file_path", "block_start", "file_size").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("nbytes").alias("bytes")
    )
    per_file = Window.partitionBy("file_path").orderBy("block_start")
    earlier = per_file.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file_path")
    splits = (
        splits.withColumn("base_line", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
        .withColumn("base_byte", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)))
        .withColumn("gap", F.col("file_size") - F.sum("bytes").over(whole))
        # The reader drops a leading BOM; the file size still holds it.  The
        # gap is 3 (BOM) or 2 (BOM, no final LF); 0 or -1 means no BOM.
        .withColumn("bom", F.when(F.col("gap") >= 2, F.lit(BOM_BYTES)).otherwise(F.lit(0)))
        .select("file_path", "block_start", "base_line", "base_byte", "bom")
    )
    splits = checkpoint_small(splits)
    if splits.count() <= MAX_BROADCAST_SPLITS:
        splits = F.broadcast(splits)

    numbered = raw.select("file_path", "block_start", "raw", "nbytes").mapInPandas(
        _number_within_splits,
        "file_path string, block_start bigint, raw string, idx bigint, bytes_before bigint",
    )
    joined = numbered.join(splits, ["file_path", "block_start"])
    is_first = (F.col("block_start") == 0) & (F.col("idx") == 0)
    offset = F.col("base_byte") + F.col("bytes_before") + F.when(is_first, F.lit(0)).otherwise(F.col("bom"))
    return joined.select(
        _relative(F.col("file_path"), root).alias("source_file"),
        (F.col("base_line") + F.col("idx") + 1).alias("line_no"),
        offset.cast("bigint").alias("offset"),
        strip_bom(strip_cr(F.col("raw"))).alias("line"),
    )
