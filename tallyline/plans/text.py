"""Word-count jobs over text line tables.

Text inputs arrive as one row per line, so a single large file is not one
task: ``spark.sql.files.maxPartitionBytes`` splits the table, and token
counting is partially aggregated before its one shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import text as tx
from tallyline.operators.ordering import number_in_order
from tallyline.operators.sketches import heavy_hitters, whitespace_token_column
from tallyline.plans.jobs import JobResult
from tallyline.session import checkpoint, run_folder
from tallyline.sinks.binary import binary_record, read_binary_records, write_binary_records
from tallyline.sinks.text import tsv_line, write_custom_records, write_lines, write_routed
from tallyline.sources.files import read_text_lines
from tallyline.sources.tables import cleaned, key_value_lines, n_line_batches, read_line_table, read_table

TEXT_LINES = "text_lines"


def _text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TEXT_LINES).select("source_file", "line_no", "line")


def write_counts(counts: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None) -> None:
    """Write ``word TAB n`` lines."""
    write_lines(counts.select(tsv_line(["word", "n"]).alias("line")), path, mode=mode, compression=compression)


def word_count_tab_job(lines: DataFrame, output: str, mode: str = "overwrite") -> JobResult:
    """Tab-token counts, returned and written as ``word TAB n`` lines."""
    counts = checkpoint(tx.word_count_delimited(lines))
    write_counts(counts, output, mode)
    return JobResult(counts, outputs={"counts": output})


def word_count_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_tab_job(_text(spark, data_dir), run_folder(spark, "word_count_tab")).result


def word_count_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.word_count_combined(_text(spark, data_dir))


def word_count_per_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.word_count_per_file(_text(spark, data_dir))


def word_count_n_line_splits(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Counts whose unit of work is a batch of ``n`` consecutive lines of one file.

    Each batch becomes one row of at most ``n`` lines, so a task works on whole
    batches and counts their words together before the second shuffle.  The
    result does not depend on ``n``.
    """
    batches = n_line_batches(_text(spark, data_dir), n).groupBy("source_file", "batch_id").agg(F.collect_list("line").alias("lines"))
    return tx.word_count_delimited(batches.select(F.explode("lines").alias("line")))


def word_count_with_line_counter_job(lines: DataFrame, output: str, term: str = "hello") -> JobResult:
    """Word count written as ``word TAB n`` plus the ``Sensitive Words`` line counter from the same pass."""
    counts, obs = tx.word_count_with_line_counter(lines, term)
    counts = checkpoint(counts)
    write_counts(counts, output)
    counter = int(obs.get.get(term, 0))
    return JobResult(counts, {f"{tx.SENSITIVE_GROUP}/{term}": counter}, {"counts": output})


def word_count_with_line_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_with_line_counter_job(_text(spark, data_dir), run_folder(spark, "word_count_with_line_counter")).result


def count_matching_lines(spark: SparkSession, data_dir: str, terms: Sequence[str] = ("hello",)) -> DataFrame:
    return tx.count_matching_lines(_text(spark, data_dir), terms)


def file_word_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.file_word_relevance(_text(spark, data_dir))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.word_collocations(_text(spark, data_dir))


def _kind(lines: DataFrame, suffix: str) -> DataFrame:
    return lines.filter(F.col("source_file").endswith(suffix))


def key_value_token_ones(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.key_value_token_ones(_kind(_text(spark, data_dir), ".kv"))


def mixed_input_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _text(spark, data_dir)
    return tx.mixed_input_word_count(_kind(lines, ".kv"), _kind(lines, ".csv"))


def explode_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.explode_delimited(_text(spark, data_dir)).select("source_file", "line_no", F.col("idx").cast("int"), "token")


def explode_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.explode_whitespace(_text(spark, data_dir)).select("source_file", "line_no", F.col("idx").cast("int"), "token")


def scan_key_value(spark: SparkSession, data_dir: str, sep: str = "\t") -> DataFrame:
    return key_value_lines(cleaned(_text(spark, data_dir)), sep).select("source_file", "line_no", "key", "value")


def scan_n_line_batches(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    lines = cleaned(_text(spark, data_dir), bom=False)
    return n_line_batches(lines, n).select("source_file", "line_no", "batch_id", "line")


def word_count_prefix_routed_job(lines: DataFrame, output: str, prefixes: Sequence[str] = ("hello",)) -> JobResult:
    """Counts written with one folder per route; prefix words share their prefix's folder."""
    routed = checkpoint(tx.route_by_prefix(tx.word_count_delimited(lines), prefixes))
    write_routed(routed.withColumn("route_folder", tx.route_folder("route")), output, route="route_folder")
    return JobResult(routed, outputs={"routes": output})


def word_count_prefix_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_prefix_routed_job(_text(spark, data_dir), run_folder(spark, "word_count_prefix_routed")).result


def word_count_two_outputs_job(lines: DataFrame, output: str, predicate: Column | None = None) -> JobResult:
    """Whitespace counts written to two outputs ``a`` and ``b``; each word lands in exactly one."""
    split = checkpoint(tx.split_two_ways(tx.word_count_whitespace(lines), predicate))
    for name in ("a", "b"):
        write_counts(split.filter(F.col("output") == name), f"{output}/{name}")
    return JobResult(split, outputs={"a": f"{output}/a", "b": f"{output}/b"})


def word_count_two_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_two_outputs_job(_text(spark, data_dir), run_folder(spark, "word_count_two_outputs")).result


def word_count_binary_export_job(lines: DataFrame, output: str) -> JobResult:
    """Counts written as binary records; the returned rows are read back from the files."""
    counts = tx.word_count_delimited(lines)
    write_binary_records(counts.select(binary_record("word", "n").alias("record")), output)
    back = read_binary_records(lines.sparkSession, output)
    return JobResult(back.select(F.col("key").alias("word"), F.col("value").alias("n"), "record"), outputs={"records": output})


def word_count_binary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_binary_export_job(_text(spark, data_dir), run_folder(spark, "word_count_binary_export")).result


def sink_compressed_job(lines: DataFrame, output: str, codec: str = "gzip") -> JobResult:
    """Counts written as compressed ``word TAB n`` text; the result holds the lines."""
    counts = checkpoint(tx.word_count_delimited(lines).select(tsv_line(["word", "n"]).alias("line")))
    write_lines(counts, output, compression=codec)
    return JobResult(counts, outputs={"counts": output})


def sink_compressed(spark: SparkSession, data_dir: str) -> DataFrame:
    return sink_compressed_job(_text(spark, data_dir), run_folder(spark, "sink_compressed")).result


def last_token_count_job(spark: SparkSession, table_path: str, output: str, mode: str = "overwrite") -> JobResult:
    """Last-token counts of a line table at ``table_path`` (missing path: error), written as TSV."""
    counts = checkpoint(tx.last_token_count(read_line_table(spark, table_path)))
    write_counts(counts, output, mode)
    return JobResult(counts, outputs={"counts": output})


def last_token_count_local(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{data_dir.rstrip('/')}/{TEXT_LINES}.parquet"
    return last_token_count_job(spark, path, run_folder(spark, "last_token_count_local")).result


CUSTOM_EXPORT_RECORD_SEP = "/n/n"


def last_token_count_custom_export_job(
    lines: DataFrame,
    output: str,
    field_sep: str = "----------",
    record_sep: str = CUSTOM_EXPORT_RECORD_SEP,
    compression: str | None = None,
) -> JobResult:
    """Last-token counts written as one file of ``word field_sep n record_sep`` records in word order.

    Old output is replaced before the run; ``compression="gzip"`` gives a
    ``.gz`` file.  The range-partitioned sort keeps the work parallel; only
    the final (aggregated) records are merged into one file.
    """
    counts = tx.last_token_count(lines)
    recs = counts.select("word", "n", F.concat("word", F.lit(field_sep), F.col("n").cast("string"), F.lit(record_sep)).alias("record"))
    recs = checkpoint(recs.orderBy("word"))
    write_custom_records(recs, output, "word", "n", field_sep, record_sep, compression=compression, single_file=True)
    return JobResult(recs, outputs={"records": output})


def last_token_count_custom_export(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "last_token_count_custom_export")
    return last_token_count_custom_export_job(_text(spark, data_dir), out).result


def sort_by_key_job(lines: DataFrame, output: str) -> JobResult:
    """Whitespace counts numbered in UTF-8 byte order of the word and written in that order."""
    ranked = number_in_order(tx.word_count_whitespace(lines), ["word"]).select("word", "n", "position")
    ranked.write.mode("overwrite").parquet(output)
    return JobResult(ranked, outputs={"sorted": output})


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_by_key_job(_text(spark, data_dir), run_folder(spark, "sort_by_key")).result


def approx_heavy_words(spark: SparkSession, data_dir: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    return heavy_hitters(whitespace_token_column(_text(spark, data_dir)), phi, eps)


def word_count_cli_job(spark: SparkSession, inputs: Sequence[str], output: str) -> JobResult:
    """Whitespace word count from text files or folders to ``word TAB n`` lines, replacing ``output``."""
    counts = tx.word_count_whitespace(read_text_lines(spark, list(inputs)))
    write_counts(counts, output, mode="overwrite")
    return JobResult(counts, outputs={"counts": output})


def main(argv: Sequence[str] | None = None) -> int:
    """``python -m tallyline.plans.text INPUT... OUTPUT``: exits non-zero when the job fails."""
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) < 2:
        print("usage: python -m tallyline.plans.text INPUT... OUTPUT", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("word-count").getOrCreate()
    try:
        word_count_cli_job(spark, args[:-1], args[-1])
    except Exception as exc:
        print(f"word count failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
