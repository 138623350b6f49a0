"""Exports of the user table: TSV lines and custom records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans.jobs import JobResult
from tallyline.session import checkpoint, run_folder
from tallyline.sinks.text import NULL_MARKER, custom_record, tsv_line, write_lines
from tallyline.sources.tables import read_table


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "db_users").select("id", "name")


def sink_tsv_job(users: DataFrame, output: str, null_value: str = NULL_MARKER) -> JobResult:
    """``id TAB name`` lines, NULL names shown as ``null_value``; replaces ``output``, no header."""
    lines = checkpoint(users.select("id", tsv_line(["id", "name"], null_value).alias("line")))
    write_lines(lines, output)
    return JobResult(lines, outputs={"lines": output})


def sink_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    return sink_tsv_job(_users(spark, data_dir), run_folder(spark, "sink_tsv")).result


def sink_custom_delimiters_job(users: DataFrame, output: str, field_sep: str = "----------", record_sep: str = "\n\n") -> JobResult:
    """Records ``id field_sep name record_sep``; NULL sides dropped, all-NULL rows skipped."""
    recs = users.select("id", custom_record(F.col("id").cast("string"), "name", field_sep).alias("body"))
    recs = checkpoint(recs.filter(F.col("body").isNotNull()))
    write_lines(recs, output, line_col="body", line_sep=record_sep)
    return JobResult(recs.select("id", F.concat("body", F.lit(record_sep)).alias("record")), outputs={"records": output})


def sink_custom_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    return sink_custom_delimiters_job(_users(spark, data_dir), run_folder(spark, "sink_custom_delimiters")).result
