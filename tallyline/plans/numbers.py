"""Jobs over integer pair and triple files: group extremes and numbered sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import numbers as nb
from tallyline.operators.custom import group_value_summary
from tallyline.plans.jobs import JobResult, write_quarantine
from tallyline.session import run_folder
from tallyline.sources.tables import read_table

NUMBER_LINES = "number_lines"


def _numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, NUMBER_LINES).select("source_file", "line_no", "line")


def group_min_job(lines: DataFrame, quarantine: str) -> JobResult:
    """Least ``b`` per ``a``; lines that are not two strict integers are quarantined."""
    invalid = write_quarantine(nb.rejected_int_lines(lines, 2), quarantine, "pairs")
    result = nb.group_min(nb.parse_int_fields(lines, ("a", "b")))
    return JobResult(result, {"invalid_lines": invalid}, {"quarantine": quarantine})


def group_min(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_min_job(_numbers(spark, data_dir), f"{run_folder(spark, 'group_min')}/quarantine").result


def group_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.group_min_max(nb.parse_int_fields(_numbers(spark, data_dir), ("a", "b")), key="b", value="a")


def sort_distinct_pairs_job(lines: DataFrame, output: str, quarantine: str) -> JobResult:
    """Distinct pairs in ascending order with positions, written in position order."""
    invalid = write_quarantine(nb.rejected_int_lines(lines, 2), quarantine, "pairs")
    ranked = nb.sort_distinct_pairs(nb.parse_int_fields(lines, ("a", "b")))
    ranked.write.mode("overwrite").parquet(output)
    return JobResult(ranked, {"invalid_lines": invalid}, {"sorted": output, "quarantine": quarantine})


def sort_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "sort_distinct_pairs")
    return sort_distinct_pairs_job(_numbers(spark, data_dir), f"{out}/sorted", f"{out}/quarantine").result


def sort_descending_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    triples = _numbers(spark, data_dir).filter(F.col("source_file").contains("/triples/"))
    return nb.sort_descending(nb.parse_int_fields(triples, ("a", "b", "c")))


def secondary_sort_job(lines: DataFrame, output: str) -> JobResult:
    """Pairs numbered inside their ``a`` group by ``b``; groups stored together in position order."""
    ranked = nb.secondary_sort(nb.parse_int_fields(lines, ("a", "b")))
    ranked.write.mode("overwrite").parquet(output)
    return JobResult(ranked, outputs={"groups": output})


def secondary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    return secondary_sort_job(_numbers(spark, data_dir), run_folder(spark, "secondary_sort")).result


def sum_tagged_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per first field; pair files deliver the second field as integers, all others as text."""
    rows = nb.split_int_fields(_numbers(spark, data_dir)).select(
        "source_file", F.get("parts", 0).try_cast("bigint").alias("key"), F.get("parts", 1).alias("value")
    )
    is_pair = F.col("source_file").contains("/pairs/")
    integers = rows.filter(is_pair).select("key", F.col("value").try_cast("bigint").alias("value"))
    return nb.sum_tagged_values(integers, rows.filter(~is_pair).select("key", "value"))


def reduce_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """An ordered user reducer per ``a`` group: value count, least, greatest and distinct values."""
    return group_value_summary(nb.parse_int_fields(_numbers(spark, data_dir), ("a", "b")), nb.ORIGIN)
