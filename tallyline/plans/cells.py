"""Cell-table jobs: bulk import from the traffic log, upserts, lookups, scans, deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import cells as cl
from tallyline.plans.jobs import JobResult, write_quarantine
from tallyline.session import run_folder
from tallyline.sources.tables import read_table

# Half-open row-key range of the probe number's cells on 3 March 2025.
PROBE_RANGE = ("12000000000:20250303", "12000000000:20250304")


def _puts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_puts").select(*cl.CELL_COLUMNS)


def _table(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.latest_cells(_puts(spark, data_dir))


def bulk_import_job(lines: DataFrame, output: str, quarantine: str) -> JobResult:
    """Load a traffic log into a cell snapshot clustered in row-key order.

    Rejected lines are quarantined and counted as ``BatchImport/ErrorFormat``.
    """
    rejected = write_quarantine(cl.import_rejects(lines), quarantine, "import")
    cl.write_snapshot(cl.bulk_import(lines), output)
    result = lines.sparkSession.read.parquet(output)
    return JobResult(result, {"/".join(cl.IMPORT_COUNTER): rejected}, {"cells": output, "quarantine": quarantine})


def traffic_log_bulk_import(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "traffic_log_bulk_import")
    lines = read_table(spark, data_dir, "access_log").select("source_file", "line_no", "line")
    return bulk_import_job(lines, f"{out}/cells", f"{out}/quarantine").result


def upsert_job(cells_path: str, puts: DataFrame, output: str) -> JobResult:
    """Merge ``puts`` into the snapshot at ``cells_path`` and write the new snapshot to ``output``."""
    if output.rstrip("/") == cells_path.rstrip("/"):
        raise ValueError("the new snapshot must not overwrite the one being read")
    spark = puts.sparkSession
    cl.write_snapshot(cl.upsert(spark.read.parquet(cells_path), puts), output)
    return JobResult(spark.read.parquet(output), outputs={"cells": output})


def cells_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "cells_upsert")
    lines = read_table(spark, data_dir, "access_log").select("source_file", "line_no", "line")
    base = f"{out}/base"
    cl.write_snapshot(cl.bulk_import(lines), base)
    return upsert_job(base, _puts(spark, data_dir), f"{out}/merged").result


def cells_get(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "cell_requests")
    return cl.get_cells(_table(spark, data_dir), requests)


def cells_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.scan_rows(_table(spark, data_dir))


def cells_range_scan(spark: SparkSession, data_dir: str, start: str = PROBE_RANGE[0], stop: str = PROBE_RANGE[1]) -> DataFrame:
    return cl.range_scan(_table(spark, data_dir), start, stop).select(*cl.CELL_COLUMNS)


def cells_column_scan(spark: SparkSession, data_dir: str, family: str = "cf", qualifier: str = "phonenum") -> DataFrame:
    return cl.column_scan(_table(spark, data_dir), family, qualifier)


def delete_job(cells: DataFrame, requests: DataFrame, output: str) -> JobResult:
    """Apply delete requests and write the new snapshot to a new location."""
    cl.write_snapshot(cl.delete_rows(cells, requests), output)
    kept = cells.sparkSession.read.parquet(output)
    return JobResult(kept, {"cells_kept": kept.count()}, {"cells": output})


def cells_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "cell_requests")
    return delete_job(_table(spark, data_dir), requests, f"{run_folder(spark, 'cells_delete')}/cells").result


def cells_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.version_history(_puts(spark, data_dir))


def cells_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every timed log line with the status its subscriber had when the line was reported."""
    lines = read_table(spark, data_dir, "access_log").select("source_file", "line_no", "line")
    return cl.status_as_of(lines, _puts(spark, data_dir))
