"""Traffic-log jobs: totals and their exports, quality counters, row keys.

Each job reads a traffic line table (``source_file, line_no, line``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import traffic as tr
from tallyline.operators import usage
from tallyline.operators.ordering import number_in_groups
from tallyline.plans.jobs import JobResult, write_quarantine
from tallyline.session import checkpoint, run_folder
from tallyline.sinks.text import write_lines
from tallyline.sources.tables import read_table

ACCESS_LOG = "access_log"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACCESS_LOG).select("source_file", "line_no", "line")


def traffic_totals_job(lines: DataFrame, output: str, quarantine: str, mode: str = "overwrite") -> JobResult:
    """Per-subscriber totals written as ``subscriber TAB four totals`` lines.

    Invalid lines go to ``quarantine`` with file and line number and their
    count is reported as ``invalid_lines``.  The totals are kept as a table
    that is both written and returned, so the log is aggregated once.
    """
    invalid = write_quarantine(tr.rejected_traffic(lines), quarantine, "traffic")
    totals = checkpoint(tr.traffic_totals(lines))
    write_lines(tr.formatted_total_line(totals), output, mode=mode)
    return JobResult(totals, {"invalid_lines": invalid}, {"totals": output, "quarantine": quarantine})


def traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "traffic_totals")
    return traffic_totals_job(_log(spark, data_dir), f"{out}/totals", f"{out}/quarantine").result


def traffic_totals_formatted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One preformatted line per subscriber, written as plain text."""
    lines = _log(spark, data_dir)
    out = run_folder(spark, "traffic_totals_formatted_export")
    write_quarantine(tr.rejected_traffic(lines), f"{out}/quarantine", "traffic")
    formatted = checkpoint(tr.formatted_total_line(tr.traffic_totals(lines)))
    write_lines(formatted, f"{out}/lines")
    return formatted


def traffic_totals_partitioned_job(lines: DataFrame, output: str, quarantine: str) -> JobResult:
    """Totals split by the mobile-number rule into ``bucket=0`` and ``bucket=1`` folders.

    Routing happens after the aggregate, so it never limits the job to two
    tasks.  Rows inside each bucket are written in position order (UTF-8
    byte order of the subscriber).
    """
    invalid = write_quarantine(tr.rejected_traffic(lines), quarantine, "traffic")
    totals = tr.traffic_totals(lines).withColumn("bucket", tr.mobile_bucket())
    ranked = number_in_groups(totals, ["bucket"], ["subscriber"])
    cols = ["bucket", "subscriber", *tr.COUNTER_FIELDS, "position"]
    ranked = ranked.select(*cols)
    # The partitioned writer sorts by bucket unless rows already are; its own sort loses the order when it spills.
    ranked.sortWithinPartitions("bucket", "position").write.mode("overwrite").partitionBy("bucket").parquet(output)
    return JobResult(ranked, {"invalid_lines": invalid}, {"buckets": output, "quarantine": quarantine})


def traffic_totals_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "traffic_totals_partitioned")
    return traffic_totals_partitioned_job(_log(spark, data_dir), f"{out}/buckets", f"{out}/quarantine").result


def traffic_totals_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.traffic_totals_deduplicated(_log(spark, data_dir))


def traffic_totals_per_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.traffic_totals_per_gateway(_log(spark, data_dir))


def project_delimited(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Typed traffic records; ``strict=True`` fails on the first invalid line."""
    return tr.parse_traffic(_log(spark, data_dir), strict=strict)


def traffic_log_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.quality_counts(_log(spark, data_dir))


def subscriber_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.subscriber_first_last_seen(_log(spark, data_dir))


def approx_distinct_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.approx_distinct_subscribers(_log(spark, data_dir))


def derive_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.derive_row_keys(_log(spark, data_dir))


def filter_malformed_job(lines: DataFrame, good_output: str, rejected_output: str) -> JobResult:
    """Split lines for import: good lines are the main output, rejected ones are counted.

    The rejected count is reported as counter ``BatchImport/ErrorFormat``.
    """
    rejected = tr.rejected_time(lines)
    n = write_quarantine(rejected, rejected_output, "import")
    good = lines.filter(tr.time_valid())
    good.write.mode("overwrite").parquet(good_output)
    result = lines.sparkSession.read.parquet(rejected_output)
    return JobResult(result, {"BatchImport/ErrorFormat": n}, {"good": good_output, "rejected": rejected_output})


def filter_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "filter_malformed")
    return filter_malformed_job(_log(spark, data_dir), f"{out}/good", f"{out}/rejected").result


def row_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.row_key_collisions(_log(spark, data_dir))


def flat_map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """User mapper over typed traffic records: each gives an ``up`` and a ``down`` record."""
    from tallyline.operators.custom import TRAFFIC_DIRECTION_SCHEMA, flat_map_rows as run_mapper, traffic_direction_records

    return run_mapper(tr.parse_traffic(_log(spark, data_dir)), traffic_direction_records, TRAFFIC_DIRECTION_SCHEMA)


def subscriber_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.subscriber_hourly_totals(_log(spark, data_dir))


def subscriber_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.subscriber_sessions(_log(spark, data_dir))


def gateway_p95_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.gateway_p95_traffic(_log(spark, data_dir))


def host_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.host_traffic_totals(_log(spark, data_dir))


def traffic_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.status_counts(_log(spark, data_dir))


def daily_allowance_exceeded(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.daily_allowance_exceeded(_log(spark, data_dir))


def gateway_peak_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.gateway_peak_sessions(_log(spark, data_dir))


def subscriber_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.subscriber_retention(_log(spark, data_dir))


def host_payload_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.host_payload_quantiles(_log(spark, data_dir))


def frequent_host_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.frequent_host_sets(_log(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.traffic_rollup(_log(spark, data_dir))
