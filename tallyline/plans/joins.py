"""Join jobs: roster names with score values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import joins as jn
from tallyline.plans.jobs import JobResult, write_quarantine
from tallyline.session import run_folder
from tallyline.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name).select("source_file", "line_no", "line")


def join_shuffle_job(roster: DataFrame, scores: DataFrame, quarantine: str) -> JobResult:
    """Reduce-side join; unparsable lines of both inputs are quarantined first."""
    bad_names = write_quarantine(jn.rejected_names(roster), f"{quarantine}/roster", "roster")
    bad_values = write_quarantine(jn.rejected_values(scores), f"{quarantine}/scores", "scores")
    result = jn.join_shuffle(jn.parse_names(roster), jn.parse_values(scores))
    return JobResult(result, {"invalid_roster_lines": bad_names, "invalid_score_lines": bad_values}, {"quarantine": quarantine})


def join_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    q = f"{run_folder(spark, 'join_shuffle')}/quarantine"
    return join_shuffle_job(_lines(spark, data_dir, "roster_lines"), _lines(spark, data_dir, "score_lines"), q).result


def join_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    roster = jn.parse_names(_lines(spark, data_dir, "roster_lines"))
    scores = jn.parse_values(_lines(spark, data_dir, "score_lines"))
    return jn.join_broadcast(roster, scores)
