"""Job results and small helpers shared by the plans."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


@dataclass
class JobResult:
    """What a job leaves behind: result rows, named counters and written paths."""

    result: DataFrame
    counters: dict[str, int] = field(default_factory=dict)
    outputs: dict[str, str] = field(default_factory=dict)


def write_quarantine(rejected: DataFrame, path: str, name: str = "rejected") -> int:
    """Write rejected lines (with file and line number) as Parquet; return how many there were.

    The count is observed during the write itself, so it costs no extra pass.
    """
    obs = Observation(f"quarantine_{name}")
    rejected.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
    return int(obs.get.get("n", 0))
