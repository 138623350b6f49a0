"""Session helpers: the shared checkpoint folder and per-run output folders.

Intermediate results that must be cut from their lineage (positions computed
in two passes, small summaries reused by a join) are written with reliable
``checkpoint()`` into the folder the cluster names in ``spark.checkpoint.dir``.
Nothing here picks a machine-local folder: when the setting is missing the
caller must supply one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when none is configured."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            sc.setCheckpointDir(conf)
            found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return found


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for one run's outputs."""
    return f"{checkpoint_dir(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint_small(df: DataFrame) -> DataFrame:
    """Materialise a (small) DataFrame reliably so reuse does not recompute it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame into the shared checkpoint folder, cutting its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
