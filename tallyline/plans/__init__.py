"""End-to-end jobs and per-query plans.

A *job* reads its input, runs operators and writes every output it owns
(results, quarantined lines, counters); it returns a :class:`JobResult`.
A *plan* function ``(spark, data_dir) -> DataFrame`` binds a job to a folder
of ``<table>.parquet`` tables, writing into a fresh run folder under the
session's checkpoint folder, and returns the job's result rows.
"""

from tallyline.plans.jobs import JobResult

__all__ = ["JobResult"]
