"""tallyline: batch text-and-log analytics as composable Spark DataFrame jobs.

The package turns raw line files (traffic logs, word-count text, integer
files, id/name rosters) into counts, totals, sorted and joined results, and
keeps a keyed cell table as plain Parquet snapshots.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own column
expressions, so Catalyst plans it and the work spreads over the cluster.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
