"""A stored table kept current by small changes, written from ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_STATE = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("base", T.StringType()),
        T.StructField("changes", T.ArrayType(T.StringType())),
    ]
)


class ChangeStore:
    """A table as a base plus the changes of later batches.

    Every batch writes only its own changes, into a folder of its own.  After
    ``compact_every`` batches the base and its changes are combined into a new
    base.  ``combine`` turns any union of bases and changes into table rows; it
    must be associative, such as a sum or a maximum per key.

    Which folders make up the table is one row in one of two small state
    folders that take turns, so readers always find a complete one.  A replayed
    batch starts from the state before it and writes the same folders again.

    Folders that a compaction replaced are deleted one compaction later, which
    leaves readers time to finish.  Only folders that this object wrote are
    deleted; those of earlier runs stay for the storage's own retention rule.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: T.StructType, combine: Callable[[DataFrame], DataFrame], compact_every: int = 20
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.combine = combine
        self.compact_every = compact_every
        self._written: set[str] = set()
        self._replaced: dict[int, list[str]] = {}

    def _state(self, before: int | None = None) -> tuple[str | None, list[str]]:
        found = []
        for turn in (0, 1):
            try:
                found += self.spark.read.schema(_STATE).parquet(f"{self.root}/state-{turn}").collect()
            except Exception as exc:
                if "PATH_NOT_FOUND" not in str(exc):
                    raise
        found = [s for s in found if before is None or s.batch_id < before]
        if not found:
            return None, []
        newest = max(found, key=lambda s: s.batch_id)
        return newest.base, list(newest.changes)

    def _read(self, base: str | None, changes: list[str]) -> DataFrame:
        folders = [f"{self.root}/{name}" for name in ([base] if base else []) + changes]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.combine(self.spark.read.schema(self.schema).parquet(*folders))

    def _write(self, rows: DataFrame, name: str) -> None:
        rows.select(*[rows[f.name].cast(f.dataType) for f in self.schema]).write.mode("overwrite").parquet(f"{self.root}/{name}")
        self._written.add(name)

    def latest(self) -> DataFrame:
        """The table after the newest published batch (empty before the first)."""
        return self._read(*self._state())

    def publish(self, changes: DataFrame, batch_id: int) -> None:
        """Add one batch's changes; publishing the same batch again changes nothing."""
        base, names = self._state(before=batch_id)
        name = f"changes-{batch_id:012d}"
        self._write(changes, name)
        names = [*names, name]
        if len(names) >= self.compact_every:
            replaced = ([base] if base else []) + names
            base, names = f"base-{batch_id:012d}", []
            self._write(self._read(replaced[0], replaced[1:]), base)
            self._replaced[batch_id] = replaced
        state = self.spark.createDataFrame([(batch_id, base, names)], _STATE)
        state.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/state-{batch_id % 2}")
        self._delete_replaced(keep=max(self._replaced, default=None))

    def _delete_replaced(self, keep: int | None) -> None:
        for batch_id in [b for b in self._replaced if b != keep]:
            for name in self._replaced.pop(batch_id):
                if name in self._written:
                    path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                    path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                    self._written.discard(name)
