"""Binary record files: key bytes, a TAB, then a value as 8 bytes big-endian.

Records are written back to back with no terminator, so a file can only be
read from its start; each file is one read partition.  The records are built
JVM-side (``encode``/``unhex``); a Python data source only moves the bytes.

Writes are transactional: each task writes a file under an attempt-unique
name in a ``_temporary`` folder and the driver renames the files into place in
``commit``; an aborted job leaves only its own temporary files, which it removes.
"""

from __future__ import annotations

import os
import sys
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

FORMAT_NAME = "tallyline_binary_records"
RECORD_SUFFIX = ".bin"


def binary_record(key: Column | str, value: Column | str) -> Column:
    """UTF-8 bytes of ``key``, byte 0x09, then ``value`` as 8-byte big-endian two's complement.

    A key containing a TAB would make the file unreadable, so it raises.
    """
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    bad = k.contains("\t")
    rec = F.concat(F.encode(k, "UTF-8"), F.unhex(F.lit("09")), F.unhex(F.lpad(F.hex(v.cast("bigint")), 16, "0")))
    return F.when(bad, F.raise_error(F.concat(F.lit("binary record key holds a TAB: "), k))).otherwise(rec)


def open_path(path: str):
    """The ``pyarrow.fs`` file system of a path, and the path in it."""
    from pyarrow import fs

    if "://" in path:
        return fs.FileSystem.from_uri(path)
    if path.startswith("file:"):
        path = path[len("file:"):]
    return fs.LocalFileSystem(), os.path.abspath(path)


@dataclass
class _Written(WriterCommitMessage):
    temp: str
    final: str


class _BinaryWriter(DataSourceArrowWriter):
    def __init__(self, path: str, job: str):
        self.path = path
        self.job = job

    def write(self, iterator):
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        filesystem, root = open_path(self.path)
        tmp_dir = f"{root}/_temporary/{self.job}"
        filesystem.create_dir(tmp_dir, recursive=True)
        temp = f"{tmp_dir}/part-{part:05d}-{attempt}-{uuid.uuid4().hex[:8]}{RECORD_SUFFIX}"
        with filesystem.open_output_stream(temp) as out:
            for batch in iterator:
                col = batch.column(0)
                if col.null_count:
                    raise ValueError("binary records cannot be NULL")
                if len(col) == 0:
                    continue
                # The values of a binary column sit back to back in its data
                # buffer; the offsets buffer says where this slice starts and ends.
                width = np.int64 if pa.types.is_large_binary(col.type) else np.int32
                offsets = np.frombuffer(col.buffers()[1], dtype=width)
                start, end = int(offsets[col.offset]), int(offsets[col.offset + len(col)])
                out.write(memoryview(col.buffers()[2])[start:end])
        return _Written(temp, f"{root}/part-{part:05d}-{self.job}{RECORD_SUFFIX}")

    def commit(self, messages):
        filesystem, root = open_path(self.path)
        for m in messages:
            if m is not None:
                filesystem.move(m.temp, m.final)
        filesystem.delete_dir(f"{root}/_temporary/{self.job}")

    def abort(self, messages):
        filesystem, root = open_path(self.path)
        for m in messages:
            if m is not None:
                try:
                    filesystem.delete_file(m.temp)
                except OSError:
                    pass


@dataclass
class _FilePartition(InputPartition):
    path: str


class _BinaryReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self):
        from pyarrow import fs

        filesystem, root = open_path(self.path)
        infos = filesystem.get_file_info(fs.FileSelector(root, recursive=False))
        names = sorted(i.path for i in infos if i.type == fs.FileType.File and i.path.endswith(RECORD_SUFFIX))
        return [_FilePartition(n) for n in names]

    def read(self, partition):
        filesystem, _ = open_path(self.path)
        with filesystem.open_input_stream(partition.path) as f:
            data = f.read()
        name = partition.path.rsplit("/", 1)[-1]
        pos = 0
        while pos < len(data):
            tab = data.index(b"\t", pos)
            key = data[pos:tab].decode("utf-8")
            value = int.from_bytes(data[tab + 1 : tab + 9], "big", signed=True)
            yield (name, key, value, bytes(data[pos : tab + 9]))
            pos = tab + 9


class BinaryRecordsSource(DataSource):
    """Python data source ``tallyline_binary_records`` for binary record files."""

    @classmethod
    def name(cls):
        return FORMAT_NAME

    def schema(self):
        return "file string, key string, value bigint, record binary"

    def writer(self, schema, overwrite):
        return _BinaryWriter(self.options["path"], uuid.uuid4().hex[:12])

    def reader(self, schema):
        return _BinaryReader(self.options["path"])


def _register(spark: SparkSession) -> None:
    # The data source runs in its own Python worker; ship this module's code
    # with the pickled source so workers need not import the package.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(BinaryRecordsSource)


def write_binary_records(df: DataFrame, path: str, record: str = "record") -> None:
    """Write the binary ``record`` column; files appear only when the job commits.

    The target folder must not already hold record files: old output is the
    caller's to remove, so a rerun never mixes with or silently deletes data.
    """
    filesystem, root = open_path(path)
    from pyarrow import fs

    info = filesystem.get_file_info(root)
    if info.type == fs.FileType.Directory:
        existing = filesystem.get_file_info(fs.FileSelector(root, recursive=False))
        if any(i.path.endswith(RECORD_SUFFIX) for i in existing):
            raise FileExistsError(f"{path} already holds binary record files")
    _register(df.sparkSession)
    df.select(F.col(record).alias("record")).write.format(FORMAT_NAME).mode("append").save(path)


def read_binary_records(spark: SparkSession, path: str) -> DataFrame:
    """Read binary record files back as ``(file, key, value, record)``; one task per file."""
    _register(spark)
    return spark.read.format(FORMAT_NAME).option("path", path).load()
