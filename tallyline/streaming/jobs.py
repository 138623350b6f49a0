"""Streaming jobs: word counts, traffic totals and cell upserts over arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.operators import cells as cl
from tallyline.operators import traffic as tr
from tallyline.operators.text import merge_partial_counts, word_count_delimited
from tallyline.streaming.snapshots import ChangeStore

COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
# Wide, so that only the final totals have to fit 64 bits.
TOTALS_SCHEMA = T.StructType(
    [T.StructField("subscriber", T.StringType())] + [T.StructField(c, T.DecimalType(28, 0)) for c in tr.COUNTER_FIELDS]
)
CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)


def _text_stream(spark: SparkSession, input_dir: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .option("lineSep", "\n")  # a CR inside a line does not end it
        .load(input_dir)
        .select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"))
    )


def _counts(spark: SparkSession, state_dir: str) -> ChangeStore:
    return ChangeStore(spark, f"{state_dir}/counts", COUNT_SCHEMA, merge_partial_counts)


def _totals(spark: SparkSession, state_dir: str) -> ChangeStore:
    return ChangeStore(spark, f"{state_dir}/totals", TOTALS_SCHEMA, tr.wide_totals)


def _cells(spark: SparkSession, state_dir: str) -> ChangeStore:
    return ChangeStore(spark, f"{state_dir}/cells", CELL_SCHEMA, cl.latest_cells)


def _run(stream: DataFrame, merge, checkpoint_location: str, available_now: bool, name: str):
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_location).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def word_count_stream(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    files_per_batch: int = 20,
    available_now: bool = True,
):
    """Keep ``word TAB``-token counts current as text files land in ``input_dir``.

    Returns the streaming query (already finished when ``available_now``).
    :func:`latest_counts` gives the current counts.
    """
    store = _counts(spark, state_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.publish(word_count_delimited(batch), batch_id)

    return _run(_text_stream(spark, input_dir, files_per_batch), merge, f"{state_dir}/checkpoint", available_now, "word_count_stream")


def traffic_totals_stream(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    files_per_batch: int = 20,
    available_now: bool = True,
):
    """Keep per-subscriber totals current as hourly log files land in ``input_dir``.

    Each batch quarantines its invalid lines under ``quarantine/batch=<id>``
    and publishes its own totals.  Late or out-of-order files only add their
    own lines, so the final totals do not depend on arrival order.
    """
    store = _totals(spark, state_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("line_no", F.lit(None).cast("bigint"))
        tr.rejected_traffic(lines).write.mode("overwrite").parquet(f"{state_dir}/quarantine/batch={batch_id:012d}")
        store.publish(tr.wide_totals(tr.parse_traffic(lines)), batch_id)

    return _run(_text_stream(spark, input_dir, files_per_batch), merge, f"{state_dir}/checkpoint", available_now, "traffic_totals_stream")


def cells_upsert_stream(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    files_per_batch: int = 4,
    available_now: bool = True,
):
    """Merge puts arriving as Parquet files into the stored cell table.

    The merge is the cell table's max rule, which is idempotent and
    order-free, so batching, arrival order and replays never change the
    final table.
    """
    store = _cells(spark, state_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.publish(cl.latest_cells(batch), batch_id)

    stream = spark.readStream.schema(CELL_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)
    return _run(stream, merge, f"{state_dir}/checkpoint", available_now, "cells_upsert_stream")


def latest_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    return _counts(spark, state_dir).latest()


def latest_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    return tr.checked_totals(_totals(spark, state_dir).latest())


def latest_cells(spark: SparkSession, state_dir: str) -> DataFrame:
    return _cells(spark, state_dir).latest()
