"""Streaming reads and sink helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marquee.sources.storage import path_exists


def stream_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    name_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` (only names matching ``name_glob``),
    read with ``schema``; ``max_files_per_trigger`` bounds the size of each micro-batch."""
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start a query that processes everything available now, in as many micro-batches as the
    source allows, and wait until it stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def batch_writer(table_path: str):
    """A ``foreachBatch`` function writing each micro-batch to ``<table>/batch=<id>``.

    A replayed batch id writes the same rows to the same folder, so the table holds each batch
    exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    return write


def read_batches(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """All micro-batch folders of a table, as one DataFrame with ``batch``."""
    with_batch = StructType(list(schema.fields) + [StructField("batch", LongType())])
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], with_batch)
    return spark.read.schema(with_batch).parquet(table_path)


def read_latest_batch(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The rows of the newest micro-batch folder: the current result of a complete-mode query."""
    batches = read_batches(spark, table_path, schema)
    latest = batches.agg(F.max("batch").alias("batch"))
    return batches.join(F.broadcast(latest), "batch", "left_semi").drop("batch")
