"""Streaming sources and sinks. Each query processes all available data and then stops.

A rerun resumes from the checkpoint, so the same code can be scheduled at any frequency.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType


def build_file_stream_reader(
    spark: SparkSession,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataStreamReader:
    """Build a stream reader that picks up every new file, regardless of age.

    By default, Spark skips files more than a week older than the latest one. It also allows only
    one batch size limit, so ``files_per_batch`` takes precedence over ``bytes_per_batch``.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else reader
    )


def watch_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a streaming DataFrame."""
    return build_file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID. A batch may be replayed after a restart."""
    _run_until_complete(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint_path,
    )


def _run_until_complete(writer: DataStreamWriter, checkpoint_path: str) -> None:
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class StreamTable:
    """An append-only table written by Spark's exactly-once file sink. Also usable as a streaming source."""

    spark: SparkSession
    path: str

    def append(self, stream_df: DataFrame) -> None:
        _run_until_complete(
            stream_df.writeStream.format("parquet").option("path", f"{self.path}/rows"),
            f"{self.path}/_checkpoint",
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/rows")

    def read_stream(self, schema: StructType) -> DataFrame:
        return watch_folder(self.spark, f"{self.path}/rows", schema)
