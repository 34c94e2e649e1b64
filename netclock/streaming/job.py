"""Base class for streaming jobs, and helpers for reading files or replaying a stored table as a stream."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from netclock.session import new_scratch_path

# Each row group is read by a single task, so small row groups keep all cores busy when a batch has only a few files.
_ROW_GROUP_BYTES = 8 << 20


class StreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoint under one directory."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def start(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        """Start or resume the job. ``trigger_options`` are passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/_checkpoint")
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before its micro-batches are passed to ``store``."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the latest batch."""


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def replay(df: DataFrame, batches: int = 3) -> DataFrame:
    """Replay a stored table as a stream of roughly ``batches`` micro-batches, to backfill a job's tables."""
    spark = df.sparkSession
    staging_path = new_scratch_path(spark, "replay")
    writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
        staging_path
    )
    file_count = len(spark.read.schema(df.schema).parquet(staging_path).inputFiles())
    return read_stream(spark, staging_path, df.schema, math.ceil(file_count / batches))
