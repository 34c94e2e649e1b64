"""Parse a stream of JSON messages into the typed event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netclock.jobs.ingest import IngestTarget
from netclock.sources.feed import parse_json_lines
from netclock.streaming.job import StreamJob


class MessageIngestJob(StreamJob):
    """Append the feed's valid ``json`` messages to ``log`` and route the rest to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.tables = IngestTarget(spark, folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_json_lines(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.tables.store(batch, batch_id)

    def result(self) -> DataFrame:
        return self.tables.outcomes()
