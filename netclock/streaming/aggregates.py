"""Streaming aggregation jobs whose results are independent of event arrival order.

State has a fixed size per key but is never evicted, so it grows with the event log.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netclock.definitions import MILESTONES, is_blocked
from netclock.functions.time import hour_start
from netclock.operators.clock import WorkingClock
from netclock.operators.events import latest_event, filter_timed_events
from netclock.operators.milestones import min_at_milestone
from netclock.session import overriding
from netclock.sources.inputs import empty_table
from netclock.sources.schemas import EVENT_COLUMNS, EVENT_LOG_SCHEMA
from netclock.sources.tables import UpsertTable
from netclock.streaming.job import StreamJob

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_ROWS_PER_STATE_PARTITION = 20_000_000


class AggregateJob(StreamJob):
    """Upserts the aggregate rows changed by each micro-batch into ``current``.

    The state store provider and partition count are fixed when the query first starts. RocksDB is used
    unless the session configures a provider. The partition count is derived from the event log's
    ``expected_rows`` if given, and otherwise from the session's shuffle partitions.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, key: str, expected_rows: int | None
    ):
        super().__init__(spark, folder)
        self.expected_rows = expected_rows
        schema = self.prepare(empty_table(spark, EVENT_LOG_SCHEMA)).schema
        self.current = UpsertTable(spark, f"{folder}/current", schema, [key])

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        conf_overrides = {
            name: value
            for name, value in _ROCKSDB_STATE_STORE_CONF.items()
            if self.spark.conf.get(name, None) is None
        }
        if self.expected_rows is not None:
            num_partitions = max(
                self.spark.sparkContext.defaultParallelism,
                self.expected_rows // _ROWS_PER_STATE_PARTITION,
            )
            conf_overrides["spark.sql.shuffle.partitions"] = str(num_partitions)
        with overriding(self.spark, conf_overrides):
            return super().start(stream_df, **trigger)

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate an event log, which can be a streaming or a batch DataFrame."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.current.has(batch_id):
            # Consume the replayed batch anyway: Spark commits its state only after all rows have been read.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.current.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.current.read()


class ProcessStateJob(AggregateJob):
    """Maintains the latest status, milestones and row count for each process."""

    def __init__(
        self, spark: SparkSession, folder: str, expected_rows: int | None = None
    ):
        super().__init__(spark, folder, "process_id", expected_rows)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_timed_events(stream_df)
            .groupBy("process_id")
            .agg(
                latest_event()["event_datetime"].alias("last_event_at"),
                latest_event()["process_status"].alias("last_status"),
                *[
                    min_at_milestone(milestone).alias(milestone.name)
                    for milestone in MILESTONES
                ],
                F.count("*").alias("row_count"),
            )
        )


class HourlyActivityJob(AggregateJob):
    """Counts distinct events per clock hour and flags working hours. Duplicates are dropped however late they arrive."""

    def __init__(
        self, calendar: DataFrame, folder: str, expected_rows: int | None = None
    ):
        self.clock = WorkingClock(calendar)
        super().__init__(calendar.sparkSession, folder, "hour_start", expected_rows)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hourly_counts_df = (
            filter_timed_events(stream_df)
            .select(*EVENT_COLUMNS)
            .dropDuplicates()
            .groupBy(hour_start("event_datetime").alias("hour_start"))
            .agg(
                F.count("*").alias("event_count"),
                F.count_if(is_blocked()).alias("block_events"),
            )
        )
        return self.clock.locate(hourly_counts_df, "hour_start").selectExpr(
            "hour_start",
            "range_start is not null as is_working",
            "event_count",
            "block_events",
        )
