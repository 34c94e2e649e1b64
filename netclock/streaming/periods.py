"""Stream history tables partitioned by week, so that each batch reads only the partitions it needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netclock.functions.sql import as_column
from netclock.sources.inputs import read_parquet
from netclock.sources.schemas import EVENT_LOG_SCHEMA, INT, LONG, extend
from netclock.sources.tables import AppendOnlyTable

PERIOD_DAYS = 7
# Sentinel for null timestamps. Sorts before the period of any real timestamp.
NULL_TIME_PERIOD = -1_000_000_000


def get_period_id(time: Column | str) -> Column:
    """Return the ID of the period containing a timestamp. IDs increase with time."""
    period_id = F.floor(F.unix_date(F.to_date(as_column(time))) / PERIOD_DAYS).cast(
        "int"
    )
    return F.coalesce(period_id, F.lit(NULL_TIME_PERIOD))


class PeriodPartitionedTable(AppendOnlyTable):
    """An append-only table of numbered loads, each partitioned by the ``period`` of the SQL expression ``time``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, time: str):
        super().__init__(spark, path, schema)
        self.time = time

    def last_load(self) -> int:
        """Return the highest stored load ID, or -1 if there are no loads."""
        return max(map(_parse_partition_value, self.folder.names()), default=-1)

    def periods(self, load_id: int) -> list[int]:
        """Return the sorted IDs of the periods in which a load has rows."""
        return sorted(map(_parse_partition_value, self._load(load_id).names()))

    def read_where(self, partition_filter: Column) -> DataFrame:
        """Read the partitions matching a filter on ``load_id`` and ``period``, keeping the ``period`` column."""
        paths = [self.folder.path] if self.folder.exists() else []
        df = read_parquet(
            self.spark, paths, extend(self.schema, load_id=LONG, period=INT)
        )
        return df.filter(partition_filter).drop("load_id")

    def _write(self, df: DataFrame, path: str) -> None:
        with_period = df.withColumn("period", get_period_id(self.time))
        with_period.hint("rebalance", "period").write.partitionBy("period").parquet(
            path
        )


class EventHistoryTable(PeriodPartitionedTable):
    """Events partitioned by period. Rows with a null process ID are stored too, so a batch is written in a single pass.
    They go to the null-timestamp partition and are only returned by ``untimed``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            EVENT_LOG_SCHEMA,
            "if(process_id is null, null, event_datetime)",
        )

    def read(self, load_id: str | int | None = None) -> DataFrame:
        return super().read(load_id).filter("process_id is not null")

    def read_where(self, partition_filter: Column) -> DataFrame:
        return super().read_where(partition_filter).filter("process_id is not null")

    def untimed(self, load_id: int) -> DataFrame:
        """Return the rows of a load that have a null timestamp or process ID."""
        partition_dir = self._load(load_id) / f"period={NULL_TIME_PERIOD}"
        return read_parquet(
            self.spark,
            [partition_dir.path] if partition_dir.exists() else [],
            self.schema,
        )


def _parse_partition_value(folder_name: str) -> int:
    return int(folder_name.partition("=")[2])
