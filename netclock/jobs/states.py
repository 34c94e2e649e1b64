"""Store the log, calendar and fact table as a series of atomically published snapshots.

Each snapshot is one directory, committed with a single rename. An incremental snapshot holds only the rows that its
run added to each table and the keys they replace, so nightly writes are proportional to the batch size. A *full*
snapshot holds all rows as plain Parquet; earlier directories are no longer read and can be expired. Row counts are
recorded at write time, so later steps can be planned without a scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netclock.operators.changes import EVENT_KEY
from netclock.operators.salting import SaltBuckets, Lookup
from netclock.sources import schemas
from netclock.sources.folders import HadoopPath
from netclock.sources.inputs import empty_table, read_parquet, validate_schema

TABLES = {
    "log": schemas.EVENT_LOG_SCHEMA,
    "calendar": schemas.CALENDAR_SCHEMA,
    "fact": schemas.KPI_FACT_SCHEMA,
    "accepted_lines": schemas.build_schema(line_id=schemas.LONG),
    "rejected_lines": schemas.extend(schemas.FEED_SCHEMA, verdict=schemas.TEXT),
    "accepted_changes": schemas.CHANGES_SCHEMA,
    "rejected_changes": schemas.extend(schemas.CHANGES_SCHEMA, fault=schemas.TEXT),
    "revisions": schemas.CALENDAR_REVISIONS_SCHEMA,
}

_UPSERT_KEYS = {"log": EVENT_KEY, "calendar": ("day_id",), "fact": ("process_id",)}
_IS_CURRENT = "state_no >= coalesce(replaced_in, 0)"
_ROW_COUNT_NAME = "_row_count"


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of all ``TABLES`` as of one run. ``folders`` lists a full snapshot and the increments since."""

    spark: SparkSession
    folders: tuple[str, ...]

    def read(self, table: str, key_filter: Lookup | None = None) -> DataFrame:
        """Read a table. With ``key_filter``, only the matching rows are extracted, in one scan, and materialized."""
        return self._current(table, self._replaced(table), key_filter)

    def log_sizes(self) -> DataFrame:
        """Return the number of ``log_rows`` for each process, including duplicates."""
        replaced_keys = self._replaced("log")
        if (
            replaced_keys is None
            or replaced_keys.is_small
            or not replaced_keys.spares_others
        ):
            return (
                self._current("log", replaced_keys)
                .groupBy("process_id")
                .agg(F.count("*").alias("log_rows"))
            )
        # In one pass, count possibly replaced rows by event and all others by process. Pre-aggregating removes skew
        # from the join. The other rows' null keys match nothing, since a change always has a complete event key.
        flagged = replaced_keys.mark_possible_matches(
            self._stacked("log", TABLES["log"]), "may_be_replaced"
        )
        event_key_cols = [
            F.when(F.col("may_be_replaced"), F.col(key)).alias(key)
            for key in EVENT_KEY
            if key != "process_id"
        ]
        counts = flagged.groupBy("process_id", *event_key_cols, "state_no").count()
        current = counts.join(replaced_keys.table, list(EVENT_KEY), "left").filter(
            _IS_CURRENT
        )
        return current.groupBy("process_id").agg(F.sum("count").alias("log_rows"))

    def row_bound(self, table: str) -> int:
        """Return an upper bound on a table's row count without scanning it. Replaced rows are included."""
        return sum(
            _count_rows_written(self.spark, folder, table) for folder in self.folders
        )

    def added(self, table: str) -> DataFrame:
        """Return only the rows that this snapshot's run wrote to a table."""
        return read_parquet(self.spark, f"{self.folders[-1]}/{table}", TABLES[table])

    def _replaced(self, table: str) -> Lookup | None:
        """Return each replaced key with the last snapshot it was ``replaced_in``, or None if there can be none."""
        if table not in _UPSERT_KEYS or len(self.folders) == 1:
            return None
        keys = _UPSERT_KEYS[table]
        replaced = self._stacked(
            f"{table}_replaced",
            StructType([TABLES[table][key] for key in keys]),
            first=1,
        )
        return Lookup(
            replaced.groupBy(*keys).agg(F.max("state_no").alias("replaced_in")), keys
        )

    def _current(
        self, table: str, replaced_keys: Lookup | None, key_filter: Lookup | None = None
    ) -> DataFrame:
        df = self._stacked(table, TABLES[table])
        if key_filter:
            df = key_filter.extract(df)
        if replaced_keys:
            salt_buckets = (
                None
                if key_filter or replaced_keys.is_small
                else SaltBuckets.of(df, replaced_keys.keys, self.row_bound(table))
            )
            df = replaced_keys.join(df, "left", salt_buckets).filter(_IS_CURRENT)
        return df.select(*TABLES[table].names)

    def _stacked(self, name: str, schema: StructType, first: int = 0) -> DataFrame:
        dfs = (
            read_parquet(self.spark, f"{folder}/{name}", schema)
            for folder in self.folders[first:]
        )
        return reduce(
            DataFrame.union,
            (
                df.withColumn("state_no", F.lit(index))
                for index, df in enumerate(dfs, first)
            ),
        )


@dataclass(frozen=True)
class PendingSnapshot:
    """A staged snapshot that is not yet visible to readers. Every table must be written to it."""

    spark: SparkSession
    folder: str

    def write(
        self,
        table: str,
        df: DataFrame | None = None,
        replacing: DataFrame | None = None,
    ) -> DataFrame:
        """Write ``df`` (empty if None), superseding earlier rows with keys in ``replacing``. Returns the written rows."""
        path = f"{self.folder}/{table}"
        schema = TABLES[table]
        df = (
            empty_table(self.spark, schema)
            if df is None
            else validate_schema(df, schema, f"The table {table}")
        )
        if replacing is not None:
            # A nightly batch has few rows spread over many tasks. Rebalance so later reads don't face many small files.
            df = df.hint("rebalance")
            replacing.select(*_UPSERT_KEYS[table]).hint("rebalance").write.parquet(
                f"{path}_replaced"
            )
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.parquet(path)
        HadoopPath(self.spark, path).write_file(
            _ROW_COUNT_NAME, str(observation.get["rows"]).encode()
        )
        return read_parquet(self.spark, path, schema)

    def row_count(self, table: str) -> int:
        """Return the number of rows written to a table."""
        return _count_rows_written(self.spark, self.folder, table)


class SnapshotStore:
    """Manages the snapshots under one directory. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = HadoopPath(spark, path)

    def current(self) -> Snapshot:
        """Return the latest published snapshot."""
        snapshot_dirs = [self.folder / name for name in self.folder.names()]
        if not snapshot_dirs:
            raise FileNotFoundError(f"{self.folder.path} holds no state yet.")
        last_full_index = next(
            i
            for i in reversed(range(len(snapshot_dirs)))
            if (snapshot_dirs[i] / "_whole").exists()
        )
        return Snapshot(
            self.spark,
            tuple(
                snapshot_dir.path for snapshot_dir in snapshot_dirs[last_full_index:]
            ),
        )

    @contextmanager
    def publishing(
        self, previous: Snapshot | None, is_whole: bool = False
    ) -> Iterator[PendingSnapshot]:
        """Yield the pending snapshot that follows ``previous``, and publish it on success.

        Raises ``FileExistsError`` if a concurrent run has published that snapshot first.
        """
        version = int(previous.folders[-1].rpartition("-")[2]) + 1 if previous else 0
        with (self.folder / f"state-{version:09d}").publishing() as staging:
            yield PendingSnapshot(self.spark, staging)
            if is_whole:
                HadoopPath(self.spark, f"{staging}/_whole").create()


def _count_rows_written(spark: SparkSession, snapshot_path: str, table: str) -> int:
    """Return the number of rows that one snapshot added to a table, counting them if no count was recorded."""
    table_dir = HadoopPath(spark, f"{snapshot_path}/{table}")
    if (table_dir / _ROW_COUNT_NAME).exists():
        return int(table_dir.read_file(_ROW_COUNT_NAME))
    return read_parquet(spark, table_dir.path, TABLES[table]).count()
