"""Parquet-backed output tables.

Every write creates a new subdirectory and commits it with an atomic rename, so a failed or interrupted
run leaves the table unchanged and does not affect readers. Committed data is never modified or deleted.
Each table assumes a single writer at a time.
"""

from __future__ import annotations

import copy
import hashlib
import json
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from datetime import UTC, date, datetime
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netclock.functions.sql import quoted
from netclock.session import TASK_ROWS_CONF, get_int_conf, run_concurrently
from netclock.sources.folders import HadoopPath
from netclock.sources.inputs import SchemaError, read_parquet, validate_schema
from netclock.sources.schemas import FLAG, LONG, extend

ROWS_PER_BUCKET = 10_000_000
MAX_BUCKETS = 1 << 16

# Each bucket split costs an extra file or scan, so a split is sized at several times the rows of a normal task.
_TASKS_PER_PART = 4
# Each key range adds a branch to the query plan. At this limit, ranges get larger instead of more numerous.
_MAX_RANGES = 64
_SAMPLES_PER_RANGE = 200


class _TableDefinition(NamedTuple):
    columns: str
    keys: str
    buckets: int
    check: str


class AppendOnlyTable:
    """An append-only table with one ``load_id=`` partition per append."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.folder = HadoopPath(spark, path)

    def append(self, df: DataFrame, load_id: str | int | None = None) -> None:
        """Append ``df``, matching columns by name. Does nothing if ``load_id`` is already committed."""
        append_to_tables({self: df}, load_id)

    def has(self, load_id: str | int) -> bool:
        """Return whether this load has been committed."""
        return self._load(load_id).exists()

    def load_ids(self) -> list[str]:
        """Return the IDs of the committed loads."""
        return [name.removeprefix("load_id=") for name in self.folder.names()]

    def read(self, load_id: str | int | None = None) -> DataFrame:
        """Read all rows committed so far, or only those of ``load_id``."""
        directory = self.folder if load_id is None else self._load(load_id)
        return read_parquet(
            self.spark, [directory.path] if directory.exists() else [], self.schema
        )

    def _load(self, load_id: str | int) -> HadoopPath:
        return self.folder / f"load_id={load_id}"

    def _conform(self, df: DataFrame) -> DataFrame:
        return validate_schema(df, self.schema, f"The load for {self.folder.path}")

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)


def append_to_tables(
    dfs_by_table: Mapping[AppendOnlyTable, DataFrame], load_id: str | int | None = None
) -> None:
    """Append to several tables concurrently, committing only after all writes finish. The first table commits last.

    Tables that already contain ``load_id`` are skipped.
    """
    if load_id is None:
        load_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    with ExitStack() as stack:
        writes = [
            partial(
                table._write,
                table._conform(df),
                stack.enter_context(table._load(load_id).publishing()),
            )
            for table, df in dfs_by_table.items()
            if not table.has(load_id)
        ]
        run_concurrently(next(iter(dfs_by_table)).spark, *writes)


def route_and_append(
    df: DataFrame,
    routes: Mapping[AppendOnlyTable, Column],
    load_id: str | int | None = None,
) -> None:
    """Filter ``df`` by each table's condition, select that table's columns, and write with ``append_to_tables``."""
    append_to_tables(
        {
            table: df.filter(condition).select(table.schema.names)
            for table, condition in routes.items()
        },
        load_id,
    )


def estimate_bucket_count(spark: SparkSession, row_count: int) -> int:
    """Estimate a bucket count for ``row_count`` rows that uses the whole cluster and fits each bucket in one task."""
    return min(
        max(2, spark.sparkContext.defaultParallelism, row_count // ROWS_PER_BUCKET),
        MAX_BUCKETS,
    )


class BucketedTable(AppendOnlyTable):
    """An append-only table bucketed by its keys, so that joins and aggregations on them avoid a shuffle.

    The table is created if it does not exist, with ``buckets`` buckets or a count estimated from ``expected_rows``.
    Its columns, keys, bucket count and SQL ``check`` constraint are persisted with the data and apply to all later
    sessions: a row that violates the check or a not-null constraint fails the whole load. If appended rows have
    a ``lane`` salt column from ``SaltBuckets``, a hot key's bucket is written by multiple tasks. Every bucket is
    written by multiple tasks if ``expected_rows`` is too large for one task per bucket.

    Data is stored in ``folder``, which is ``path`` initially and a directory under ``path/_resized`` after a resize.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        expected_rows: int = 0,
        check: str = "true",
        buckets: int | None = None,
    ):
        self._home = HadoopPath(spark, path)
        self.keys = list(keys)
        self.expected_rows = expected_rows
        super().__init__(spark, self._layouts()[-1].path, schema)
        self._define(
            (
                estimate_bucket_count(spark, expected_rows)
                if buckets is None
                else _validate_bucket_count(buckets)
            ),
            check,
        )

    def expecting(self, row_count: int) -> BucketedTable:
        """Return a copy of this table object configured for an append of about ``row_count`` rows."""
        table = copy.copy(self)
        table.expected_rows = row_count
        return table

    def key_ranges(self) -> list[Column]:
        """Return range predicates on the first key that divide buckets into task-sized splits; empty for small buckets.

        Every row matches exactly one predicate. Files are sorted by key, so a range scan skips the other ranges' pages.
        """
        key, df = F.col(self.keys[0]), self.read()
        row_count = df.count()
        num_ranges = min(self._parts(row_count), _MAX_RANGES)
        if num_ranges == 1:
            return []
        sample_df = df.select(key).sample(
            fraction=min(1.0, num_ranges * _SAMPLES_PER_RANGE / row_count), seed=0
        )
        sampled_keys = sample_df.agg(F.sort_array(F.collect_list(key))).first()[0]
        if not sampled_keys:
            return []
        bounds = list(
            dict.fromkeys(
                sampled_keys[len(sampled_keys) * index // num_ranges]
                for index in range(1, num_ranges)
            )
        )
        inner_ranges = [(key >= low) & (key < high) for low, high in pairwise(bounds)]
        return [key.isNull() | (key < bounds[0]), *inner_ranges, key >= bounds[-1]]

    @contextmanager
    def resizing(self, buckets: int) -> Iterator[BucketedTable]:
        """Yield a table with the same definition but a new bucket count, which replaces this table on success.

        This table is unchanged until then. The new table retains any loads committed by an interrupted resize
        to the same bucket count.
        """
        layout_version = (
            0
            if self.folder.path == self._home.path
            else int(self.folder.path.rpartition("/")[2].split("-")[0])
        )
        resized_table = copy.copy(self)
        resized_table.buckets = _validate_bucket_count(buckets)
        resized_table.folder = (
            self._home / "_resized" / f"{layout_version + 1:06d}-{buckets}"
        )
        yield resized_table
        resized_table._define(buckets, self.check)
        self.folder, self.buckets = resized_table.folder, buckets

    def register(self, name: str) -> DataFrame:
        """Register the loads committed so far as table ``name`` in the session catalog, and read them through it.

        The catalog table also has a ``load_id`` column. Raises ``SchemaError`` if another table already uses the name.
        """
        location = self._location_of(name)
        if location not in (None, *(layout.path for layout in self._layouts())):
            raise SchemaError(
                f"{name} is taken by a table other than {self._home.path}"
            )
        if location == self.folder.path:
            self.spark.catalog.recoverPartitions(name)
        else:
            # Recover partitions under a staging name so that queries never see an empty table.
            database, dot, _ = name.rpartition(".")
            staging_name = f"{database}{dot}{_new_staging_name()}"
            self.spark.sql(f"CREATE TABLE {staging_name} {self._clauses()}")
            self.spark.catalog.recoverPartitions(staging_name)
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")
        return self.spark.table(name).drop("load_id")

    def read_bucketed(self) -> DataFrame:
        """Read the table through the session catalog so that the optimizer can use its bucketing."""
        return self.register(
            f"netclock_{hashlib.sha256(self._clauses().encode()).hexdigest()[:32]}"
        )

    def key_counts(self) -> DataFrame:
        """Return each key with its ``row_count`` and the ``bucket_no`` of the files that contain it."""
        bucket_no = (
            F.regexp_extract("file_name", r"_(\d+)\.[^_]*$", 1)
            .cast("int")
            .alias("bucket_no")
        )
        counts_per_file_df = (
            self.read_bucketed().groupBy(*self.keys, "_metadata.file_name").count()
        )
        return counts_per_file_df.groupBy(*self.keys, bucket_no).agg(
            F.sum("count").alias("row_count")
        )

    def _parts(self, row_count: int) -> int:
        """Return the number of splits per bucket, one task each, for a total of ``row_count`` rows."""
        return max(
            1,
            math.ceil(
                row_count
                / (
                    self.buckets
                    * _TASKS_PER_PART
                    * get_int_conf(self.spark, TASK_ROWS_CONF)
                )
            ),
        )

    def _clauses(self) -> str:
        return (
            f"({self.schema.toNullable().toDDL()}, load_id string) USING parquet PARTITIONED BY (load_id)"
            f" CLUSTERED BY ({', '.join(self.keys)}) INTO {self.buckets} BUCKETS LOCATION {quoted(self.folder.path)}"
        )

    def _layouts(self) -> list[HadoopPath]:
        """Return the table's data directories, oldest first. A resize is included only once its definition is written."""
        resized_dir = self._home / "_resized"
        return [
            self._home,
            *(
                resized_dir / name
                for name in resized_dir.names()
                if (resized_dir / name / "_definition").exists()
            ),
        ]

    def _location_of(self, name: str) -> str | None:
        """Return an external table's location, an empty string for a view or managed table, or None if not found."""
        if not self.spark.catalog.tableExists(name):
            return None
        details = dict(
            row[:2]
            for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        )
        return (
            HadoopPath(self.spark, details["Location"]).path
            if details.get("Type") == "EXTERNAL"
            else ""
        )

    def _define(self, buckets: int, check: str) -> None:
        """Load and validate the persisted table definition, or persist this one if none exists."""
        definition_dir = self.folder / "_definition"
        stored = declared = _TableDefinition(
            self.schema.toDDL(), ", ".join(self.keys), buckets, check
        )
        if definition_dir.exists():
            stored = _TableDefinition(
                **json.loads(definition_dir.read_file(definition_dir.names()[0]))
            )
        else:
            with definition_dir.publishing() as staging_path:
                HadoopPath(self.spark, staging_path).write_file(
                    "table.json", json.dumps(declared._asdict()).encode()
                )
        if (stored.columns, stored.keys) != (declared.columns, declared.keys):
            raise SchemaError(
                f"{self._home.path} was created as ({stored.columns}), distributed by {stored.keys}"
            )
        self.buckets, self.check = stored.buckets, stored.check

    def _conform(self, df: DataFrame) -> DataFrame:
        # The partition count is a multiple of the bucket count, so each task writes one bucket, except for salted hot keys.
        key_hash = F.hash(*self.keys).cast("long")
        num_partitions = self.buckets * self._parts(self.expected_rows)
        partition_id = F.pmod(
            key_hash + F.col("lane") if "lane" in df.columns else key_hash,
            num_partitions,
        ).cast("int")
        return self._checked(
            super()._conform(
                df.repartitionById(num_partitions, partition_id).drop("lane")
            )
        )

    def _checked(self, df: DataFrame) -> DataFrame:
        not_null_checks = [
            f"{field.name} is not null" for field in self.schema if not field.nullable
        ]
        constraint_sql = " and ".join([*not_null_checks, f"({self.check})"])
        violation_error = F.raise_error(
            f"A row for {self.folder.path} breaks its constraints: {constraint_sql}"
        )
        first_column = self.schema.names[0]
        return df.withColumn(
            first_column,
            F.when(F.expr(constraint_sql), F.col(first_column)).otherwise(
                violation_error
            ),
        )

    def _write(self, df: DataFrame, path: str) -> None:
        # Spark supports bucketed writes only to catalog tables. This one is external, so dropping it keeps the files.
        staging_name = _new_staging_name()
        df.write.bucketBy(self.buckets, self.keys).sortBy(self.keys).saveAsTable(
            staging_name, "parquet", path=path
        )
        self.spark.sql(f"DROP TABLE {staging_name}")


class UpsertTable:
    """A merge-on-read table with one current row per key, updated by versioned upserts.

    Each upsert writes only the changed rows as a delta, which readers merge with the latest full snapshot. Once there
    are more than ``max_upserts`` deltas, they are compacted into a new snapshot; older directories can then be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_upserts: int = 16,
    ):
        self.spark = spark
        self.schema = schema
        self.folder = HadoopPath(spark, path)
        self.keys = list(keys)
        self.max_upserts = max_upserts

    def version(self, up_to: int | None = None) -> int | None:
        """Return the latest version, which is committed atomically with its rows, or None for a new table."""
        names = self._names(up_to)
        return int(names[-1].split("-")[0]) if names else None

    def has(self, version: int) -> bool:
        """Return whether the table is at this version or a later one."""
        current_version = self.version()
        return current_version is not None and current_version >= version

    def read(self, up_to: int | None = None) -> DataFrame:
        """Read the current rows, or those as of version ``up_to``. Later upserts do not affect the returned DataFrame."""
        snapshot_paths, delta_paths = self._live_paths(up_to)
        snapshot_df = read_parquet(self.spark, snapshot_paths, self.schema)
        if not delta_paths:
            return snapshot_df
        changes_df = read_parquet(
            self.spark, delta_paths, extend(self.schema, _removed=FLAG, _version=LONG)
        )
        latest_first_window = Window.partitionBy(*self.keys).orderBy(
            F.desc("_version"), "_removed"
        )
        upserted_df = changes_df.withColumn(
            "_age", F.row_number().over(latest_first_window)
        ).filter("_age = 1 and not _removed")
        return upserted_df.select(*snapshot_df.columns).unionByName(
            snapshot_df.join(changes_df, self.keys, "left_anti")
        )

    def row_bound(self) -> int:
        """Return an upper bound on the row count. Superseded and deleted rows are included to avoid a shuffle."""
        snapshot_paths, delta_paths = self._live_paths()
        return read_parquet(
            self.spark, snapshot_paths + delta_paths, self.schema
        ).count()

    def written(self, version: int) -> DataFrame:
        """Return only the rows inserted or updated by a committed version."""
        version_dir = next(
            name for name in self._names(version) if name.startswith(f"{version:018d}")
        )
        df = read_parquet(
            self.spark,
            f"{self.folder.path}/{version_dir}",
            extend(self.schema, _removed=FLAG),
        )
        return df.filter("_removed is not true").drop("_removed")

    def upsert(
        self, df: DataFrame, version: int | None = None, remove: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``remove``, then upsert ``df``. Does nothing if the table has already reached ``version``."""
        if version is None:
            version = (self.version() or 0) + 1
        elif self.has(version):
            return
        df = validate_schema(df, self.schema, f"The upsert for {self.folder.path}")
        path_prefix = f"{self.folder.path}/{version:018d}"
        snapshot_paths, delta_paths = self._live_paths()
        if not snapshot_paths:
            write_parquet_atomically(df, f"{path_prefix}-full")
            return
        changes_df = df.withColumn("_removed", F.lit(False))
        if remove is not None:
            changes_df = changes_df.unionByName(
                remove.selectExpr(*self.keys, "true as _removed"),
                allowMissingColumns=True,
            )
        write_parquet_atomically(
            changes_df.withColumn("_version", F.lit(version).cast("long")),
            f"{path_prefix}-changes",
        )
        if len(delta_paths) >= self.max_upserts:
            write_parquet_atomically(self.read(), f"{path_prefix}-full")

    def _names(self, up_to: int | None) -> list[str]:
        return [
            name
            for name in self.folder.names()
            if up_to is None or int(name.split("-")[0]) <= up_to
        ]

    def _live_paths(self, up_to: int | None = None) -> tuple[list[str], list[str]]:
        """Return the paths of the latest full snapshot, if any, and of the deltas written after it."""
        paths = [f"{self.folder.path}/{name}" for name in self._names(up_to)]
        snapshot_index = max(
            (index for index, path in enumerate(paths) if path.endswith("-full")),
            default=0,
        )
        return paths[snapshot_index : snapshot_index + 1], paths[snapshot_index + 1 :]


class GroupedUpsertTable(UpsertTable):
    """An ``UpsertTable`` that allows multiple rows per key. An upsert replaces all rows for each key it contains."""

    def read(self, up_to: int | None = None) -> DataFrame:
        snapshot_paths, delta_paths = self._live_paths(up_to)
        return (
            self._newest(self._layers(up_to))
            if delta_paths
            else read_parquet(self.spark, snapshot_paths, self.schema)
        )

    def read_among(self, wanted: DataFrame, condition: str = "true") -> DataFrame:
        """Read the current rows that match ``wanted``, which has a subset of the key columns, shuffling once on those.

        Only rows matching the SQL ``condition`` are shuffled and returned. Every version of a key must have such a row.
        """
        versions_df = self._layers().filter(f"_removed or ({condition})")
        return self._newest(
            versions_df.join(wanted, wanted.columns, "left_semi").repartition(
                *wanted.columns
            )
        )

    def stored_keys(self, up_to: int | None = None) -> DataFrame:
        """Return the stored keys without a shuffle, so the result may include duplicates and deleted keys."""
        return self._layers(up_to).select(*self.keys)

    def _layers(self, up_to: int | None = None) -> DataFrame:
        snapshot_paths, delta_paths = self._live_paths(up_to)
        return read_parquet(
            self.spark,
            snapshot_paths + delta_paths,
            extend(self.schema, _removed=FLAG, _version=LONG),
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        # Snapshot rows have a null version, so the comparison must be null-safe.
        versions_df = versions_df.withColumn(
            "_newest", F.max("_version").over(Window.partitionBy(*self.keys))
        )
        return versions_df.filter(
            "_version <=> _newest and _removed is not true"
        ).select(*self.schema.names)


class SnapshotTable:
    """A table with one snapshot directory per date. Rebuilding a date supersedes its earlier builds."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.folder = HadoopPath(spark, path)

    def has(self, snapshot_date: date) -> bool:
        """Return whether a complete snapshot exists for this date."""
        return bool((self.folder / snapshot_date.isoformat()).names())

    def replace(self, snapshot_date: date, df: DataFrame) -> DataFrame:
        """Replace this date's snapshot with ``df`` and return the written data. Other dates are unaffected."""
        date_dir = self.folder / snapshot_date.isoformat()
        build_number = (
            max(
                (int(name.removeprefix("build-")) for name in date_dir.names()),
                default=0,
            )
            + 1
        )
        df = validate_schema(df, self.schema, f"The snapshot for {date_dir.path}")
        return write_parquet_atomically(df, f"{date_dir.path}/build-{build_number:06d}")

    def read(self) -> DataFrame:
        """Read the latest build of every date."""
        date_dirs = [self.folder / name for name in self.folder.names()]
        latest_paths = [
            f"{date_dir.path}/{build}"
            for date_dir in date_dirs
            for build in date_dir.names()[-1:]
        ]
        return read_parquet(self.spark, latest_paths, self.schema)


def write_parquet_atomically(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically write ``df`` to a new Parquet directory and return a DataFrame that reads it back."""
    with HadoopPath(df.sparkSession, path).publishing() as staging_path:
        df.write.partitionBy(*partition_by).parquet(staging_path)
    return read_parquet(df.sparkSession, path, df.schema)


def _validate_bucket_count(buckets: int) -> int:
    if not 1 <= buckets <= MAX_BUCKETS:
        raise ValueError(
            f"A table has between 1 and {MAX_BUCKETS} buckets, not {buckets}."
        )
    return buckets


def _new_staging_name() -> str:
    return f"netclock_staging_{uuid.uuid4().hex}"
