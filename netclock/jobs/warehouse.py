"""Store the log, calendar and fact table as bucketed catalog tables, so loads compute KPIs without shuffling events.

A load runs one task per log bucket, or per ID range within a large bucket. Use ``describe`` to see when a table
needs more buckets, and ``resize`` to rebucket it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netclock.definitions import KPI_NAMES
from netclock.functions.time import coalesce_zero
from netclock.jobs.load import build_id_constraint, load_kpi_fact
from netclock.jobs.upkeep import distribute, rebucket_table
from netclock.session import run_concurrently
from netclock.sources.folders import HadoopPath
from netclock.sources.inputs import SchemaError, create_single_row_df
from netclock.sources.schemas import (
    CALENDAR_SCHEMA,
    EVENT_LOG_SCHEMA,
    INT,
    KPI_FACT_SCHEMA,
    LONG,
    TEXT,
    build_schema,
)
from netclock.sources.tables import BucketedTable, estimate_bucket_count

TABLE_SIZES = build_schema(
    table_role=TEXT,
    bucket_count=INT,
    row_count=LONG,
    key_count=LONG,
    kpi_minutes=LONG,
    advised_buckets=INT,
)

_TABLE_LAYOUTS = {
    "log": (EVENT_LOG_SCHEMA, ["process_id"]),
    "calendar": (CALENDAR_SCHEMA, ["day_id", "valid_range_start_id"]),
    "fact": (KPI_FACT_SCHEMA, ["process_id"]),
}


@dataclass(frozen=True)
class Warehouse:
    """Three bucketed tables under one ``folder``. Each job registers the tables it uses in the session catalog."""

    spark: SparkSession
    folder: str
    log_table: str = "process_tracking"
    calendar_table: str = "working_calendar"
    fact_table: str = "process_kpis"

    def create(
        self,
        log_buckets: int,
        calendar_buckets: int,
        fact_buckets: int,
        id_width: int | None = None,
    ) -> None:
        """Create the empty tables. If this is skipped, each table's bucket count is derived from its first write.

        Existing tables are left unchanged. Raises ``SchemaError`` if one has a different definition.

        :param id_width: the maximum process ID length that the fact table accepts.
        """

        def create_table(role: str, num_buckets: int, constraint: str = "true") -> None:
            table = BucketedTable(
                self.spark,
                f"{self.folder}/{role}",
                *_TABLE_LAYOUTS[role],
                check=constraint,
                buckets=num_buckets,
            )
            if (table.buckets, table.check) != (num_buckets, constraint):
                raise SchemaError(
                    f"The {role} table exists with {table.buckets} buckets and the check {table.check}."
                )
            table.register(self._names[role])

        run_concurrently(
            self.spark,
            lambda: create_table("log", log_buckets),
            lambda: create_table("calendar", calendar_buckets),
            lambda: create_table("fact", fact_buckets, build_id_constraint(id_width)),
        )

    def store_log(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append log rows, unchanged, bucketed by process ID. A ``load_id`` that is already stored is skipped."""
        distribute(df, *_TABLE_LAYOUTS["log"], f"{self.folder}/log", load_id).register(
            self.log_table
        )

    def store_calendar(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append calendar rows, unchanged, bucketed by day and opening hour."""
        distribute(
            df, *_TABLE_LAYOUTS["calendar"], f"{self.folder}/calendar", load_id
        ).register(self.calendar_table)

    def load(self, run_date: date | None = None, **options) -> DataFrame:
        """Run ``load_kpi_fact`` on the stored tables and return the full fact table from the catalog."""
        log = self._open("log")
        calendar = self._open("calendar").register(self.calendar_table)
        options |= {
            "fact_table": self.fact_table,
            "in_buckets": log.register(self.log_table),
        }
        load_kpi_fact(
            log.read(),
            calendar,
            self.folder,
            run_date,
            id_ranges=log.key_ranges(),
            **options,
        )
        return self.spark.table(self.fact_table).select(*KPI_FACT_SCHEMA.names)

    def resize(self, table_name: str, num_buckets: int | None = None) -> None:
        """Change a table's bucket count with ``rebucket_table``. By default, grow it to the recommended count.

        The table keeps its name, columns, keys and constraints, and later appends use the new buckets.
        """
        role = next(
            (
                role
                for role, catalog_name in self._names.items()
                if catalog_name.lower() == table_name.lower()
            ),
            None,
        )
        if role is None:
            raise ValueError(
                f"{table_name} is none of the tables {', '.join(self._names.values())}."
            )
        table = self._open(role)
        table.register(table_name)
        rebucket_table(
            table,
            (
                max(table.buckets, self._sizes(role)[-1])
                if num_buckets is None
                else num_buckets
            ),
        )
        table.register(table_name)

    def describe(self) -> DataFrame:
        """Return current ``TABLE_SIZES`` statistics for each existing table. Only the fact table has ``kpi_minutes``."""
        roles = [role for role in _TABLE_LAYOUTS if self._exists(role)]
        if not roles:
            raise FileNotFoundError(f"{self.folder} holds no table yet.")
        stats_dfs = [
            create_single_row_df(
                self.spark,
                *[
                    F.lit(value).cast(f.dataType).alias(f.name)
                    for f, value in zip(TABLE_SIZES, stats)
                ],
            )
            for stats in run_concurrently(
                self.spark, *[partial(self._sizes, role) for role in roles]
            )
        ]
        return reduce(DataFrame.union, stats_dfs)

    @property
    def _names(self) -> dict[str, str]:
        return {
            "log": self.log_table,
            "calendar": self.calendar_table,
            "fact": self.fact_table,
        }

    def _exists(self, role: str) -> bool:
        return HadoopPath(self.spark, f"{self.folder}/{role}").exists()

    def _open(self, role: str) -> BucketedTable:
        if not self._exists(role):
            raise FileNotFoundError(f"{self.folder} holds no {role} table yet.")
        return BucketedTable(self.spark, f"{self.folder}/{role}", *_TABLE_LAYOUTS[role])

    def _sizes(self, role: str) -> tuple:
        table, is_fact = self._open(role), role == "fact"
        minutes = (
            sum(coalesce_zero(name).cast("long") for name in KPI_NAMES)
            if is_fact
            else F.lit(0)
        )
        # Read the table as plain files so that a low bucket count does not limit parallelism.
        per_key = (
            table.read()
            .groupBy(*table.keys)
            .agg(F.count("*").alias("rows"), F.sum(minutes).alias("minutes"))
        )
        row_count, key_count, minutes = per_key.agg(
            coalesce_zero("sum(rows)"), F.count("*"), coalesce_zero("sum(minutes)")
        ).first()
        # A load scans the entire log, but appends only one row per process to the fact table.
        recommended_buckets = estimate_bucket_count(
            self.spark, key_count if is_fact else row_count
        )
        return (
            role,
            table.buckets,
            row_count,
            key_count,
            minutes if is_fact else None,
            recommended_buckets,
        )
