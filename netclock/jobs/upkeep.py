"""Maintenance jobs for the stored event log. Each job writes a new table and leaves its input unchanged.

Jobs that accept a ``run_id`` write their target once: a retry is a no-op, and a different run raises
``FileExistsError``. Without a ``run_id``, a run is identified by a fingerprint of its inputs, which costs an extra scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netclock.definitions import T5
from netclock.functions.time import instant, month_start
from netclock.jobs.runs import run_conflict_error, fingerprint, run_once
from netclock.operators.changes import apply_changes, change_rejection_reason
from netclock.operators.events import (
    arrival_date,
    deduplicate_events,
    filter_timed_events,
)
from netclock.operators.milestones import min_at_milestone
from netclock.operators.repairs import IS_REPAIRED, REPAIR_FLAGS, repair_rows
from netclock.operators.salting import SaltBuckets, Lookup
from netclock.session import run_concurrently
from netclock.sources.inputs import create_single_row_df, read_parquet
from netclock.sources.schemas import DAY, EVENT_LOG_SCHEMA, LONG, TEXT, extend
from netclock.sources.tables import BucketedTable, write_parquet_atomically

_SAMPLE_HASH_BUCKETS = 1_000_000


def distribute(
    df: DataFrame,
    schema: StructType,
    keys: Sequence[str],
    target: str,
    load_id: str | None = None,
) -> BucketedTable:
    """Append the rows, unchanged, to a table bucketed by ``keys``. A ``load_id`` that is already stored is skipped."""
    salt_buckets = SaltBuckets.of(df, keys)
    table = BucketedTable(df.sparkSession, target, schema, keys, salt_buckets.row_count)
    table.append(salt_buckets.assign(df), load_id)
    return table


def rebucket_table(table: BucketedTable, num_buckets: int) -> None:
    """Change a table's bucket count, preserving its rows and the loads they belong to.

    Each load is copied separately, then the table switches over atomically. An interrupted run leaves the table
    unchanged, and a retry copies only the missing loads. The old files are retained for in-flight queries.
    """
    if num_buckets == table.buckets:
        return

    def copy_load(load_id: str, new_table: BucketedTable) -> None:
        df = table.read(load_id)
        salt_buckets = SaltBuckets.of(df, table.keys)
        new_table.expecting(salt_buckets.row_count).append(
            salt_buckets.assign(df), load_id
        )

    with table.resizing(num_buckets) as new_table:
        while missing := [
            load_id for load_id in table.load_ids() if not new_table.has(load_id)
        ]:
            run_concurrently(
                table.spark,
                *[partial(copy_load, load_id, new_table) for load_id in missing],
            )


def store_by_arrival(
    log: DataFrame, target: str, run_id: str | None = None
) -> DataFrame:
    """Write the log partitioned by ``arrival_date``, so that a refresh finds new rows by partition pruning."""
    dated_log = log.withColumn("arrival_date", arrival_date()).hint(
        "rebalance", "arrival_date"
    )
    run_once(
        log.sparkSession,
        target,
        run_id or fingerprint(log),
        dated_log.write.partitionBy("arrival_date").parquet,
    )
    return read_parquet(
        log.sparkSession, target, extend(EVENT_LOG_SCHEMA, arrival_date=DAY)
    )


def compact_log(
    log: DataFrame, target: str, run_id: str | None = None
) -> BucketedTable:
    """Write the deduplicated log, bucketed by process, with each event's number of ``copies``. KPIs are unaffected."""
    load_id = fingerprint(run_id or log)
    salt_buckets = SaltBuckets.of(log)
    table = BucketedTable(
        log.sparkSession,
        target,
        extend(EVENT_LOG_SCHEMA, copies=LONG),
        ["process_id"],
        salt_buckets.row_count,
    )
    if table.folder.names() and not table.has(load_id):
        raise run_conflict_error(table.folder.path)
    table.append(salt_buckets.assign(deduplicate_events(log)), load_id)
    return table


def merge_changes(
    log: DataFrame, changes: DataFrame, target: str, run_id: str | None = None
) -> DataFrame:
    """Apply the changes, writing the merged log to ``target/log`` and invalid changes to ``target/quarantine``.

    Both outputs are published in one atomic step. Returns the merged log as stored.
    """
    spark = log.sparkSession
    invalid_changes = changes.withColumn("fault", change_rejection_reason()).filter(
        "fault is not null"
    )

    def write_outputs(staging_path: str) -> None:
        run_concurrently(
            spark,
            lambda: invalid_changes.write.parquet(f"{staging_path}/quarantine"),
            lambda: apply_changes(log, changes).write.parquet(f"{staging_path}/log"),
        )

    run_once(spark, target, run_id or fingerprint(log, changes), write_outputs)
    return read_parquet(spark, f"{target}/log", EVENT_LOG_SCHEMA)


def repair_log(
    log: DataFrame, registry: DataFrame, target: str, run_id: str | None = None
) -> DataFrame:
    """Apply ``repair_rows``, writing the log to ``target/log`` and changed rows, old and new, to ``target/repairs``.

    Both outputs are published in one atomic step. Returns the repaired log with flags that show what changed.
    """
    spark = log.sparkSession
    repaired = repair_rows(log, registry)

    def write_outputs(staging_path: str) -> None:
        run_concurrently(
            spark,
            lambda: repaired.select(*EVENT_LOG_SCHEMA.names).write.parquet(
                f"{staging_path}/log"
            ),
            lambda: repaired.filter(IS_REPAIRED).write.parquet(
                f"{staging_path}/repairs"
            ),
        )

    run_once(
        spark,
        target,
        run_id or fingerprint(log, registry.select("process_id")),
        write_outputs,
    )
    return repaired.select(*EVENT_LOG_SCHEMA.names, *REPAIR_FLAGS.values())


def archive_finished(
    log: DataFrame, quiet_since: date, target: str, run_id: str | None = None
) -> DataFrame:
    """Split the log into ``store=archive``, with a folder per ``done_month``, and ``store=live``.

    A process is archived whole once it has reached its last milestone and has no event from
    ``quiet_since`` on. Returns the size of each folder.
    """
    spark = log.sparkSession
    partition_cols = ["store", "done_month"]

    def write_outputs(staging_path: str) -> None:
        finished = (
            filter_timed_events(log)
            .groupBy("process_id")
            .agg(
                month_start(min_at_milestone(T5)).alias("done_month"),
                F.max("event_datetime").alias("last_event"),
            )
            .filter(
                F.isnotnull("done_month") & (F.col("last_event") < instant(quiet_since))
            )
            .drop("last_event")
        )
        store = F.expr("if(done_month is null, 'live', 'archive')")
        Lookup(finished).join(log, "left").withColumn("store", store).write.partitionBy(
            *partition_cols
        ).parquet(staging_path)

    run_once(spark, target, (run_id or fingerprint(log), quiet_since), write_outputs)
    stored = read_parquet(
        spark, target, extend(EVENT_LOG_SCHEMA, store=TEXT, done_month=DAY)
    )
    live_placeholder = create_single_row_df(spark, "'live' as store", "0 as weight")
    return (
        stored.selectExpr(*partition_cols, "process_id", "1 as weight")
        .unionByName(live_placeholder, allowMissingColumns=True)
        .groupBy(*partition_cols)
        .agg(
            F.count_distinct("process_id").alias("process_count"),
            F.sum("weight").alias("row_count"),
        )
    )


def sample_processes(log: DataFrame, fraction: float, target: str) -> DataFrame:
    """Write the full histories of about ``fraction`` of the processes, sampled deterministically by ID hash.

    Returns every process with its ``row_count`` in the log and the number of ``sampled_rows`` written.
    """
    is_sampled = (
        F.pmod(F.xxhash64("process_id"), _SAMPLE_HASH_BUCKETS)
        < fraction * _SAMPLE_HASH_BUCKETS
    )
    rows_with_id = log.filter("process_id is not null")
    sample = write_parquet_atomically(rows_with_id.filter(is_sampled), target)
    return (
        rows_with_id.selectExpr("process_id", "1 as in_log")
        .unionByName(
            sample.selectExpr("process_id", "1 as in_sample"), allowMissingColumns=True
        )
        .groupBy("process_id")
        .agg(
            F.count("in_log").alias("row_count"),
            F.count("in_sample").alias("sampled_rows"),
        )
    )
