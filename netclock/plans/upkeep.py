"""Plans that ingest, validate and maintain the event log and the calendars."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netclock.jobs import upkeep, validation
from netclock.jobs.drafting import draft_calendar
from netclock.jobs.ingest import ingest_csv_lines
from netclock.plans.inputs import RUN_DATE, Inputs
from netclock.reports import traffic
from netclock.session import new_scratch_path, run_concurrently
from netclock.sources.inputs import TABLE_SCHEMAS, table_path
from netclock.sources.tables import write_parquet_atomically

QUIET_SINCE = date(2023, 10, 1)
DRAFTED_DAYS = (date(2023, 1, 2), date(2024, 1, 31))

_RUN_ID = RUN_DATE.isoformat()


def ingest_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed's CSV lines and return each one's validation result, with typed values if accepted."""
    return ingest_csv_lines(
        Inputs(spark, data_dir).feed, new_scratch_path(spark, "ingest")
    ).outcomes()


def validate_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and processes that fail each validation check, reading the log with its stored schema."""
    log = spark.read.parquet(table_path(data_dir, "process_tracking"))
    return validation.validate_log(
        log, Inputs(spark, data_dir).calendar, new_scratch_path(spark, "failures")
    )


def validate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid, duplicate and overlapping rows in the shared and per-site calendars."""
    inputs = Inputs(spark, data_dir)
    return validation.validate_calendars(inputs.calendar, inputs.site_calendars)


def distribute_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log and calendar as bucketed tables and return each key's row count and bucket number."""
    inputs = Inputs(spark, data_dir)

    def bucket_and_count(table_name: str, *bucket_keys: str) -> DataFrame:
        table = upkeep.distribute(
            inputs.table(table_name),
            TABLE_SCHEMAS[table_name],
            bucket_keys,
            new_scratch_path(spark, table_name),
        )
        return table.key_counts().withColumn("table_name", F.lit(table_name))

    log_counts, calendar_counts = run_concurrently(
        spark,
        lambda: bucket_and_count("process_tracking", "process_id"),
        lambda: bucket_and_count("working_calendar", "day_id", "valid_range_start_id"),
    )
    return log_counts.unionByName(calendar_counts, allowMissingColumns=True).select(
        "table_name",
        "process_id",
        "day_id",
        "valid_range_start_id",
        "row_count",
        "bucket_no",
    )


def merge_log_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending inserts, updates and deletes into a persisted copy of the log."""
    inputs = Inputs(spark, data_dir)
    return upkeep.merge_changes(
        inputs.log, inputs.changes, new_scratch_path(spark, "merged"), _RUN_ID
    )


def repair_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log with misspelled IDs and codes and invalid timestamps corrected, flagging each repair."""
    inputs = Inputs(spark, data_dir)
    return upkeep.repair_log(
        inputs.log, inputs.registry, new_scratch_path(spark, "repaired"), _RUN_ID
    )


def infer_working_calendar(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = DRAFTED_DAYS
) -> DataFrame:
    """Return each hour's activity with two working-time flags: one from the calendar, one inferred from the log."""
    inputs = Inputs(spark, data_dir)
    return draft_calendar(
        inputs.log, *period, new_scratch_path(spark, "draft"), inputs.calendar
    ).hours


def dedupe_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log to one row per event."""
    return upkeep.compact_log(
        Inputs(spark, data_dir).log, new_scratch_path(spark, "compacted"), _RUN_ID
    ).read()


def archive_finished_processes(
    spark: SparkSession, data_dir: str, quiet_since: date = QUIET_SINCE
) -> DataFrame:
    """Archive finished, inactive processes and return the sizes of the live log and each archive month."""
    return upkeep.archive_finished(
        Inputs(spark, data_dir).log,
        quiet_since,
        new_scratch_path(spark, "archive"),
        _RUN_ID,
    )


def sample_whole_processes(
    spark: SparkSession, data_dir: str, share: float = 0.05
) -> DataFrame:
    """Return each process's row counts in the log and in a deterministic audit sample of complete histories."""
    return upkeep.sample_processes(
        Inputs(spark, data_dir).log, share, new_scratch_path(spark, "sample")
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving and out-of-order rows per load date."""
    return traffic.profile_late_arrivals(Inputs(spark, data_dir).log)


def kpi_settling_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how many days after a span ends its KPI can still change due to late-arriving rows."""
    return traffic.profile_kpi_settling(Inputs(spark, data_dir).log)


def approx_active_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active and blocked processes per day, week and month from persisted daily sketches."""
    sketches = write_parquet_atomically(
        traffic.build_daily_sketches(Inputs(spark, data_dir).log),
        new_scratch_path(spark, "sketches"),
    )
    return traffic.active_processes(sketches)


def approx_heavy_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: processes that account for at least 0.5% of the log's rows."""
    return traffic.find_heavy_hitters(Inputs(spark, data_dir).log)
