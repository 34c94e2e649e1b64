"""Full load: compute the KPIs for every process in the log and append them to the fact table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netclock.definitions import Milestone, build_standard_kpis
from netclock.jobs.runs import fingerprint, run_once
from netclock.operators.clock import WorkingClock, has_valid_hours
from netclock.operators.events import filter_events_before
from netclock.operators.kpi_variants import incomplete_rules, kpis_by_rules
from netclock.operators.kpis import kpi_fact
from netclock.operators.slices import Slices
from netclock.session import run_concurrently
from netclock.sources.folders import HadoopPath
from netclock.sources.inputs import read_parquet
from netclock.sources.schemas import (
    CALENDAR_SCHEMA,
    EVENT_LOG_SCHEMA,
    INT,
    KPI_FACT_SCHEMA,
    TEXT,
    TIME,
    build_schema,
)
from netclock.sources.tables import (
    ROWS_PER_BUCKET,
    AppendOnlyTable,
    BucketedTable,
    SnapshotTable,
    append_to_tables,
    estimate_bucket_count,
)

REJECTED_IDS = build_schema(process_id=TEXT, verdict=TEXT)
CONFIGURED_KPIS = build_schema(
    process_id=TEXT, kpi_name=TEXT, span_start=TIME, span_end=TIME, net_minutes=INT
)


@dataclass(frozen=True)
class LoadTarget:
    """The output tables of a load, stored under one directory."""

    fact: BucketedTable
    quarantine: AppendOnlyTable
    invalid_calendar: AppendOnlyTable
    rejected_ids: AppendOnlyTable

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        expected_rows: int = 0,
        id_width: int | None = None,
    ) -> LoadTarget:
        """Open the tables, creating the fact table (bucketed by ``process_id``) if it does not exist."""
        return cls(
            BucketedTable(
                spark,
                f"{path}/fact",
                KPI_FACT_SCHEMA,
                ["process_id"],
                expected_rows,
                build_id_constraint(id_width),
            ),
            AppendOnlyTable(spark, f"{path}/quarantine", EVENT_LOG_SCHEMA),
            AppendOnlyTable(spark, f"{path}/invalid_calendar", CALENDAR_SCHEMA),
            AppendOnlyTable(spark, f"{path}/rejected_ids", REJECTED_IDS),
        )


def build_id_constraint(id_width: int | None) -> str:
    """Return a SQL check constraint limiting process ids to ``id_width`` characters; ``None`` means no limit."""
    return "true" if id_width is None else f"length(process_id) <= {id_width}"


def load_kpi_fact(
    log: DataFrame,
    calendar: DataFrame,
    target: str,
    run_date: date | None = None,
    *,
    tie_break: str | None = None,
    id_width: int | None = None,
    load_id: str | None = None,
    milestones: Iterable[Milestone] = (),
    fact_table: str | None = None,
    in_buckets: DataFrame | None = None,
    id_ranges: Sequence[Column] = (),
    slices: Slices | None = None,
) -> LoadTarget:
    """Atomically append one fact row per process, and write invalid input rows to reject tables.

    Log rows without a process id are quarantined and invalid calendar rows are reported.

    :param id_width: maximum process id length. Longer ids and null ids are recorded as rejected. If this
        load creates the fact table, the limit becomes a table constraint.
    :param load_id: idempotency key, so that a retry appends nothing. Without it, every run appends.
    :param milestones: custom definitions overriding any of ``t0`` to ``t5``.
    :param fact_table: name under which to register the fact table in the session catalog.
    :param in_buckets: the same log as a table bucketed by process. Only processes too large for one task are then
        shuffled; these come from ``log``, which is best read as plain files. Does not affect the result.
    :param id_ranges: the bucketed table's ``key_ranges``, used to split a large bucket across several tasks.
    :param slices: range boundaries over the event order, precomputed for this log or a larger one. Passing them
        avoids counting and sampling the log, and does not affect the result.
    """
    spark = log.sparkSession
    kpis = build_standard_kpis(milestones)
    order_cols = ["event_datetime", tie_break] if tie_break else ["event_datetime"]
    row_count = slices.row_count if slices else log.count()
    clock, resolved_slices, tables = run_concurrently(
        spark,
        lambda: WorkingClock(calendar),
        lambda: slices or Slices.of(log, *order_cols, row_count=row_count),
        lambda: LoadTarget.open(
            spark, target, _estimate_process_count(log, row_count, target), id_width
        ),
    )
    if fact_table:
        # Register first so that a name conflict fails the load before any rows are appended.
        tables.fact.register(fact_table)
    rejects_by_table = {
        tables.quarantine: log.filter("process_id is null").select(
            *EVENT_LOG_SCHEMA.names
        ),
        tables.invalid_calendar: calendar.filter(~has_valid_hours()).select(
            *CALENDAR_SCHEMA.names
        ),
    }
    if id_width is not None:
        id_error = F.when(F.isnull("process_id"), "null_id").when(
            F.length("process_id") > id_width, "id_too_long"
        )
        rejected = log.select("process_id", id_error.alias("verdict")).filter(
            "verdict is not null"
        )
        rejects_by_table[tables.rejected_ids] = rejected.distinct()
        log = log.filter(id_error.isNull())
        in_buckets = (
            None if in_buckets is None else in_buckets.filter(id_error.isNull())
        )
    partition_options = {
        "slices": resolved_slices,
        "in_buckets": in_buckets,
        "id_ranges": id_ranges,
    }
    fact = kpi_fact(
        log, clock, run_date, kpis=kpis, tie_break=tie_break, **partition_options
    )
    append_to_tables({tables.fact: fact, **rejects_by_table}, load_id)
    if fact_table:
        tables.fact.register(fact_table)
    return tables


def backfill_kpi_fact(
    log: DataFrame,
    calendar: DataFrame,
    target: str,
    dates: Iterable[date],
    resume: bool = False,
) -> SnapshotTable:
    """Overwrite each date's snapshot with the fact rows computed from the events before that date.

    With ``resume``, dates that already have a snapshot are skipped, so an interrupted run can be completed.
    """
    snapshots = SnapshotTable(log.sparkSession, target, KPI_FACT_SCHEMA)
    clock = WorkingClock(calendar)
    slices = Slices.of(log, "event_datetime")

    def write_snapshot(day: date) -> None:
        snapshots.replace(
            day, kpi_fact(filter_events_before(log, day), clock, day, slices=slices)
        )

    pending_dates = [
        day for day in sorted(set(dates)) if not (resume and snapshots.has(day))
    ]
    run_concurrently(
        log.sparkSession, *[partial(write_snapshot, day) for day in pending_dates]
    )
    return snapshots


def load_configured_kpis(
    log: DataFrame,
    calendar: DataFrame,
    rules: DataFrame,
    target: str,
    run_id: str | None = None,
) -> DataFrame:
    """Write the KPIs defined by ``rules`` to ``kpis``, and those missing a start or end to ``incomplete_rules``.

    A run is identified by ``run_id``, or else by a fingerprint of its inputs. Repeating a run is a no-op; a different
    run raises ``FileExistsError``.
    """
    spark = log.sparkSession

    def write_outputs(output_dir: str) -> None:
        run_concurrently(
            spark,
            lambda: incomplete_rules(rules).write.parquet(
                f"{output_dir}/incomplete_rules"
            ),
            lambda: kpis_by_rules(log, WorkingClock(calendar), rules).write.parquet(
                f"{output_dir}/kpis"
            ),
        )

    run_once(spark, target, run_id or fingerprint(log, calendar, rules), write_outputs)
    return read_parquet(spark, f"{target}/kpis", CONFIGURED_KPIS)


def _estimate_process_count(log: DataFrame, row_count: int, target: str) -> int:
    """Estimate how many fact rows a load adds, counting distinct processes only if that affects the bucket count."""
    min_buckets = estimate_bucket_count(log.sparkSession, 0)
    if (
        row_count <= min_buckets * ROWS_PER_BUCKET
        or HadoopPath(log.sparkSession, f"{target}/fact").exists()
    ):
        return row_count
    return log.agg(F.approx_count_distinct("process_id")).first()[0]
