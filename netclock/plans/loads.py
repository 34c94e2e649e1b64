"""Plans that load and maintain the fact table."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netclock.definitions import Milestone
from netclock.jobs.load import backfill_kpi_fact, load_configured_kpis, load_kpi_fact
from netclock.jobs.nightly import NightlyWarehouse, compare_states
from netclock.jobs.refresh import CurrentFact
from netclock.jobs.versions import update_fact_history
from netclock.jobs.warehouse import Warehouse
from netclock.operators.events import filter_inserted_before, filter_inserted_since
from netclock.operators.slices import Slices
from netclock.plans.inputs import RUN_DATE, Inputs
from netclock.session import new_scratch_path
from netclock.sources.schemas import FACT_ID_WIDTH

APPEND_DATES = (date(2024, 1, 1), RUN_DATE, RUN_DATE)
REFRESH_DATES = (date(2024, 1, 1), date(2024, 1, 16), RUN_DATE)
QUARTER_STARTS = (
    date(2023, 4, 1),
    date(2023, 7, 1),
    date(2023, 10, 1),
    date(2024, 1, 1),
)
# Batches of run dates; the fact history is compacted after each batch is loaded.
FOLDED_RUNS = ((date(2023, 12, 1), date(2024, 1, 1), date(2024, 1, 1)), (RUN_DATE,))
# These milestones also match the statuses of later stages; t3 also matches the declined status.
LENIENT_MILESTONES = (
    Milestone("t1", "ACTION_2", ["STATUS_2", "STATUS_3", "STATUS_4"]),
    Milestone("t2", "ACTION_2", ["STATUS_3", "STATUS_4"]),
    Milestone("t3", "ACTION_2", ["STATUS_4", "STATUS_7"]),
)


def process_kpi_fact(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the end-to-end job, loading each process's milestones and four KPIs into a new fact table."""
    inputs = Inputs(spark, data_dir)
    return load_kpi_fact(
        inputs.log, inputs.calendar, new_scratch_path(spark, "load"), run_date
    ).fact.read()


def create_kpi_table(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the fact table, enforcing its declared ID width, and return the loaded rows and rejected IDs."""
    inputs = Inputs(spark, data_dir)
    tables = load_kpi_fact(
        inputs.log,
        inputs.calendar,
        new_scratch_path(spark, "load"),
        run_date,
        id_width=FACT_ID_WIDTH,
    )
    loaded = tables.fact.read().withColumn("verdict", F.lit("loaded"))
    return loaded.unionByName(tables.rejected_ids.read(), allowMissingColumns=True)


def append_kpis(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = APPEND_DATES
) -> DataFrame:
    """Append a load of the log as of each run date and return the fact table, which retains every run's rows."""
    inputs = Inputs(spark, data_dir)
    target_path = new_scratch_path(spark, "load")
    load = partial(load_kpi_fact, slices=Slices.of(inputs.log, "event_datetime"))
    results = [
        load(filter_inserted_before(inputs.log, day), inputs.calendar, target_path, day)
        for day in run_dates
    ]
    return results[-1].fact.read()


def kpi_fact_status_lists(
    spark: SparkSession,
    data_dir: str,
    milestones: Sequence[Milestone] = LENIENT_MILESTONES,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load the fact table with multi-status milestones, so that skipped stages and declined processes are measured."""
    inputs = Inputs(spark, data_dir)
    target_path = new_scratch_path(spark, "load")
    return load_kpi_fact(
        inputs.log, inputs.calendar, target_path, run_date, milestones=milestones
    ).fact.read()


def kpi_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    first_run: date = APPEND_DATES[0],
    second_run: date = RUN_DATE,
) -> DataFrame:
    """Append two batches to a bucketed log table, loading the catalog fact table from it after each batch."""
    inputs = Inputs(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    warehouse.store_calendar(inputs.calendar)
    warehouse.store_log(filter_inserted_before(inputs.log, first_run))
    warehouse.load(first_run)
    warehouse.store_log(filter_inserted_since(inputs.log, first_run))
    return warehouse.load(second_run)


def resize_kpi_warehouse(
    spark: SparkSession,
    data_dir: str,
    first_run: date = APPEND_DATES[0],
    second_run: date = RUN_DATE,
) -> DataFrame:
    """Return the sizes of the three catalog tables after each stage: create, load, rebucket and load again."""
    inputs = Inputs(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    stage_stats = []

    def record_stage_stats() -> None:
        stage_stats.append(
            warehouse.describe().select(
                F.lit(len(stage_stats) + 1).alias("stage_no"), "*"
            )
        )

    warehouse.create(log_buckets=4, calendar_buckets=4, fact_buckets=4)
    record_stage_stats()
    warehouse.store_calendar(inputs.calendar)
    warehouse.store_log(filter_inserted_before(inputs.log, first_run))
    warehouse.load(first_run)
    record_stage_stats()
    warehouse.resize(warehouse.log_table, 32)
    warehouse.resize(warehouse.fact_table, 10)
    record_stage_stats()
    warehouse.store_log(filter_inserted_since(inputs.log, first_run))
    warehouse.load(second_run)
    record_stage_stats()
    return reduce(DataFrame.union, stage_stats).drop("advised_buckets")


def compact_fact_history(
    spark: SparkSession, data_dir: str, runs: Sequence[Sequence[date]] = FOLDED_RUNS
) -> DataFrame:
    """Compact multiple loads into an SCD Type 2 history of each process's fact values, with validity dates."""
    inputs = Inputs(spark, data_dir)
    target_path = new_scratch_path(spark, "load")
    load = partial(load_kpi_fact, slices=Slices.of(inputs.log, "event_datetime"))
    for run_dates in runs:
        results = [
            load(
                filter_inserted_before(inputs.log, day),
                inputs.calendar,
                target_path,
                day,
            )
            for day in run_dates
        ]
        history = update_fact_history(results[-1].fact.read(), f"{target_path}/history")
    return history.read()


def kpi_fact_incremental_upsert(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = REFRESH_DATES
) -> DataFrame:
    """Upsert the fact table on each run date and return one row per process, dated by its latest upsert."""
    inputs = Inputs(spark, data_dir)
    fact = CurrentFact(spark, new_scratch_path(spark, "fact"))
    for run_date in run_dates:
        fact.refresh(inputs.log, inputs.calendar, run_date)
    return fact.read()


def kpi_fact_backfill(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = QUARTER_STARTS
) -> DataFrame:
    """Backfill historical snapshots of the fact table, each built from the events before its date."""
    inputs = Inputs(spark, data_dir)
    return backfill_kpi_fact(
        inputs.log, inputs.calendar, new_scratch_path(spark, "snapshots"), dates
    ).read()


def kpi_restate_after_corrections(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Apply pending log corrections to a loaded fact table and return the KPIs that changed."""
    inputs = Inputs(spark, data_dir)
    fact = CurrentFact(spark, new_scratch_path(spark, "fact"))
    fact.load(inputs.log, inputs.calendar, run_date)
    return fact.restate_corrections(
        inputs.log, inputs.calendar, inputs.changes, run_date
    )


def kpi_restate_after_calendar_revision(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Apply calendar revisions to a loaded fact table and return the KPIs that changed."""
    inputs = Inputs(spark, data_dir)
    fact = CurrentFact(spark, new_scratch_path(spark, "fact"))
    fact.load(inputs.log, inputs.calendar, run_date)
    return fact.restate_calendar(
        inputs.log, inputs.calendar, inputs.revisions, run_date
    )


def nightly_warehouse_run(
    spark: SparkSession, data_dir: str, start_date: date = RUN_DATE
) -> DataFrame:
    """Ingest the feed, corrections and calendar revisions in one nightly run and diff each process's fact row."""
    inputs = Inputs(spark, data_dir)
    warehouse = NightlyWarehouse(spark, new_scratch_path(spark, "nightly"))
    before = warehouse.start(inputs.log, inputs.calendar, start_date)
    after = warehouse.run(
        inputs.feed, inputs.changes, inputs.revisions, start_date + timedelta(days=1)
    )
    return compare_states(before, after)


def configured_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs defined in the rules table, with one row per process and KPI."""
    inputs = Inputs(spark, data_dir)
    return load_configured_kpis(
        inputs.log, inputs.calendar, inputs.rules, new_scratch_path(spark, "configured")
    )


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    suffix = uuid.uuid4().hex
    table_names = [
        f"{table}_{suffix}"
        for table in (
            Warehouse.log_table,
            Warehouse.calendar_table,
            Warehouse.fact_table,
        )
    ]
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), *table_names)
