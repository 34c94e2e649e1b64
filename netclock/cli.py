"""Run the jobs that measure net working time between process milestones.

An input is a Parquet path, or table:NAME, orc:PATH, json:PATH or csv:PATH.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netclock.definitions import Milestone
from netclock.functions.time import instant
from netclock.jobs import upkeep
from netclock.jobs.drafting import draft_calendar
from netclock.jobs.ingest import ingest_csv_lines
from netclock.jobs.load import backfill_kpi_fact, load_kpi_fact
from netclock.jobs.nightly import NightlyWarehouse
from netclock.jobs.refresh import CurrentFact
from netclock.jobs.states import TABLES
from netclock.jobs.validation import validate_log
from netclock.jobs.versions import update_fact_history
from netclock.jobs.warehouse import Warehouse
from netclock.operators.clock import WorkingClock
from netclock.plans.catalog import all_plans
from netclock.reports.audit import compute_repair_impact
from netclock.session import build_session
from netclock.sources import schemas
from netclock.sources.inputs import read_log_with_arrival_date, read_source
from netclock.sources.tables import write_parquet_atomically
from netclock.streaming.histories import LiveFactJob
from netclock.streaming.job import read_stream
from netclock.streaming.journal import AlertJournalJob


def load(
    log: DataFrame,
    calendar: DataFrame,
    target: str,
    run_date=None,
    id_width=None,
    load_id=None,
    milestones=(),
    fact_table=None,
    in_buckets=False,
) -> None:
    """Compute the KPIs for every process and append them to the fact table."""
    options = {
        "id_width": id_width,
        "load_id": load_id,
        "milestones": milestones,
        "fact_table": fact_table,
    }
    load_kpi_fact(
        log,
        calendar,
        target,
        run_date,
        in_buckets=log if in_buckets else None,
        **options,
    )


def create_tables(
    warehouse: Warehouse, log_buckets, calendar_buckets, fact_buckets, id_width=None
) -> None:
    """Create empty log, calendar and fact tables in the catalog with the given bucket counts."""
    warehouse.create(log_buckets, calendar_buckets, fact_buckets, id_width)


def distribute(
    warehouse: Warehouse, log: DataFrame, calendar=None, load_id=None
) -> None:
    """Append log rows, and optionally calendar rows, to the bucketed catalog tables."""
    warehouse.store_log(log, load_id)
    if calendar is not None:
        warehouse.store_calendar(calendar, load_id)


def load_distributed(
    warehouse: Warehouse, run_date=None, id_width=None, load_id=None, milestones=()
) -> None:
    """Load the fact table from the bucketed tables, computing each process's KPIs within its bucket."""
    warehouse.load(run_date, id_width=id_width, load_id=load_id, milestones=milestones)


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Show the row count, keys, and current and recommended bucket counts of each bucketed table."""
    return warehouse.describe()


def resize_table(warehouse: Warehouse, table: str, buckets=None) -> None:
    """Change the bucket count of a bucketed table."""
    warehouse.resize(table, buckets)


def start_nightly(
    log: DataFrame, calendar: DataFrame, target: str, run_date: date
) -> None:
    """Write a log, a calendar and their fact table as the initial state for nightly runs."""
    NightlyWarehouse(log.sparkSession, target).start(log, calendar, run_date)


def nightly(
    feed: DataFrame,
    changes: DataFrame,
    revisions: DataFrame,
    target: str,
    run_date: date,
) -> None:
    """Ingest new feed lines, corrections and calendar revisions, and publish all tables atomically."""
    warehouse = NightlyWarehouse(feed.sparkSession, target)
    old_state = warehouse.current()
    new_state = warehouse.run(feed, changes, revisions, run_date)
    for table in TABLES:
        print(
            f"{table}: {0 if new_state == old_state else new_state.added(table).count()} rows written"
        )


def read_nightly(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Show or export a table from the latest nightly state, such as log, calendar, fact or rejected_lines."""
    if table not in TABLES:
        raise SystemExit(f"The table must be one of {', '.join(TABLES)}.")
    return NightlyWarehouse(spark, target).current().read(table)


def fold_history(fact: DataFrame, target: str) -> None:
    """Merge new fact table loads into a history table with one row per version of each process's KPIs."""
    update_fact_history(fact, target)


def refresh(
    spark: SparkSession, log: str, calendar: DataFrame, target: str, run_date: date
) -> None:
    """Refresh the current fact table (one row per process) up to the run date."""
    CurrentFact(spark, target).refresh(
        read_log_with_arrival_date(spark, log), calendar, run_date
    )


def backfill(
    log: DataFrame, calendar: DataFrame, target: str, dates: list[date], resume=False
) -> None:
    """Rebuild historical snapshots of the fact table."""
    backfill_kpi_fact(log, calendar, target, dates, resume)


def restate_events(
    log: DataFrame, calendar: DataFrame, changes: DataFrame, target: str, run_date: date
) -> DataFrame:
    """Apply event corrections to a refreshed fact table and show the KPIs that changed."""
    return CurrentFact(log.sparkSession, target).restate_corrections(
        log, calendar, changes, run_date
    )


def restate_calendar(
    log: DataFrame,
    calendar: DataFrame,
    revisions: DataFrame,
    target: str,
    run_date: date,
) -> DataFrame:
    """Apply calendar revisions to a refreshed fact table and show the KPIs that changed."""
    return CurrentFact(log.sparkSession, target).restate_calendar(
        log, calendar, revisions, run_date
    )


def ingest(feed: DataFrame, target: str) -> None:
    """Load the feed's new CSV lines into a typed log table, quarantining invalid lines."""
    ingest_csv_lines(feed, target)


def validate(log: DataFrame, calendar: DataFrame, target: str) -> DataFrame:
    """Count the log's validation failures by type and write the failing rows."""
    return validate_log(log, calendar, target)


def merge(log: DataFrame, changes: DataFrame, target: str, run_id=None) -> None:
    """Write a copy of the log with inserts, updates and deletes applied."""
    upkeep.merge_changes(log, changes, target, run_id)


def repair(log: DataFrame, registry: DataFrame, target: str, run_id=None) -> None:
    """Write a copy of the log with misspelled ids and codes and invalid timestamps fixed, plus an audit trail."""
    upkeep.repair_log(log, registry, target, run_id)


def preview_repair(
    log: DataFrame, registry: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Show the KPIs that repairing the log would add, change or remove."""
    return compute_repair_impact(log, registry, WorkingClock(calendar))


def infer_calendar(
    log: DataFrame, first_day: date, last_day: date, target: str, calendar=None
) -> DataFrame:
    """Infer a calendar from log activity and show it or, given an existing calendar, the days on which they differ."""
    draft = draft_calendar(log, first_day, last_day, target, calendar)
    report = draft.calendar if calendar is None else draft.disagreements
    return report.orderBy(*report.columns)


def compact(log: DataFrame, target: str, run_id=None) -> None:
    """Write a deduplicated copy of the log with one row per event."""
    upkeep.compact_log(log, target, run_id)


def store_by_arrival(log: DataFrame, target: str, run_id=None) -> None:
    """Write a copy of the log partitioned by arrival date, so that refreshes can prune partitions."""
    upkeep.store_by_arrival(log, target, run_id)


def archive(log: DataFrame, quiet_since: date, target: str, run_id=None) -> DataFrame:
    """Split the log into an archive of finished, inactive processes and a live log."""
    return upkeep.archive_finished(log, quiet_since, target, run_id)


def check_alerts(
    spark: SparkSession, arrivals: str, calendar: DataFrame, target: str, now: datetime
) -> DataFrame:
    """Ingest new log files from a directory, advance to the given time and show the alerts that changed."""
    journal = AlertJournalJob(calendar, target)
    journal.drain(read_stream(spark, arrivals, schemas.EVENT_LOG_SCHEMA))
    journal.advance(now)
    return journal.result().filter(F.col("checked_at") == instant(now))


def stream(
    spark: SparkSession, arrivals: str, calendar: DataFrame, target: str, every=None
) -> None:
    """Keep a fact table up to date by streaming log files from a directory."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    LiveFactJob(calendar, target).start(
        read_stream(spark, arrivals, schemas.EVENT_LOG_SCHEMA), **trigger
    ).awaitTermination()


def plan(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a built-in plan on a directory of input tables."""
    return all_plans()[name](spark, data_dir)


def plans() -> None:
    """List the built-in plans."""
    for name, plan_fn in all_plans().items():
        print(f"{name}: {inspect.getdoc(plan_fn)}")


def _milestone(text: str) -> Milestone:
    name, rule = text.split("=", 1)
    content, statuses = rule.split(":", 1)
    return Milestone(name, content, statuses.split(","))


_COMMANDS = (
    load,
    create_tables,
    distribute,
    load_distributed,
    describe_tables,
    resize_table,
    start_nightly,
    nightly,
    read_nightly,
    fold_history,
    refresh,
    backfill,
    restate_events,
    restate_calendar,
    ingest,
    validate,
    merge,
    repair,
    preview_repair,
    infer_calendar,
    compact,
    store_by_arrival,
    archive,
    stream,
    check_alerts,
    plan,
    plans,
)

# Each command parameter maps to a CLI option, defined in _INPUT_SCHEMAS or _ARG_OPTIONS. Inputs are read into
# DataFrames, unless the parameter is annotated as str. A warehouse is specified by its directory and table names.
_INPUT_SCHEMAS = {
    "log": schemas.EVENT_LOG_SCHEMA,
    "calendar": schemas.CALENDAR_SCHEMA,
    "changes": schemas.CHANGES_SCHEMA,
    "revisions": schemas.CALENDAR_REVISIONS_SCHEMA,
    "feed": schemas.FEED_SCHEMA,
    "registry": schemas.REGISTRY_SCHEMA,
    "fact": schemas.KPI_FACT_SCHEMA,
}
_TABLE_ROLES = ("log", "calendar", "fact")
_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_ARG_OPTIONS = {
    "target": {"help": "the folder that holds the job's tables"},
    "run_date": {**_DATE_ARG_OPTIONS, "help": "the date to stamp on the rows written"},
    "dates": {**_DATE_ARG_OPTIONS, "nargs": "+", "help": "the dates of the snapshots"},
    **{
        f"{end}_day": {**_DATE_ARG_OPTIONS, "help": f"the {end} day of the period"}
        for end in ("first", "last")
    },
    "quiet_since": {
        **_DATE_ARG_OPTIONS,
        "help": "archive finished processes that have no event from this date on",
    },
    "id_width": {"type": int, "help": "turn away process ids longer than this"},
    "load_id": {"help": "a name for this load, so that a retry adds nothing"},
    "run_id": {
        "help": "a name for this run, which saves reading the inputs to recognise a retry"
    },
    "milestones": {
        "type": _milestone,
        "nargs": "+",
        "metavar": "t1=ACTION:STATUS,STATUS",
        "help": "own definitions",
    },
    **{
        f"{role}_table": {"help": f"the {role} table's name in the catalog"}
        for role in _TABLE_ROLES
    },
    **{
        f"{role}_buckets": {
            "type": int,
            "help": f"the {role} table's number of buckets",
        }
        for role in _TABLE_ROLES
    },
    "in_buckets": {
        "action": "store_true",
        "help": "the log is a table in buckets by process, and need not move",
    },
    "table": {"help": "the name of the table"},
    "buckets": {
        "type": int,
        "help": "the new number of buckets; by default as many as suit the table's rows",
    },
    "now": {
        "type": datetime.fromisoformat,
        "metavar": "YYYY-MM-DD[THH:MM]",
        "help": "the time to move on to",
    },
    "resume": {
        "action": "store_true",
        "help": "keep the snapshots that are already stored",
    },
    "arrivals": {"help": "the folder in which Parquet files of log rows arrive"},
    "every": {
        "help": "keep running at this interval, such as '5 minutes'; otherwise stop once drained"
    },
    "name": {
        "choices": all_plans(),
        "metavar": "NAME",
        "help": "a name that the command 'plans' lists",
    },
    "data_dir": {"help": "a folder with one <table>.parquet for each input table"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. If it returns a report, write that to ``--output`` if given, or else show its first rows."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("output", None)
    for name, parameter in inspect.signature(command, eval_str=True).parameters.items():
        if name == "spark":
            options[name] = build_session()
        elif name == "warehouse":
            table_names = {
                key: options.pop(key)
                for role in _TABLE_ROLES
                if (key := f"{role}_table") in options
            }
            options[name] = Warehouse(
                build_session(), options.pop("target"), **table_names
            )
        elif (
            name in _INPUT_SCHEMAS
            and name in options
            and parameter.annotation is not str
        ):
            options[name] = read_source(
                build_session(), options[name], _INPUT_SCHEMAS[name]
            )
    report = command(**options)
    if output_path:
        write_parquet_atomically(report, output_path)
    elif report is not None:
        report.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="netclock", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        help_kwargs = {"help": command.__doc__, "description": command.__doc__}
        _add_options(
            subparsers.add_parser(
                name, argument_default=argparse.SUPPRESS, **help_kwargs
            ),
            command,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    signature = inspect.signature(command, eval_str=True)
    required = {
        name: param.default is param.empty
        for name, param in signature.parameters.items()
        if name != "spark"
    }
    if required.pop("warehouse", False):
        required = {
            "target": True,
            **required,
            **{f"{role}_table": False for role in _TABLE_ROLES},
        }
    for name, is_required in required.items():
        arg_kwargs = (
            {"help": f"where to read the {name}"}
            if name in _INPUT_SCHEMAS
            else _ARG_OPTIONS[name]
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}", required=is_required, **arg_kwargs
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument("--output", help="a new folder for the result, as Parquet")
