"""Tests for the command-line interface."""

from __future__ import annotations

import re

import pytest

from netclock.cli import main
from netclock.jobs.load import LoadTarget
from netclock.jobs.refresh import CurrentFact
from netclock.plans import loads_sql, measures_sql
from netclock.sources.schemas import EVENT_LOG_SCHEMA
from tests.building import event, history, collect_sorted_rows, write_table
from tests.comparing import assert_matches_sql

TABLES = {
    "log": "process_tracking",
    "calendar": "working_calendar",
    "changes": "tracking_changes",
    "revisions": "calendar_revisions",
    "feed": "tracking_feed",
    "registry": "process_registry",
}


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Return a CLI runner that expands input names to path options and sets ``--target`` under ``tmp_path``."""

    def run_command(command: str) -> None:
        input_options = {
            option: f"--{option}={awkward_dir}/{table_name}.parquet"
            for option, table_name in TABLES.items()
        }
        args = [input_options.get(token, token) for token in command.split()]
        main([*args, f"--target={tmp_path}/target"])

    return run_command


def test_load(run, spark, awkward_dir, tmp_path):
    run("load log calendar --run-date 2024-02-01")
    fact_df = LoadTarget.open(spark, f"{tmp_path}/target").fact.read()
    assert_matches_sql(fact_df, awkward_dir, loads_sql.PROCESS_KPI_FACT)


def test_distribute_and_load_from_bucketed_tables_with_custom_milestones(
    run, spark, awkward_dir, tmp_path
):
    run("distribute log calendar --log-table cli_log --calendar-table cli_calendar")
    milestone_specs = "t1=ACTION_2:STATUS_2,STATUS_3,STATUS_4 t2=ACTION_2:STATUS_3,STATUS_4 t3=ACTION_2:STATUS_4,STATUS_7"
    table_options = (
        "--log-table cli_log --calendar-table cli_calendar --fact-table cli_kpis"
    )
    run(
        f"load-distributed {table_options} --milestones {milestone_specs} --run-date 2024-02-01"
    )
    assert_matches_sql(
        spark.table("cli_kpis").drop("load_id"),
        awkward_dir,
        loads_sql.KPI_FACT_STATUS_LISTS,
    )
    main(
        ["fold-history", "--fact", "table:cli_kpis", "--target", f"{tmp_path}/history"]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/history/*").count()
        == spark.table("cli_kpis").count()
    )


def test_create_resize_and_describe_catalog_tables(run, spark, tmp_path):
    table_options = (
        "--log-table sized_log --calendar-table sized_calendar --fact-table sized_kpis"
    )
    run(
        f"create-tables {table_options} --log-buckets 2 --calendar-buckets 1 --fact-buckets 3"
    )
    run(f"resize-table {table_options} --table sized_log --buckets 5")
    run(f"describe-tables --output {tmp_path}/sizes")
    sizes = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/sizes"),
        "table_role",
        "bucket_count",
        "row_count",
    )
    assert (
        sizes == [("calendar", 1, 0), ("fact", 3, 0), ("log", 5, 0)]
        and spark.table("sized_log").isEmpty()
    )


def test_refresh_from_log_partitioned_by_arrival_date(run, spark, tmp_path):
    rows = [*history("p", "t0"), event("p", "01 11:00", "t1", inserted="03 08:00")]
    unpartitioned_path = write_table(tmp_path / "log.parquet", EVENT_LOG_SCHEMA, rows)
    main(
        [
            "store-by-arrival",
            "--log",
            unpartitioned_path,
            "--target",
            f"{tmp_path}/dated",
        ]
    )
    for run_date in ("2024-01-02", "2024-01-04"):
        run(f"refresh calendar --log {tmp_path}/dated --run-date {run_date}")
    assert CurrentFact(spark, f"{tmp_path}/target").read().first().kpi_t1_t0 == 60


def test_run_nightly_and_read_state(run, capsys):
    run("start-nightly log calendar --run-date 2024-02-01")
    for _ in range(2):
        run("nightly feed changes revisions --run-date 2024-02-02")
    first_count, second_count = re.findall(
        r"^fact: (\d+) rows", capsys.readouterr().out, re.MULTILINE
    )
    assert int(first_count) > int(second_count) == 0
    run("read-nightly --table rejected_lines")
    assert "malformed" in capsys.readouterr().out


def test_check_alerts(run, tmp_path, capsys):
    write_table(
        tmp_path / "inbox" / "first.parquet", EVENT_LOG_SCHEMA, history("idle", "t0")
    )
    run(f"check-alerts calendar --arrivals {tmp_path}/inbox --now 2024-02-01")
    assert "raised" in capsys.readouterr().out


def test_refresh_and_restate(run, spark, tmp_path, capsys):
    run("refresh log calendar --run-date 2024-02-01")
    run("restate-calendar log calendar revisions --run-date 2024-02-02")
    assert "old_minutes" in capsys.readouterr().out
    run(
        f"restate-events log calendar changes --run-date 2024-02-03 --output {tmp_path}/moved"
    )
    assert not spark.read.parquet(f"{tmp_path}/moved").isEmpty()
    assert (
        not CurrentFact(spark, f"{tmp_path}/target")
        .read()
        .filter("insert_date = '2024-02-03'")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "command",
    [
        "backfill log calendar --dates 2024-01-01 --resume",
        "ingest feed",
        "validate log calendar",
        "merge log changes",
        "repair log registry",
        "infer-calendar log --first-day 2024-01-01 --last-day 2024-01-31",
        "compact log",
        "archive log --quiet-since 2024-01-01",
        "stream calendar --arrivals {data_dir}/process_tracking*",
    ],
)
def test_job_writes_parquet_to_target(run, awkward_dir, tmp_path, command):
    run(command.format(data_dir=awkward_dir))
    assert any((tmp_path / "target").rglob("*.parquet"))


def test_list_plans_and_run_plan_by_name(spark, awkward_dir, tmp_path, capsys):
    main(["plans"])
    assert (
        "calendar_ranges: The calendar as disjoint working ranges"
        in capsys.readouterr().out
    )
    main(
        [
            "plan",
            "--name",
            "calendar_ranges",
            "--data-dir",
            awkward_dir,
            "--output",
            f"{tmp_path}/ranges",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/ranges"),
        awkward_dir,
        measures_sql.CALENDAR_RANGES,
    )


def test_error_lists_missing_options(capsys):
    with pytest.raises(SystemExit):
        main(["refresh", "--log", "x"])
    assert "--calendar, --target, --run-date" in capsys.readouterr().err
