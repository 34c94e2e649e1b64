"""Test nightly runs on synthetic feeds: published output, idempotency and failure recovery."""

from __future__ import annotations

import json
from datetime import date

import pytest

from netclock.jobs import nightly
from netclock.jobs.nightly import NightlyWarehouse, compare_states
from netclock.jobs.states import TABLES, Snapshot
from netclock.operators import salting
from netclock.operators.clock import WorkingClock
from netclock.operators.kpis import kpi_fact
from netclock.session import SLICE_ROWS_CONF, pin
from netclock.sources.schemas import (
    CALENDAR_REVISIONS_SCHEMA,
    CHANGES_SCHEMA,
    EVENT_LOG_SCHEMA,
    FEED_SCHEMA,
)
from tests.building import (
    RUN_DATE,
    at,
    event,
    history,
    create_log_df,
    create_office_calendar,
    collect_sorted_rows,
    table,
)
from tests.measuring import count_input_rows

NEXT_DAY = date(2024, 2, 2)
THIRD = date(2024, 1, 3)
LOG_ROWS = [
    *[
        row
        for process_id in ("quiet", "noted", "corrected", "deleted")
        for row in history(process_id, "t0 t1")
    ],
    *history("revised", "t0 t1", "03 10:00", minutes=120),
    event("finishing", "01 10:00", "t0"),
]


def to_csv_line(line_id: int, row: tuple) -> tuple:
    return line_id, "csv", ",".join(str(value or "") for value in row)


def to_json_line(line_id: int, row: tuple) -> tuple:
    return (
        line_id,
        "json",
        json.dumps(dict(zip(EVENT_LOG_SCHEMA.names, row)), default=str),
    )


def change(
    change_id: int, change_type: str, row: tuple, changed_at: str = "20 00:00"
) -> tuple:
    return change_id, change_type, *row[:4], at(changed_at)


def run(warehouse, lines=(), changes=(), revisions=()):
    feeds = zip(
        (FEED_SCHEMA, CHANGES_SCHEMA, CALENDAR_REVISIONS_SCHEMA),
        (lines, changes, revisions),
    )
    return warehouse.run(*[table(warehouse.spark, *feed) for feed in feeds], NEXT_DAY)


@pytest.fixture
def warehouse(spark, tmp_path):
    nightly_warehouse = NightlyWarehouse(spark, str(tmp_path), max_nights=2)
    nightly_warehouse.start(
        create_log_df(spark, LOG_ROWS), create_office_calendar(spark), RUN_DATE
    )
    return nightly_warehouse


def test_run_ingests_all_feeds_idempotently_and_writes_only_changes(
    warehouse, tmp_path
):
    lines = [
        to_csv_line(1, event("finishing", "01 10:45", "t1")),
        to_json_line(2, event("new", "02 09:00", "t0")),
        to_csv_line(3, event("noted", "02 09:00", "N")),
        to_csv_line(4, event("noted", "02 09:00", "N")),
        to_json_line(5, event("undone", "02 09:00", "t0")),
        (6, "csv", "too,few"),
        (7, "xml", "<event/>"),
    ]
    deleted_rows = [*history("deleted", "t0 t1"), event("undone", "02 09:00", "t0")]
    changes = [
        change(change_id, "D", row) for change_id, row in enumerate(deleted_rows)
    ]
    changes += [
        change(8, "I", event("corrected", "01 10:04", "t1")),
        change(9, "?", LOG_ROWS[0]),
    ] * 2
    before = warehouse.current()
    after = run(warehouse, lines, changes, [(THIRD, 1, 9, 11)])
    assert collect_sorted_rows(
        compare_states(before, after),
        "process_id",
        "outcome",
        "kpi_t1_t0",
        "insert_date",
        "log_rows",
    ) == [
        ("corrected", "changed", 4, NEXT_DAY, 3),
        ("deleted", "removed", None, None, 0),
        ("finishing", "changed", 45, NEXT_DAY, 2),
        ("new", "added", None, NEXT_DAY, 1),
        ("noted", "unchanged", 10, RUN_DATE, 4),
        ("quiet", "unchanged", 10, RUN_DATE, 2),
        ("revised", "changed", 60, NEXT_DAY, 2),
    ]
    assert collect_sorted_rows(after.read("rejected_lines"), "line_id", "verdict") == [
        (6, "malformed"),
        (7, "unknown_format"),
    ]
    assert collect_sorted_rows(
        after.read("rejected_changes"), "change_id", "fault"
    ) == [(9, "unknown_type")]
    assert [after.added(name).count() for name in ("log", "calendar", "fact")] == [
        5,
        1,
        4,
    ]
    assert collect_sorted_rows(before.read("log")) == sorted(LOG_ROWS)

    files = sorted(tmp_path.rglob("*"))
    assert (
        run(warehouse, lines, changes, [(THIRD, 1, 9, 11)]) == after
        and sorted(tmp_path.rglob("*")) == files
    )


def test_run_failing_on_last_table_publishes_nothing_and_can_be_retried(
    warehouse, tmp_path, monkeypatch
):
    lines = [to_csv_line(1, event("new", "02 09:00", "t0"))]
    files = sorted(tmp_path.rglob("*"))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(nightly, "fact_outcomes", None)
        run(warehouse, lines, revisions=[(THIRD, 1, None, None)])
    assert sorted(tmp_path.rglob("*")) == files

    before = warehouse.current()
    after = run(warehouse, [*lines, to_csv_line(2, event("new", "02 09:30", "t1"))])
    assert after.read("log").count() == len(LOG_ROWS) + 2
    assert collect_sorted_rows(after.read("calendar")) == collect_sorted_rows(
        create_office_calendar(warehouse.spark)
    )
    with pytest.raises(FileExistsError), warehouse.publishing(before) as stale_writer:
        stale_writer.write("log")
    with pytest.raises(FileExistsError):
        warehouse.start(after.read("log"), after.read("calendar"), NEXT_DAY)


def test_later_runs_preserve_corrections_and_revisions_and_compaction_preserves_rows(
    warehouse,
):
    deleted_event = event("deleted", "01 10:00", "t0")
    updated_event = event("corrected", "01 10:10", "t2")
    lines = [to_csv_line(1, event("finishing", "01 10:45", "t1"))]
    run(
        warehouse,
        lines,
        [change(5, "D", deleted_event), change(6, "U", updated_event)],
        [(THIRD, 2, 9, 11)],
    )
    # The deleted event is redelivered, and an older change and an older revision arrive late.
    lines.append(to_json_line(2, deleted_event))
    second_snapshot = run(
        warehouse,
        lines,
        [change(4, "D", updated_event, "19 00:00")],
        [(THIRD, 1, None, None)],
    )
    third_snapshot = run(warehouse, lines, [change(7, "I", deleted_event, "21 00:00")])
    assert (len(second_snapshot.folders), len(third_snapshot.folders)) == (3, 2)

    expected_minutes = {
        "corrected": None,
        "deleted": None,
        "finishing": 45,
        "noted": 10,
        "quiet": 10,
        "revised": 60,
    }
    assert (
        dict(
            collect_sorted_rows(second_snapshot.read("fact"), "process_id", "kpi_t1_t0")
        )
        == expected_minutes
    )
    tables = {name: collect_sorted_rows(third_snapshot.read(name)) for name in TABLES}
    upserted_rows = [
        (*updated_event[:4], at("20 00:00"), None),
        (*deleted_event[:4], at("21 00:00"), at("21 00:00")),
    ]
    unchanged_rows = [
        row for row in LOG_ROWS if row[:3] not in (updated_event[:3], deleted_event[:3])
    ]
    assert tables["log"] == sorted(
        [*unchanged_rows, *upserted_rows, event("finishing", "01 10:45", "t1")]
    )
    compacted = warehouse.consolidate()
    assert {
        name: collect_sorted_rows(compacted.added(name)) for name in TABLES
    } == tables
    recomputed_df = kpi_fact(
        compacted.read("log"), WorkingClock(compacted.read("calendar"))
    )
    assert [row[:-1] for row in tables["fact"]] == collect_sorted_rows(
        recomputed_df.drop("insert_date")
    )


@pytest.mark.parametrize("broadcast_limit", ["200", "-1"])
def test_run_affecting_many_processes_does_not_materialize_their_histories(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    warehouse = NightlyWarehouse(session, str(tmp_path))
    materialized_dfs = []
    log_rows = [row for n in range(100) for row in history(f"{n}", "t0 t1" + " N" * 18)]
    before = warehouse.start(
        create_log_df(session, log_rows), create_office_calendar(session), RUN_DATE
    )
    monkeypatch.setattr(
        salting,
        "pin",
        lambda df: materialized_dfs.append(materialized_df := pin(df))
        or materialized_df,
    )
    after = run(
        warehouse,
        changes=[change(n, "I", event(f"{n}", "01 10:04", "t1")) for n in range(50)],
    )
    assert max(df.count() for df in materialized_dfs) < 500
    outcomes_df = (
        compare_states(before, after)
        .groupBy("outcome", "kpi_t1_t0", "insert_date", "log_rows")
        .count()
    )
    assert collect_sorted_rows(outcomes_df) == [
        ("changed", 4, NEXT_DAY, 21, 50),
        ("unchanged", 10, RUN_DATE, 20, 50),
    ]


@pytest.mark.parametrize("broadcast_limit", ["200", "-1"])
def test_run_with_duplicates_and_nulls_needs_no_extra_scan_to_count_log(
    spark, tmp_path, broadcast_limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    session.conf.set(SLICE_ROWS_CONF, 1000)
    warehouse = NightlyWarehouse(session, str(tmp_path))
    actual = []
    log_rows = [row for n in range(20) for row in history(f"{n}", "t0 t1" + " N" * 298)]
    log_rows += [*log_rows[:2], event(None, "01 10:00", "t0"), event("0", None, "?")]

    def run_pipeline():
        before = warehouse.start(
            create_log_df(session, log_rows), create_office_calendar(session), RUN_DATE
        )
        after = run(
            warehouse,
            changes=[
                change(n, "D", event(f"{n}", "01 10:10", "t1")) for n in range(20)
            ],
        )
        actual.extend(
            collect_sorted_rows(
                compare_states(before, after), "outcome", "kpi_t1_t0", "log_rows"
            )
        )

    assert count_input_rows(session, run_pipeline) < 9 * len(log_rows)
    assert actual == [("changed", None, 299)] * 19 + [("changed", None, 301)]


def test_row_bound_uses_metadata_and_falls_back_to_counting(warehouse):
    snapshot = run(warehouse, [to_csv_line(1, event("new", "02 09:00", "t0"))])
    assert (snapshot.row_bound("log"), snapshot.row_bound("rejected_lines")) == (
        len(LOG_ROWS) + 1,
        0,
    )
    assert count_input_rows(warehouse.spark, lambda: snapshot.row_bound("log")) == 0
    path_without_metadata = f"{warehouse.folder.path}/_unrecorded"
    snapshot.read("log").write.parquet(f"{path_without_metadata}/log")
    assert (
        Snapshot(warehouse.spark, (path_without_metadata,)).row_bound("log")
        == len(LOG_ROWS) + 1
    )


def test_compare_states_scans_corrected_log_once_and_counts_duplicates_and_nulls(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 200)
    session.conf.set(SLICE_ROWS_CONF, 1000)
    warehouse = NightlyWarehouse(session, str(tmp_path))
    actual = []
    log_rows = [row for n in range(20) for row in history(f"{n}", "t0 t1" + " N" * 298)]
    log_rows += [
        *log_rows[:2],
        event(None, "01 10:00", "t0"),
        event("0", None, "?"),
        event("0", "02 10:00", "N"),
    ]
    before = warehouse.start(
        create_log_df(session, log_rows), create_office_calendar(session), RUN_DATE
    )
    deletes = [change(n, "D", event(f"{n}", "01 10:10", "t1")) for n in range(20)]
    run(warehouse, changes=[*deletes, change(20, "U", log_rows[0])])
    after = run(
        warehouse, changes=[change(21, "I", event("1", "01 10:10", "t1"), "21 00:00")]
    )

    def compare_snapshots():
        actual.extend(collect_sorted_rows(compare_states(before, after), "log_rows"))

    assert count_input_rows(session, compare_snapshots) < 1.5 * len(log_rows)
    assert actual == [(299,)] * 18 + [(300,), (302,)]
    assert collect_sorted_rows(after.log_sizes()) == collect_sorted_rows(
        after.read("log").groupBy("process_id").count()
    )
