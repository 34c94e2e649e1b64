"""Tests for the output of the load jobs and their behavior on reruns and failures."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from netclock.definitions import Milestone
from netclock.jobs.load import LoadTarget, backfill_kpi_fact, load_kpi_fact
from netclock.jobs.refresh import CurrentFact
from netclock.jobs.upkeep import store_by_arrival
from netclock.jobs.versions import update_fact_history
from netclock.jobs.warehouse import Warehouse
from netclock.operators.changes import apply_changes
from netclock.operators.clock import WorkingClock
from netclock.operators.events import arrived
from netclock.operators.kpis import kpi_fact
from netclock.session import SLICE_ROWS_CONF
from netclock.sources.inputs import SchemaError, read_log_with_arrival_date
from netclock.sources.schemas import (
    CALENDAR_SCHEMA,
    CALENDAR_REVISIONS_SCHEMA,
    CHANGES_SCHEMA,
    KPI_FACT_SCHEMA,
)
from tests.building import (
    RUN_DATE,
    at,
    corrupt_files,
    event,
    history,
    create_log_df,
    create_office_calendar,
    collect_sorted_rows,
    table,
)


def january(day):
    return date(2024, 1, day)


def test_load_quarantines_invalid_records(spark, tmp_path):
    long_id_rows = history("ten chars!", "t0") + history("ten chars! ", "t0")
    log_df = create_log_df(
        spark, history("p", "t0 t1") + long_id_rows + history(None, "B")
    )
    calendar_df = create_office_calendar(spark).union(
        table(spark, CALENDAR_SCHEMA, [(january(1), 22, 6)])
    )
    tables = load_kpi_fact(log_df, calendar_df, str(tmp_path), RUN_DATE, id_width=10)
    assert collect_sorted_rows(tables.fact.read(), "process_id", "kpi_t1_t0") == [
        ("p", 10),
        ("ten chars!", None),
    ]
    assert collect_sorted_rows(tables.rejected_ids.read()) == [
        (None, "null_id"),
        ("ten chars! ", "id_too_long"),
    ]
    assert collect_sorted_rows(tables.quarantine.read()) == history(None, "B")
    assert collect_sorted_rows(tables.invalid_calendar.read()) == [(january(1), 22, 6)]


def test_load_appends_unless_load_id_already_exists(spark, tmp_path):
    for load_id in (None, "nightly", "nightly"):
        tables = load_kpi_fact(
            create_log_df(spark, history("p", "t0")),
            create_office_calendar(spark),
            str(tmp_path),
            load_id=load_id,
        )
    assert tables.fact.read().count() == 2


def test_fact_bucket_count_depends_on_process_count_not_event_count(
    spark, tmp_path, monkeypatch
):
    for module in ("netclock.jobs.load", "netclock.sources.tables"):
        monkeypatch.setattr(f"{module}.ROWS_PER_BUCKET", 2)
    log_df = create_log_df(
        spark,
        [row for process_id in "abcdef" for row in history(process_id, "N " * 10)],
    )
    assert (
        load_kpi_fact(log_df, create_office_calendar(spark), str(tmp_path)).fact.buckets
        == 3
    )


def test_failed_load_commits_no_rows(spark, tmp_path):
    log_df = create_log_df(
        spark, history("p", "t0 t1") + history(None, "N")
    ).checkpoint()
    failing_df = log_df.withColumn(
        "content", F.expr("if(process_id = 'p', raise_error('stopped'), content)")
    )
    with pytest.raises(PySparkException, match="stopped"):
        load_kpi_fact(failing_df, create_office_calendar(spark), str(tmp_path))
    tables = LoadTarget.open(spark, str(tmp_path))
    assert tables.fact.read().isEmpty() and tables.quarantine.read().isEmpty()


def test_backfill_overwrites_only_requested_dates_and_can_resume(spark, tmp_path):
    def run_backfill(process_id, days, resume=False):
        log_df = create_log_df(
            spark,
            [event(process_id, "01 10:00", "t0"), event(process_id, "03 00:00", "t1")],
        )
        return backfill_kpi_fact(
            log_df,
            create_office_calendar(spark),
            str(tmp_path),
            map(january, days),
            resume,
        ).read()

    run_backfill("first", [2, 3])
    run_backfill("second", [3])
    assert collect_sorted_rows(
        run_backfill("third", [2, 3, 4], resume=True),
        "insert_date",
        "process_id",
        "kpi_t1_t0",
    ) == [
        (january(2), "first", None),
        (january(3), "second", None),
        (january(4), "third", 900),
    ]


def test_refresh_upserts_only_processes_with_new_events(spark, tmp_path):
    late_events = [
        event("split", "01 10:15", "N", inserted="05 00:00"),
        event("next", "01 10:00", "t0", inserted="09 00:00"),
    ]
    log_df = create_log_df(
        spark,
        history("quiet", "t0 B B t1") + history("split", "t0 B B t1") + late_events,
    )
    for day in (5, 9, 9, 7):
        fact = CurrentFact(spark, str(tmp_path))
        fact.refresh(log_df, create_office_calendar(spark), january(day))
    assert fact.loaded_until() == january(9)
    assert collect_sorted_rows(
        fact.read(), "process_id", "kpi_t1_t0", "insert_date"
    ) == [
        ("quiet", 20, january(5)),
        ("split", 30, january(9)),
    ]


def test_restate_corrections_matches_full_load_and_is_idempotent(spark, tmp_path):
    log_df = create_log_df(
        spark, [row for process_id in "abc" for row in history(process_id, "t0 t1")]
    )
    calendar_df = create_office_calendar(spark)
    changes = [
        ("I", *event("a", "01 10:04", "t1")),
        ("I", *event("new", "01 10:00", "N")),
    ]
    changes += [("D", *row) for row in history("b", "t0 t1")] + [
        ("?", *row) for row in history("c", "t0")
    ]
    changes = table(
        spark,
        CHANGES_SCHEMA,
        [(seq_no, *change) for seq_no, change in enumerate(changes)],
    )
    fact = CurrentFact(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        fact.restate_corrections(log_df, calendar_df, changes, RUN_DATE)

    fact.load(log_df, calendar_df, RUN_DATE)
    changed_kpis_df = fact.restate_corrections(log_df, calendar_df, changes, RUN_DATE)
    assert collect_sorted_rows(changed_kpis_df) == [
        ("a", "kpi_t1_t0", 10, 4),
        ("b", "kpi_t1_t0", 10, None),
    ]
    files_before_rerun = sorted(tmp_path.rglob("*"))
    assert fact.restate_corrections(log_df, calendar_df, changes, RUN_DATE).isEmpty()
    assert (
        sorted(tmp_path.rglob("*")) == files_before_rerun
        and fact.loaded_until() == RUN_DATE
    )
    assert collect_sorted_rows(fact.read()) == collect_sorted_rows(
        kpi_fact(apply_changes(log_df, changes), WorkingClock(calendar_df), RUN_DATE)
    )


def test_restate_calendar_updates_only_spans_overlapping_revised_days(spark, tmp_path):
    log_df = create_log_df(
        spark,
        history("before", "t0 t1") + history("across", "t0 t1", minutes=2 * 24 * 60),
    )
    revisions_df = table(spark, CALENDAR_REVISIONS_SCHEMA, [(january(2), 1, 9, 10)])
    fact = CurrentFact(spark, str(tmp_path))
    fact.load(log_df, create_office_calendar(spark), january(20))
    changed_kpis_df = fact.restate_calendar(
        log_df, create_office_calendar(spark), revisions_df, RUN_DATE
    )
    assert collect_sorted_rows(changed_kpis_df) == [("across", "kpi_t1_t0", 960, 540)]
    assert collect_sorted_rows(
        fact.read(), "process_id", "t0", "kpi_t1_t0", "insert_date"
    ) == [
        ("across", at("01 10:00"), 540, RUN_DATE),
        ("before", at("01 10:00"), 10, january(20)),
    ]
    assert collect_sorted_rows(
        fact.calendars.read().filter("day_id = '2024-01-02'")
    ) == [(january(2), 9, 10)]


def test_calendar_revision_persists_across_later_runs(spark, tmp_path):
    log_df = create_log_df(
        spark,
        history("p", "t0 t1", minutes=120)
        + [event("p", "02 10:00", "N", inserted="10 00:00")],
    )
    calendar_df = create_office_calendar(spark)
    fact = CurrentFact(spark, str(tmp_path))
    revisions_df = table(spark, CALENDAR_REVISIONS_SCHEMA, [(january(1), 1, 9, 11)])
    changes_df = table(spark, CHANGES_SCHEMA, [(1, "I", *event("p", "03 10:00", "N"))])
    runs = [
        lambda: fact.refresh(log_df, calendar_df, january(5)),
        lambda: fact.restate_calendar(log_df, calendar_df, revisions_df, RUN_DATE),
        lambda: fact.refresh(log_df, calendar_df, january(11)),
        lambda: fact.restate_corrections(log_df, calendar_df, changes_df, RUN_DATE),
    ]
    for run, expected_minutes in zip(runs, (120, 60, 60, 60)):
        run()
        assert collect_sorted_rows(fact.read(), "kpi_t1_t0") == [(expected_minutes,)]


def test_refresh_prunes_old_partitions_and_samples_only_affected_processes(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_CONF, 2)
    old_events = [
        event(f"{n}", "01 10:00", "t0", inserted="02 00:00") for n in range(50)
    ] + history("p", "t0 B B t1")
    log_df = create_log_df(
        session, [*old_events, event("p", "01 10:15", "N", inserted="06 08:00")]
    )
    store_by_arrival(log_df, str(tmp_path / "log"))
    partitioned_df = read_log_with_arrival_date(session, str(tmp_path / "log"))
    fact = CurrentFact(session, str(tmp_path / "fact"))
    fact.refresh(partitioned_df, create_office_calendar(session), january(5))

    sample_input_counts = []
    original_sample = type(partitioned_df).sample
    monkeypatch.setattr(
        type(partitioned_df),
        "sample",
        lambda df, **kwargs: sample_input_counts.append(df.count())
        or original_sample(df, **kwargs),
    )
    fact.refresh(partitioned_df, create_office_calendar(session), january(7))
    assert sample_input_counts == [5]
    full_load_df = kpi_fact(log_df, WorkingClock(create_office_calendar(session))).drop(
        "insert_date"
    )
    assert collect_sorted_rows(fact.read().drop("insert_date")) == collect_sorted_rows(
        full_load_df
    )

    corrupt_files(tmp_path, "log/arrival_date=2024-01-02/*.parquet")
    assert collect_sorted_rows(
        arrived(partitioned_df, january(5), january(7)), "process_id"
    ) == [("p",)]


def test_load_accepts_multiple_statuses_per_milestone(spark, tmp_path):
    multi_status_milestone = Milestone(
        "t1", "ACTION_2", ["STATUS_3", "STATUS_2", "STATUS_3"]
    )
    log_df = create_log_df(
        spark, history("skipped", "t0 N t2") + history("usual", "t0 t1 t2")
    )
    fact_df = load_kpi_fact(
        log_df,
        create_office_calendar(spark),
        str(tmp_path),
        milestones=[multi_status_milestone],
    ).fact.read()
    assert collect_sorted_rows(fact_df, "process_id", "kpi_t1_t0", "kpi_t2_t0") == [
        ("skipped", 20, 20),
        ("usual", 10, 20),
    ]
    with pytest.raises(ValueError, match="no milestone t9"):
        load_kpi_fact(
            log_df,
            create_office_calendar(spark),
            str(tmp_path),
            milestones=[Milestone("t9", "ACTION_2", "STATUS_2")],
        )


def test_catalog_tables_reflect_each_load_and_reject_name_conflicts(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "ours"), "our_log", "our_calendar", "our_kpis"
    )
    with pytest.raises(FileNotFoundError):
        warehouse.load()
    warehouse.store_calendar(create_office_calendar(spark))
    for day, row in enumerate(history("p", "t0 t1"), 1):
        warehouse.store_log(create_log_df(spark, [row]))
        warehouse.load(january(day))
        assert (
            spark.sql("select count(*) from our_kpis").first()[0]
            == spark.table("our_log").count()
            == day
        )
    assert collect_sorted_rows(spark.table("our_kpis"), "insert_date", "kpi_t1_t0") == [
        (january(1), None),
        (january(2), 10),
    ]
    with pytest.raises(SchemaError, match="our_kpis is taken"):
        load_kpi_fact(
            create_log_df(spark, []),
            create_office_calendar(spark),
            str(tmp_path / "theirs"),
            fact_table="our_kpis",
        )


def test_history_update_creates_new_version_for_reverted_values_and_is_idempotent(
    spark, tmp_path
):
    def build_fact_rows(process_id, minutes_by_day):
        return [
            (process_id, *[None] * 9, minutes, january(day))
            for day, minutes in minutes_by_day.items()
        ]

    fact_df = table(
        spark,
        KPI_FACT_SCHEMA,
        2 * build_fact_rows("p", {1: None, 2: 5, 3: 5, 4: None})
        + build_fact_rows("q", {2: 7, 3: 7, 4: 7}),
    )
    for last_day in (2, 4, 4):
        history_table = update_fact_history(
            fact_df.filter(F.col("insert_date") <= january(last_day)), str(tmp_path)
        )
    assert len(history_table.folder.names()) == 2
    assert collect_sorted_rows(
        history_table.read(),
        "process_id",
        "version_no",
        "kpi_t5_t4",
        "valid_from",
        "valid_to",
    ) == [
        ("p", 1, None, january(1), january(2)),
        ("p", 2, 5, january(2), january(4)),
        ("p", 3, None, january(4), None),
        ("q", 1, 7, january(2), None),
    ]
