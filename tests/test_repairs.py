"""Test which event log values are repaired and which are left unchanged. The malformed values are synthetic."""

from __future__ import annotations

from datetime import datetime

from netclock.jobs.upkeep import repair_log
from netclock.operators.clock import WorkingClock
from netclock.operators.kpis import kpi_fact
from netclock.operators.repairs import PLACEHOLDER_TIME, REPAIR_FLAGS, repair_rows
from netclock.plans.inputs import Inputs
from netclock.reports.audit import compute_repair_impact
from netclock.sources.schemas import EVENT_LOG_SCHEMA, REGISTRY_SCHEMA
from tests.building import (
    at,
    event,
    history,
    create_log_df,
    create_office_calendar,
    collect_sorted_rows,
    table,
)
from tests.measuring import count_shuffled_rows


def collect_repairs(
    spark, column: str, rows: list[dict], registered_ids=()
) -> set[tuple]:
    log_df = create_log_df(
        spark, [[row.get(name) for name in EVENT_LOG_SCHEMA.names] for row in rows]
    )
    repaired_df = repair_rows(
        log_df, table(spark, REGISTRY_SCHEMA, zip(registered_ids))
    )
    return set(
        collect_sorted_rows(repaired_df, f"old_{column}", column, REPAIR_FLAGS[column])
    )


def test_normalizes_process_id_only_when_registry_match_is_unique(any_spark):
    cases = {
        " p1 ": "P1",
        "P1": "P1",
        "LOWER": "lower ",
        "P1\t": "P1\t",
        " twin": " twin",
        "twin": "twin",
    }
    cases |= {
        "größe": "GRößE",
        "GRÖßE": "GRÖßE",
        " stranger": " stranger",
        "  ": "",
        None: None,
    }
    registered_ids = ["P1", "P1", "lower ", "twin", "TWIN", "GRößE", ""]
    actual = collect_repairs(
        any_spark, "process_id", [{"process_id": old} for old in cases], registered_ids
    )
    assert actual == {(old, new, old != new) for old, new in cases.items()}


def test_normalizes_only_codes_used_by_kpis(spark):
    statuses = {
        " block": "BLOCK",
        "Status_6 ": "STATUS_6",
        "status_7": "status_7",
        "ſtatus_1": "ſtatus_1",
        None: None,
    }
    contents = {
        "action_2": "ACTION_2",
        " ACTION_1": " ACTION_1",
        "ACTION_4": "ACTION_4",
        "": "",
    }
    for column, cases in (("process_status", statuses), ("content", contents)):
        actual = collect_repairs(spark, column, [{column: old} for old in cases])
        assert actual == {(old, new, old != new) for old, new in cases.items()}


def test_replaces_invalid_event_time_with_insert_date(spark):
    insert_date = at("02 10:00")
    after_insert = at("02 10:00:00.000001")
    near_placeholder = datetime(1970, 1, 1, 0, 0, 1)
    times = [None, after_insert, PLACEHOLDER_TIME, insert_date, near_placeholder]
    actual = collect_repairs(
        spark,
        "event_datetime",
        [{"event_datetime": time, "insert_date": insert_date} for time in times],
    )
    assert actual == {
        *[(time, insert_date, True) for time in times[:3]],
        *[(time, time, False) for time in times[3:]],
    }
    without_insert_date = collect_repairs(
        spark, "event_datetime", [{"event_datetime": time} for time in times]
    )
    assert without_insert_date == {(time, time, False) for time in times}


def test_repair_log_merges_split_history_and_writes_audit_trail(spark, tmp_path):
    insert_date = at("01 10:30")
    registry_df = table(spark, REGISTRY_SCHEMA, [("P1",)])
    log_df = create_log_df(
        spark,
        [
            event("P1", "01 10:00", "t0"),
            *[("p1 ", None, "action_2", "STATUS_2", None, insert_date)] * 2,
        ],
    )
    assert repair_log(log_df, registry_df, f"{tmp_path}/first").count() == 3
    repaired_df = spark.read.parquet(f"{tmp_path}/first/log")
    assert repaired_df.schema == EVENT_LOG_SCHEMA
    assert collect_sorted_rows(
        kpi_fact(repaired_df, WorkingClock(create_office_calendar(spark))),
        "process_id",
        "kpi_t1_t0",
    ) == [("P1", 30)]
    new_values = ("P1", insert_date, "ACTION_2", "STATUS_2", None, insert_date)
    old_values = ("p1 ", None, "action_2", "STATUS_2")
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/first/repairs"))
        == [(*new_values, True, True, True, False, *old_values)] * 2
    )

    repair_log(repaired_df, registry_df, f"{tmp_path}/second")
    assert spark.read.parquet(f"{tmp_path}/second/repairs").isEmpty()


def test_repair_impact_reports_added_changed_and_removed_kpis(spark):
    rows = [
        *history("P1", "t0 t1", minutes=30),
        *history("p1", "t1 t4 t5", "01 10:20"),
        *history("P2", "t0 t1"),
    ]
    rows += [event("P2", None, "N", inserted="02 10:00"), *history("P3", "t0 t1")]
    impact_df = compute_repair_impact(
        create_log_df(spark, rows),
        table(spark, REGISTRY_SCHEMA, [("P1",)]),
        WorkingClock(create_office_calendar(spark)),
    )
    changed = ("kpi_t1_t0", 30, 20)
    added = ("kpi_t5_t4", None, 10)
    removed = ("kpi_t5_t4", 10, None)
    assert collect_sorted_rows(impact_df) == [
        ("P1", *changed),
        ("P1", *added),
        ("p1", *removed),
    ]


def test_repair_does_not_shuffle_log(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    inputs = Inputs(session, small_dir)
    assert count_shuffled_rows(repair_rows(inputs.log, inputs.registry)) == []
