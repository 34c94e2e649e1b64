"""Idempotency tests for write-once jobs: a retry is a no-op and any other run fails rather than return stale rows."""

from __future__ import annotations

from datetime import date

import pytest

from netclock.jobs import upkeep
from netclock.jobs.load import load_configured_kpis
from netclock.jobs.runs import fingerprint
from netclock.sources.schemas import CHANGES_SCHEMA, KPI_RULES_SCHEMA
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


def compact(log, target, **run):
    return upkeep.compact_log(log, target, **run).read()


def archive(log, target, **run):
    return upkeep.archive_finished(log, RUN_DATE, target, **run)


def merge(log, target, **run):
    changes_df = table(
        log.sparkSession, CHANGES_SCHEMA, [(1, "I", *event("new", "01 10:00", "N"))]
    )
    return upkeep.merge_changes(log, changes_df, target, **run)


def configure(log, target, **run):
    rules_df = table(
        log.sparkSession, KPI_RULES_SCHEMA, [("own", "start", "ACTION_2", "STATUS_1")]
    )
    return load_configured_kpis(
        log, create_office_calendar(log.sparkSession), rules_df, target, **run
    )


@pytest.mark.parametrize(
    "job", [compact, archive, merge, configure, upkeep.store_by_arrival]
)
def test_rerun_is_idempotent_and_rejects_changed_input(spark, tmp_path, job):
    rows = history("p", "t0 t5")
    target = str(tmp_path / "target")
    initial_result = collect_sorted_rows(job(create_log_df(spark, rows), target))
    initial_files = sorted(tmp_path.rglob("*"))
    assert (
        initial_result
        and collect_sorted_rows(job(create_log_df(spark, reversed(rows)), target))
        == initial_result
    )
    with pytest.raises(FileExistsError, match="another run"):
        job(create_log_df(spark, rows + history("q", "t0")), target)
    assert sorted(tmp_path.rglob("*")) == initial_files


def test_named_run_is_identified_by_run_id_and_options(spark, tmp_path):
    log_df = create_log_df(spark, history("p", "t0 t5"))
    target = str(tmp_path / "target")
    assert collect_sorted_rows(
        archive(log_df, target, run_id="monday")
    ) == collect_sorted_rows(archive(log_df, target, run_id="monday"))
    with pytest.raises(FileExistsError):
        archive(log_df, target, run_id="tuesday")
    with pytest.raises(FileExistsError):
        upkeep.archive_finished(log_df, date(2020, 1, 1), target, run_id="monday")


def test_fingerprint_detects_duplicates_and_values_moved_between_columns(spark):
    updated_row = ("p", None, None, None, at("01 10:00"), None)
    inserted_row = ("p", None, None, None, None, at("01 10:00"))
    logs = [[], [updated_row], [inserted_row], [updated_row] * 2, [inserted_row] * 2]
    assert len({fingerprint(create_log_df(spark, rows)) for rows in logs}) == len(logs)
