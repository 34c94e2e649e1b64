"""Tests for the event log maintenance jobs and approximate activity metrics."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from netclock.jobs import upkeep
from netclock.jobs.validation import validate_log
from netclock.operators.changes import apply_changes
from netclock.operators.kpis import measure_kpis
from netclock.plans import upkeep as plans
from netclock.plans.inputs import Inputs
from netclock.sources.inputs import SchemaError
from tests.building import (
    event,
    history,
    create_log_df,
    create_office_calendar,
    collect_sorted_rows,
)
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


def test_validation_writes_failed_rows_and_reports_all_checks(spark, tmp_path):
    log_df = create_log_df(spark, history("p", "t0 t1") + [event("q", None, "N")] * 3)
    report = collect_sorted_rows(
        validate_log(log_df, create_office_calendar(spark), str(tmp_path / "failures"))
    )
    assert len(report) == 12
    assert [row for row in report if row[1:] != (0, 0)] == [
        ("null_time", 3, 1),
        ("repeated_row", 2, 1),
    ]
    failures_df = spark.read.parquet(str(tmp_path / "failures")).distinct()
    assert collect_sorted_rows(failures_df, "process_id", "check_name") == [
        ("q", "null_time"),
        ("q", "repeated_row"),
    ]


def test_validation_raises_on_schema_mismatch(inputs, tmp_path):
    log_df = inputs.log.withColumn(
        "event_datetime", F.col("event_datetime").cast("timestamp")
    ).drop("content")
    with pytest.raises(
        SchemaError,
        match="event_datetime is timestamp but should be timestamp_ntz; content is absent",
    ):
        validate_log(log_df, inputs.calendar, str(tmp_path / "failures"))


def test_merge_is_idempotent(inputs, tmp_path):
    merged_df = upkeep.merge_changes(
        inputs.log, inputs.changes, str(tmp_path / "merged")
    )
    assert (
        collect_sorted_rows(apply_changes(merged_df, inputs.changes))
        == collect_sorted_rows(merged_df)
        != collect_sorted_rows(inputs.log)
    )
    quarantine_reasons_df = (
        inputs.spark.read.parquet(str(tmp_path / "merged" / "quarantine"))
        .select("fault")
        .distinct()
    )
    assert collect_sorted_rows(quarantine_reasons_df) == [
        ("incomplete_key",),
        ("unknown_type",),
    ]


def test_failed_merge_publishes_no_output(inputs, tmp_path):
    failing_df = inputs.log.withColumn(
        "insert_date", F.expr("coalesce(insert_date, raise_error('stopped'))")
    )
    with pytest.raises(PySparkException, match="stopped"):
        upkeep.merge_changes(failing_df, inputs.changes, str(tmp_path / "merged"))
    assert not (tmp_path / "merged").exists()


def test_compaction_preserves_kpis(inputs, tmp_path):
    compacted_df = upkeep.compact_log(inputs.log, str(tmp_path)).read()
    assert (
        compacted_df.count()
        < compacted_df.agg(F.sum("copies")).first()[0]
        == inputs.log.count()
    )
    assert collect_sorted_rows(
        measure_kpis(compacted_df, inputs.clock)
    ) == collect_sorted_rows(measure_kpis(inputs.log, inputs.clock))


def test_archiving_is_idempotent(spark, tmp_path):
    log_df = create_log_df(spark, [*history("done", "t0 t5"), event("done", None, "N")])
    output_dir = tmp_path / "split"
    for _ in range(2):
        partition_stats = collect_sorted_rows(
            upkeep.archive_finished(log_df, date(2024, 2, 1), str(output_dir))
        )
        assert partition_stats == [
            ("archive", date(2024, 1, 1), 1, 3),
            ("live", None, 0, 0),
        ]
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir / "store=archive" / "done_month=2024-01-01"))
    ) == collect_sorted_rows(log_df)


def test_distribution_colocates_each_key_in_one_bucket(any_spark, awkward_dir, inputs):
    actual = collect_sorted_rows(plans.distribute_by_key(any_spark, awkward_dir))
    expected = Counter(
        ("process_tracking", row.process_id, None, None) for row in inputs.log.collect()
    )
    expected += Counter(
        ("working_calendar", None, *row[:2]) for row in inputs.calendar.collect()
    )
    assert (
        len(actual) == len(expected) and {row[:4]: row[4] for row in actual} == expected
    )
    assert len({row[5] for row in actual}) > 1 and min(row[5] for row in actual) >= 0


def test_sampling_keeps_complete_histories_and_depends_only_on_process_id(
    spark, medium_dir, tmp_path
):
    report = collect_sorted_rows(plans.sample_whole_processes(spark, medium_dir))
    sampled_ids = {
        process_id for process_id, _, sampled_count in report if sampled_count
    }
    assert all(
        sampled_count in (0, row_count) for _, row_count, sampled_count in report
    )
    assert abs(len(sampled_ids) - 0.05 * len(report)) <= math.sqrt(len(report))

    other_log_df = create_log_df(
        spark,
        [
            event(process_id, None, "?")
            for process_id in [None, *(row[0] for row in report)]
        ],
    )
    other_report_df = upkeep.sample_processes(
        other_log_df, 0.05, str(tmp_path / "sample")
    )
    assert collect_sorted_rows(other_report_df) == [
        (process_id, 1, int(process_id in sampled_ids)) for process_id, _, _ in report
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_approx_active_process_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = run_sql(
        data_dir,
        """select grain, date_trunc(grain, event_datetime)::date as period_start, count(*) as row_count,
                  count(distinct process_id) as active,
                  count(distinct process_id) filter (process_status = 'BLOCK') as blocked
           from process_tracking, unnest(['day', 'week', 'month']) grains (grain)
           where process_id is not null and event_datetime is not null group by all order by all""",
    )
    for estimate, expected in zip(
        collect_sorted_rows(plans.approx_active_processes(spark, data_dir)),
        exact_counts.to_pylist(),
        strict=True,
    ):
        expected = tuple(expected.values())
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05)
