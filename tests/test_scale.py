"""Scalability tests: balanced tasks under skew, bounded broadcast sizes, and minimal scans and shuffles."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from netclock.jobs.upkeep import distribute
from netclock.jobs.versions import update_fact_history
from netclock.operators import slices as slicing
from netclock.operators.changes import apply_changes
from netclock.operators.clock import WorkingClock
from netclock.operators.kpi_variants import kpis_by_site
from netclock.operators.kpis import kpi_fact
from netclock.operators.salting import (
    SaltBuckets,
    Lookup,
    explode_range,
    skewed_left_join,
)
from netclock.operators.slices import Slices
from netclock.plans import loads, measures, reports, spans
from netclock.plans.inputs import Inputs
from netclock.reports.audit import compute_time_breakdown
from netclock.session import BROADCAST_ROWS_CONF, SLICE_ROWS_CONF, TASK_ROWS_CONF
from netclock.sources.schemas import (
    CALENDAR_SCHEMA,
    EVENT_LOG_SCHEMA,
    KPI_FACT_SCHEMA,
    REGISTRY_SCHEMA,
    SITE_CALENDARS_SCHEMA,
)
from tests.building import (
    RUN_DATE,
    event,
    history,
    create_log_df,
    create_office_calendar,
    collect_sorted_rows,
    table,
    write_table,
)
from tests.measuring import count_broadcast_join_rows, count_shuffled_rows


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_CONF, 1_000)
    return session


def create_skewed_df(session, hot_key="'hot'", hot_position="id"):
    return session.range(60_000, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, {hot_key}, string(id div 20)) as process_id",
        f"if(id % 3 = 0, {hot_position}, id) as position",
    )


def get_max_group_size(df, *keys):
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


def capture_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def count_log_scans(plan):
    return len(re.findall(r"FileScan parquet \[process_id", plan))


@pytest.mark.parametrize("hot_key", ["'hot'", "null"])
@pytest.mark.parametrize("hot_position", ["id", "bigint(pow(1.0005, id))", "7", "null"])
def test_slice_size_is_bounded_for_any_hot_key_distribution(
    session, hot_key, hot_position
):
    df = create_skewed_df(session, hot_key, hot_position)
    slices = Slices.of(df, "position")
    sliced_df = slices.fold_and_assign(df, "position")
    assert get_max_group_size(sliced_df, *slices.partition) < 3_000
    assert sliced_df.agg(F.sum("copies")).first()[0] == 60_000


@pytest.mark.parametrize("slice_rows", [1_000, 1])
def test_running_totals_are_correct_across_slice_boundaries(session, slice_rows):
    session.conf.set(SLICE_ROWS_CONF, slice_rows)
    df = create_skewed_df(session)
    slices = Slices.of(df, "position")
    sliced_df = slices.assign(df, "position")
    totals_df = slices.preceding(
        sliced_df, ["position"], sums={"n": "1"}, maxima={"last": "position"}
    )
    mismatched_df = totals_df.where(
        "process_id = 'hot' and (n * 3 != position or coalesce(last, -3) != position - 3)"
    )
    assert slices.any_cut and mismatched_df.isEmpty() and totals_df.count() == 60_000


def test_slice_boundary_count_is_capped(session, monkeypatch):
    monkeypatch.setattr(slicing, "MAX_CUTS", 12)
    assert 0 < Slices.of(create_skewed_df(session), "position").most_cuts <= 12


def test_no_key_is_split_without_skew(session):
    assert not Slices.of(
        create_skewed_df(session, hot_key="string(id)"), "position"
    ).any_cut


def test_salting_distributes_exact_duplicates(session):
    df = create_skewed_df(session, hot_position="7")
    assert (
        get_max_group_size(SaltBuckets.of(df).assign(df), "process_id", "lane")
        <= 20_000 / 4
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_matches_plain_join(strained, how):
    df = create_skewed_df(strained).limit(300)
    lookup_df = (
        df.selectExpr("process_id", "length(process_id) as size")
        .distinct()
        .where("process_id not like '1%'")
    )
    assert collect_sorted_rows(Lookup(lookup_df).join(df, how)) == collect_sorted_rows(
        df.join(lookup_df, "process_id", how)
    )


@pytest.mark.parametrize(
    ("row_count", "id_length", "is_broadcast"),
    [(100, 10, True), (1_000, 10, False), (2, 10_000, False)],
)
def test_lookup_is_broadcast_only_below_size_threshold(
    session, capsys, row_count, id_length, is_broadcast
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10KB")
    ids_df = session.range(10**4).selectExpr(
        "id", f"lpad(string(id), {id_length}, '0') as process_id"
    )
    lookup = Lookup(ids_df.where(F.col("id") < row_count).drop("id"))
    # A large lookup broadcasts a Bloom filter's bigint words instead of its IDs; a left join does so in two branches.
    for joined_df, branch_count in (
        (lookup.matching(ids_df), 1),
        (lookup.join(ids_df, "left"), 2),
    ):
        broadcast_key_types = re.findall(
            r"BroadcastExchange .*?input\[0, (\w+)",
            capture_query_plan(joined_df, capsys),
        )
        assert broadcast_key_types == (
            ["string"] if is_broadcast else ["bigint"] * branch_count
        )


def test_large_lookup_filters_most_unmatched_rows_before_shuffle(session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10KB")
    df = session.range(100_000).selectExpr(
        "id", "nullif(string(id), '0') as process_id"
    )
    lookup = Lookup(df.where("id < 2000").drop("id"))
    assert not lookup.is_small and lookup.possible_matches(df).count() < 5_000
    assert collect_sorted_rows(lookup.matching(df), "id") == [
        (row_id,) for row_id in range(2_000)
    ]


def test_skewed_join_matches_plain_join_with_hot_keys_on_both_sides(strained):
    left_df = strained.range(60).selectExpr(
        "if(id < 30, 0, id) as key", "id as left_id"
    )
    right_df = strained.range(90).selectExpr(
        "case when id < 30 then 0 when id < 60 then 40 else id - 10 end as key", "id"
    )
    assert collect_sorted_rows(
        skewed_left_join(left_df, right_df, ["key"])
    ) == collect_sorted_rows(left_df.join(right_df, "key", "left"))


def test_long_range_is_exploded_across_multiple_tasks(session):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    exploded_df = explode_range(
        session.range(1), "1L", "50000L", "number", longest=50_000
    )
    assert (
        exploded_df.agg(
            F.count("*"), F.count_distinct("number"), F.max("number")
        ).first()
        == (50_000,) * 3
    )
    assert get_max_group_size(exploded_df, F.spark_partition_id()) < 25_000


def test_kpi_fact_uses_one_column_pruned_scan_and_one_shuffle(spark, small_dir, capsys):
    inputs = Inputs(spark, small_dir)
    plan = capture_query_plan(kpi_fact(inputs.log, inputs.clock), capsys)
    scans = re.findall(r"FileScan parquet \[(process_id.*?)\]", plan)
    assert [re.sub(r"#\d+", "", scan) for scan in scans] == [
        "process_id,event_datetime,content,process_status"
    ]
    assert len(re.findall(r"\bExchange ", plan)) == 1


def test_sentinel_calendar_date_adds_no_shuffle(session, small_dir, capsys):
    session.conf.unset(SLICE_ROWS_CONF)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    inputs = Inputs(session, small_dir)
    clock = WorkingClock(
        inputs.calendar.union(
            table(session, CALENDAR_SCHEMA, [(date(9999, 12, 31), 9, 17)])
        )
    )
    assert (
        len(
            re.findall(
                r"\bExchange ", capture_query_plan(kpi_fact(inputs.log, clock), capsys)
            )
        )
        == 1
    )


def test_clock_too_large_to_broadcast_spreads_hot_day_across_partitions(
    session, capsys
):
    session.conf.set(BROADCAST_ROWS_CONF, 0)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    timestamps_df = session.range(8_000).selectExpr(
        "id", "timestamp_ntz '2024-01-02 10:00:00' as time"
    )
    readings_df = WorkingClock(create_office_calendar(session)).read(
        timestamps_df, reading="time"
    )
    assert "Broadcast" not in capture_query_plan(readings_df, capsys)
    assert get_max_group_size(readings_df, F.spark_partition_id(), "reading") <= 4_000


@pytest.mark.parametrize(
    "plan",
    [reports.kpi_time_breakdown, measures.open_span_aging, measures.sum_intervals],
)
def test_full_history_reports_use_one_scan_and_one_shuffle(
    spark, small_dir, plan, capsys
):
    physical_plan = capture_query_plan(plan(spark, small_dir), capsys)
    assert (
        count_log_scans(physical_plan),
        len(re.findall(r"\bExchange ", physical_plan)),
    ) == (1, 1) and "RDD" not in physical_plan


def test_merge_shuffle_size_is_bounded_by_change_count(session, small_dir, capsys):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2KB")
    session.conf.set("spark.sql.adaptive.enabled", False)
    inputs = Inputs(session, small_dir)
    merged_df = apply_changes(inputs.log, inputs.changes)
    assert count_log_scans(capture_query_plan(merged_df, capsys)) == 1
    assert (
        0
        < max(count_shuffled_rows(merged_df))
        < 2 * inputs.changes.count()
        < inputs.log.count() / 5
    )


def test_bucketed_log_shuffles_only_hot_process(session, tmp_path):
    session.conf.set("spark.sql.adaptive.enabled", False)
    rows = history("hot", "t0 B B N " * 1_000 + "t1") + [
        row for n in range(2_000) for row in history(f"{n}", "t0 t1")
    ]
    log_df = create_log_df(session, rows)
    clock = WorkingClock(create_office_calendar(session))
    bucketed_df = distribute(
        log_df, EVENT_LOG_SCHEMA, ["process_id"], str(tmp_path)
    ).read_bucketed()
    fact_df = kpi_fact(log_df, clock, RUN_DATE, in_buckets=bucketed_df)
    slice_count, event_count = sorted(count_shuffled_rows(fact_df))
    assert event_count == 4_001 and 1 < slice_count < 10
    assert collect_sorted_rows(fact_df) == collect_sorted_rows(
        kpi_fact(log_df, clock, RUN_DATE)
    )


@pytest.mark.parametrize(
    "plan",
    [
        spans.net_working_minutes,
        spans.join_overlapping_blocks,
        spans.join_contained_ranges,
        reports.outage_impact,
    ],
)
def test_range_joins_avoid_nested_loops(any_spark, awkward_dir, plan, capsys):
    assert not re.search(
        "NestedLoop|Cartesian|Python|Pandas",
        capture_query_plan(plan(any_spark, awkward_dir), capsys),
    )


@pytest.mark.parametrize("hot_events", [1, 3_000])
def test_time_breakdown_parallelism_scales_with_log_size(session, hot_events):
    session.conf.set(TASK_ROWS_CONF, 400)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    rows = history("hot", "N " * hot_events) + [
        row for n in range(1_000) for row in history(f"{n}", "t0 B B t1")
    ]
    breakdown_df = compute_time_breakdown(
        create_log_df(session, rows), WorkingClock(create_office_calendar(session))
    )
    assert (
        collect_sorted_rows(breakdown_df, "blocked_us", "net_us", "block_count")
        == [(600 * 10**6, 1_200 * 10**6, 1)] * 1_000
    )
    assert get_max_group_size(breakdown_df, F.spark_partition_id()) <= 200


def test_kpis_by_site_bounds_partition_size_and_avoids_sort_merge_join(session, capsys):
    session.conf.set(TASK_ROWS_CONF, 400)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = history("0", "t0 t1" + " N" * 3_000) + [
        row for n in range(1, 1_000) for row in history(f"{n}", "t0 t1")
    ]
    site_calendars_df = table(
        session, SITE_CALENDARS_SCHEMA, [("late", date(2024, 1, 1), 12, 20)]
    )
    registry_df = table(
        session, REGISTRY_SCHEMA, [(f"{n}", "late") for n in range(400)]
    )
    kpis_df = kpis_by_site(
        create_log_df(session, rows),
        create_office_calendar(session),
        site_calendars_df,
        registry_df,
    )
    assert (
        collect_sorted_rows(kpis_df, "calendar_site", "kpi_t1_t0")
        == [(None, 10)] * 600 + [("late", 0)] * 400
    )
    assert get_max_group_size(kpis_df, F.spark_partition_id()) <= 200
    assert "SortMergeJoin [process_id" not in capture_query_plan(kpis_df, capsys)


def test_clock_is_joined_only_at_endpoints_milestones_and_block_boundaries(session):
    session.conf.set("spark.sql.adaptive.enabled", False)
    log_df = create_log_df(
        session,
        history(
            "p", "N N t0 " + "N t0 " * 20 + "B " * 31 + "N " * 20 + "t1 t1 N", minutes=1
        ),
    )
    fact_df = kpi_fact(log_df, WorkingClock(create_office_calendar(session)), RUN_DATE)
    assert collect_sorted_rows(fact_df, "kpi_t1_t0") == [(62,)]
    assert count_broadcast_join_rows(fact_df) == 6


def test_fact_history_parallelism_scales_with_table_size(session, tmp_path):
    session.conf.set(TASK_ROWS_CONF, 400)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    rows = [
        (f"{n}", *[None] * 9, n, date(2024, 1, day))
        for n in range(1_000)
        for day in (1, 2, 2)
    ]
    versions_df = update_fact_history(
        table(session, KPI_FACT_SCHEMA, rows), str(tmp_path)
    ).read()
    assert collect_sorted_rows(versions_df, "kpi_t5_t4", "version_no", "valid_to") == [
        (n, 1, None) for n in range(1_000)
    ]
    assert get_max_group_size(versions_df, F.input_file_name()) <= 200


def test_log_is_sampled_once_across_load_dates(session, tmp_path, monkeypatch):
    rows = history("hot", "t0 B B " + "N " * 3_000) + [
        event("hot", "01 11:00", "t1", inserted="02 09:00")
    ]
    write_table(tmp_path / "process_tracking.parquet", EVENT_LOG_SCHEMA, rows)
    write_table(
        tmp_path / "working_calendar.parquet",
        CALENDAR_SCHEMA,
        [(date(2024, 1, 1), 9, 17)],
    )
    recorded_row_counts = []
    original_sample = slicing.sample_per_slice

    def sample_spy(df, row_count):
        recorded_row_counts.append(row_count)
        return original_sample(df, row_count)

    monkeypatch.setattr(slicing, "sample_per_slice", sample_spy)
    versions_df = loads.compact_fact_history(session, str(tmp_path))
    assert collect_sorted_rows(versions_df, "version_no", "kpi_t1_t0", "valid_to") == [
        (1, None, RUN_DATE),
        (2, 50, None),
    ]
    assert recorded_row_counts == [3_004]
