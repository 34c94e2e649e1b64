"""Tests for creating, loading and rebucketing the warehouse's catalog tables."""

from __future__ import annotations

import re
import uuid
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from netclock.jobs import load
from netclock.jobs.warehouse import Warehouse
from netclock.operators.kpis import kpi_fact
from netclock.session import SLICE_ROWS_CONF, TASK_ROWS_CONF
from netclock.sources.inputs import SchemaError
from netclock.sources.schemas import CALENDAR_SCHEMA, EVENT_LOG_SCHEMA, KPI_FACT_SCHEMA
from netclock.sources.tables import BucketedTable
from tests.building import (
    RUN_DATE,
    history,
    create_log_df,
    create_office_calendar,
    collect_sorted_rows,
)
from tests.measuring import count_bucketed_scan_rows, count_shuffled_rows

FIRST_BATCH = [row for n in range(40) for row in history(f"{n}", "t0 t1")] + history(
    None, "N"
) * 3
SECOND_BATCH = [row for n in range(30, 50) for row in history(f"{n}", "t2", "01 11:00")]


def create_warehouse(spark, tmp_path, database_prefix="") -> Warehouse:
    table_names = [
        f"{database_prefix}{role}_{uuid.uuid4().hex}"
        for role in ("log", "calendar", "fact")
    ]
    return Warehouse(spark, str(tmp_path / "tables"), *table_names)


@pytest.fixture
def filled(spark, tmp_path):
    warehouse = create_warehouse(spark, tmp_path)
    warehouse.create(2, 2, 2)
    warehouse.store_log(create_log_df(spark, FIRST_BATCH), "first")
    warehouse.store_log(create_log_df(spark, SECOND_BATCH), "second")
    return warehouse


def assert_bucketed(spark, table_name: str, num_buckets: int) -> None:
    """Assert that the catalog reports `num_buckets` and that each row's file matches its Spark hash bucket."""
    details = dict(
        row[:2] for row in spark.sql(f"describe table extended {table_name}").collect()
    )
    assert (details["Num Buckets"], details["Bucket Columns"]) == (
        str(num_buckets),
        "[`process_id`]",
    )
    bucket_files = (
        spark.table(table_name)
        .select(F.pmod(F.hash("process_id"), F.lit(num_buckets)), "_metadata.file_name")
        .collect()
    )
    assert all(
        int(re.search(r"_(\d+)\.c", file_name)[1]) == bucket_id
        for bucket_id, file_name in bucket_files
    )


def test_create_is_idempotent_and_builds_empty_tables_with_expected_schemas(
    spark, tmp_path
):
    warehouse = create_warehouse(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        warehouse.describe()
    for _ in range(2):
        warehouse.create(log_buckets=5, calendar_buckets=1, fact_buckets=3)
    table_names = warehouse.log_table, warehouse.calendar_table, warehouse.fact_table
    for table_name, schema in zip(
        table_names, (EVENT_LOG_SCHEMA, CALENDAR_SCHEMA, KPI_FACT_SCHEMA)
    ):
        assert (
            spark.table(table_name).drop("load_id").schema == schema.toNullable()
            and spark.table(table_name).isEmpty()
        )
    table_stats = collect_sorted_rows(warehouse.describe().drop("advised_buckets"))
    assert table_stats == [
        ("calendar", 1, 0, 0, None),
        ("fact", 3, 0, 0, 0),
        ("log", 5, 0, 0, None),
    ]
    with pytest.raises(SchemaError, match="log table exists with 5 buckets"):
        warehouse.create(6, 1, 3)
    with pytest.raises(ValueError, match="not 0"):
        warehouse.resize(warehouse.log_table, 0)
    with pytest.raises(ValueError, match="none of the tables"):
        warehouse.resize("another", 4)


def test_load_shuffles_only_the_hot_key_after_empty_log_grows(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_CONF, 1_000)
    session.conf.set("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr("netclock.sources.tables.ROWS_PER_BUCKET", 500)
    warehouse = create_warehouse(session, tmp_path)
    warehouse.store_calendar(create_office_calendar(session))
    warehouse.store_log(create_log_df(session, []))
    rows = history("hot", "t0 B B N " * 1_000 + "t1") + [
        row for n in range(1_500) for row in history(f"{n}", "t0 t1")
    ]
    warehouse.store_log(create_log_df(session, rows[::2]))
    assert collect_sorted_rows(
        warehouse.describe().filter("table_role = 'log'"),
        "bucket_count",
        "advised_buckets",
    ) == [(2, 7)]
    warehouse.resize(warehouse.log_table)
    warehouse.store_log(create_log_df(session, rows[1::2]))
    assert_bucketed(session, warehouse.log_table, 7)

    captured_dfs = []
    monkeypatch.setattr(
        load,
        "kpi_fact",
        lambda *args, **kwargs: captured_dfs.append(kpi_fact(*args, **kwargs))
        or captured_dfs[0],
    )
    fact_df = warehouse.load(RUN_DATE)
    assert collect_sorted_rows(
        fact_df.filter("process_id != 'hot'").groupBy("kpi_t1_t0").count()
    ) == [(10, 1_500)]
    slice_count, event_count = sorted(count_shuffled_rows(captured_dfs[0]))
    assert event_count == 4_001 and 1 < slice_count < 10
    # The hot key is read by many tasks. The task scanning its bucket skips files that contain only that key.
    assert (
        3_000 <= count_bucketed_scan_rows(captured_dfs[0]) < 3_000 + 0.6 * event_count
    )


def test_resize_up_and_down_preserves_rows_and_load_ids(spark, filled):
    expected_rows = collect_sorted_rows(spark.table(filled.log_table))
    for num_buckets in (9, 9, 10, 3):
        filled.resize(filled.log_table.upper(), num_buckets)
        filled.store_log(create_log_df(spark, SECOND_BATCH), "second")
        assert_bucketed(spark, filled.log_table, num_buckets)
        assert collect_sorted_rows(spark.table(filled.log_table)) == expected_rows
    assert collect_sorted_rows(
        filled.describe().filter("table_role = 'log'"), "row_count", "key_count"
    ) == [(103, 51)]


def test_failed_resize_leaves_table_unchanged_and_resumes_on_retry(
    spark, filled, monkeypatch
):
    attempted_load_ids = []
    original_append = BucketedTable.append

    def flaky_append(table, df, load_id):
        attempted_load_ids.append(load_id)
        if attempted_load_ids.count("second") == 1 and load_id == "second":
            raise RuntimeError("stopped")
        original_append(table, df, load_id)

    monkeypatch.setattr(BucketedTable, "append", flaky_append)
    with pytest.raises(RuntimeError, match="stopped"):
        filled.resize(filled.log_table, 6)
    filled.store_log(create_log_df(spark, history("meanwhile", "N")), "third")
    assert_bucketed(spark, filled.log_table, 2)
    expected_rows = collect_sorted_rows(spark.table(filled.log_table))

    filled.resize(filled.log_table, 6)
    assert_bucketed(spark, filled.log_table, 6)
    assert (
        collect_sorted_rows(spark.table(filled.log_table)) == expected_rows
        and len(expected_rows) == 104
    )
    assert sorted(attempted_load_ids) == ["first", "second", "second", "third", "third"]


def test_resize_preserves_fact_table_constraint_and_database(spark, tmp_path):
    spark.sql("create database if not exists reporting")
    warehouse = create_warehouse(spark, tmp_path, "reporting.")
    warehouse.create(2, 2, 2, id_width=2)
    warehouse.store_calendar(create_office_calendar(spark))
    warehouse.store_log(create_log_df(spark, FIRST_BATCH))
    warehouse.load(date(2024, 1, 2))
    warehouse.resize(warehouse.fact_table, 5)
    warehouse.store_log(create_log_df(spark, history("too long", "t0")))
    with pytest.raises(PySparkException, match="breaks its constraints"):
        warehouse.load(RUN_DATE)
    assert warehouse.load(RUN_DATE, id_width=2).count() == 80
    assert_bucketed(spark, warehouse.fact_table, 5)
    assert collect_sorted_rows(
        warehouse.describe().filter("table_role = 'fact'"), "key_count", "kpi_minutes"
    ) == [(40, 800)]


def test_large_buckets_are_split_across_tasks_on_write_resize_and_load(
    spark, tmp_path, monkeypatch
):
    def get_max_group_size(df, group_col) -> int:
        return df.groupBy(group_col).count().agg(F.max("count")).first()[0]

    session = spark.newSession()
    session.conf.set(TASK_ROWS_CONF, 50)
    session.conf.set("spark.sql.adaptive.enabled", False)
    warehouse = create_warehouse(session, tmp_path)
    warehouse.create(1, 1, 1)
    warehouse.store_calendar(create_office_calendar(session))
    rows = [row for n in range(590) for row in history(f"{n}", "t0 t1")] + history(
        None, "N"
    )
    warehouse.store_log(create_log_df(session, rows))
    for num_buckets in (1, 2):
        warehouse.resize(warehouse.log_table, num_buckets)
        assert_bucketed(session, warehouse.log_table, num_buckets)
        assert (
            get_max_group_size(
                session.table(warehouse.log_table), "_metadata.file_name"
            )
            < 300
        )

    captured_dfs = []
    monkeypatch.setattr(
        load,
        "kpi_fact",
        lambda *args, **kwargs: captured_dfs.append(kpi_fact(*args, **kwargs))
        or captured_dfs[0],
    )
    assert collect_sorted_rows(
        warehouse.load(RUN_DATE), "process_id", "kpi_t1_t0"
    ) == sorted((f"{n}", 10) for n in range(590))
    assert get_max_group_size(
        captured_dfs[0], F.spark_partition_id()
    ) < 150 and not count_shuffled_rows(captured_dfs[0])
