"""Tests for input readers and the write guarantees of output tables."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from netclock.sources.inputs import (
    SchemaError,
    as_event_log,
    read_source,
    validate_schema,
    validate_not_null,
)
from netclock.sources.schemas import (
    CALENDAR_SCHEMA,
    EVENT_LOG_SCHEMA,
    LONG,
    TEXT,
    build_schema,
)
from netclock.sources.tables import (
    AppendOnlyTable,
    BucketedTable,
    GroupedUpsertTable,
    UpsertTable,
    SnapshotTable,
    write_parquet_atomically,
)
from tests.building import event, create_log_df, collect_sorted_rows, table

KEY_VALUE_SCHEMA = build_schema(name=TEXT, value=LONG)


def create_key_value_df(spark, **values):
    return table(spark, KEY_VALUE_SCHEMA, values.items())


def create_failing_df(spark):
    return spark.range(8, numPartitions=8).selectExpr(
        "'x' as name", "if(id = 7, raise_error('stopped'), id) as value"
    )


def test_append_matches_columns_by_name_and_is_idempotent_per_load_id(spark, tmp_path):
    append_table = AppendOnlyTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    assert collect_sorted_rows(append_table.read()) == []
    for load_id in (None, None, 0, 0):
        append_table.append(
            create_key_value_df(spark, a=1).select("value", "name"), load_id
        )
    assert collect_sorted_rows(append_table.read()) == [("a", 1)] * 3
    with pytest.raises(SchemaError, match="value is string but should be bigint"):
        append_table.append(
            create_key_value_df(spark, a=1).withColumn("value", F.lit("1"))
        )


def test_failed_append_leaves_table_unchanged(spark, tmp_path):
    append_table = AppendOnlyTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    append_table.append(create_key_value_df(spark, a=1))
    existing_files = sorted(tmp_path.glob("[!_]*/*"))
    with pytest.raises(PySparkException, match="stopped"):
        append_table.append(create_failing_df(spark))
    assert sorted(tmp_path.glob("[!_]*/*")) == existing_files
    assert collect_sorted_rows(append_table.read()) == [("a", 1)]


def test_atomic_write_does_not_overwrite_existing_directory(spark, tmp_path):
    original_df = write_parquet_atomically(
        create_key_value_df(spark, a=1), str(tmp_path / "out")
    )
    with pytest.raises(FileExistsError):
        write_parquet_atomically(create_key_value_df(spark, b=2), str(tmp_path / "out"))
    assert collect_sorted_rows(original_df) == [("a", 1)]


def test_bucketed_table_groups_by_bucket_key_without_shuffle(spark, tmp_path, capsys):
    df = spark.range(200).selectExpr("string(id % 50) as name", "id as value")
    for _ in range(2):
        bucketed_table = BucketedTable(
            spark, str(tmp_path / "it's here"), KEY_VALUE_SCHEMA, ["name"]
        )
        bucketed_table.append(df)
        counts_df = bucketed_table.read_bucketed().groupBy("name").count()
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    expected_df = df.select(
        "name", F.pmod(F.hash("name"), bucketed_table.buckets), F.lit(8)
    ).distinct()
    assert sorted(bucketed_table.key_counts().collect()) == sorted(
        expected_df.collect()
    )


def test_bucketed_table_persists_original_bucket_spec(spark, tmp_path):
    original_table = BucketedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["name"], expected_rows=10**10
    )
    assert collect_sorted_rows(original_table.read()) == []
    assert (
        BucketedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["name"]).buckets
        == original_table.buckets
        == 1_000
    )
    with pytest.raises(SchemaError, match="distributed by name"):
        BucketedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["value"])


@pytest.mark.parametrize("row", [(None, 1), ("a", 0)])
def test_violating_persisted_constraint_fails_entire_append(spark, tmp_path, row):
    schema = build_schema(("name",), name=TEXT, value=LONG)
    BucketedTable(spark, str(tmp_path), schema, ["name"], check="value > 0")
    reopened_table = BucketedTable(spark, str(tmp_path), schema, ["name"])
    with pytest.raises(PySparkException, match="breaks its constraints"):
        reopened_table.append(table(spark, schema, [("fine", 1), row]))
    assert reopened_table.read().isEmpty()


@pytest.mark.parametrize("max_upserts", [1, 16])
def test_upsert_updates_and_deletes_rows_with_or_without_compaction(
    spark, tmp_path, max_upserts
):
    upsert_table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["name"], max_upserts
    )
    upsert_table.upsert(create_key_value_df(spark, a=1, b=1, c=1, d=1), version=0)
    initial_df = upsert_table.read()
    upsert_table.upsert(
        create_key_value_df(spark, a=2, e=2),
        remove=create_key_value_df(spark, a=0, b=0, c=0),
    )
    upsert_table.upsert(create_key_value_df(spark, b=3))
    upsert_table.upsert(
        create_key_value_df(spark), remove=create_key_value_df(spark, e=0)
    )
    upsert_table.upsert(create_key_value_df(spark, a=9), version=3)
    assert (upsert_table.version(), collect_sorted_rows(upsert_table.read())) == (
        3,
        [("a", 2), ("b", 3), ("d", 1)],
    )
    assert collect_sorted_rows(initial_df, "value") == [(1,)] * 4


def test_failed_replace_keeps_previous_snapshot(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    first_date = date(2024, 1, 1)
    second_date = date(2024, 2, 1)
    snapshot_table.replace(first_date, create_key_value_df(spark, a=1))
    for snapshot_date in (first_date, second_date):
        with pytest.raises(PySparkException, match="stopped"):
            snapshot_table.replace(snapshot_date, create_failing_df(spark))
    assert (
        snapshot_table.has(first_date),
        snapshot_table.has(second_date),
        collect_sorted_rows(snapshot_table.read()),
    ) == (True, False, [("a", 1)])


@pytest.mark.parametrize("kind", ["parquet", "orc", "json", "csv", "table"])
def test_log_round_trips_through_every_source_format(spark, tmp_path, kind):
    log_df = create_log_df(
        spark,
        [event('a,"b"', "01 09:30:00.250", "t0", "01 09:31"), event(None, None, "?")],
    )
    if kind == "table":
        log_df.withColumn("extra", F.lit(1)).createOrReplaceTempView("source_log")
    else:
        log_df.write.save(str(tmp_path / "log"), kind, header=True, escape='"')
    location = {"table": "table:source_log", "parquet": f"file:{tmp_path}/log"}.get(
        kind, f"{kind}:{tmp_path}/log"
    )
    assert collect_sorted_rows(
        read_source(spark, location, EVENT_LOG_SCHEMA)
    ) == collect_sorted_rows(log_df)


def test_external_columns_are_mapped_to_event_log_schema(spark):
    log_df = as_event_log(
        spark.range(1), process_id="id + 7", process_status=F.lit("BLOCK")
    )
    assert collect_sorted_rows(
        validate_schema(log_df, EVENT_LOG_SCHEMA, "The log")
    ) == [("7", None, None, "BLOCK", None, None)]
    with pytest.raises(SchemaError, match="no column status"):
        as_event_log(spark.range(1), status="id")


def test_not_null_validation_reports_offending_column(spark):
    with pytest.raises(SchemaError, match=r"valid_range_end \(1 rows\)"):
        validate_not_null(
            table(spark, CALENDAR_SCHEMA, [(date(2024, 1, 1), 9, None)]),
            CALENDAR_SCHEMA,
            "The calendar",
        )


@pytest.mark.parametrize("max_upserts", [1, 16])
def test_grouped_upsert_replaces_all_rows_for_each_key(spark, tmp_path, max_upserts):
    grouped_table = GroupedUpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["name"], max_upserts
    )
    grouped_table.upsert(
        table(
            spark,
            KEY_VALUE_SCHEMA,
            [(name, value) for name in "abc" for value in (1, 2)],
        ),
        version=0,
    )
    grouped_table.upsert(
        create_key_value_df(spark, a=3), remove=create_key_value_df(spark, a=0, b=0)
    )
    assert collect_sorted_rows(
        grouped_table.read_among(
            create_key_value_df(spark, a=0, b=0).select("name"), "value > 1"
        )
    ) == [("a", 3)]
    grouped_table.upsert(table(spark, KEY_VALUE_SCHEMA, [("b", 4), ("b", 4)]))
    assert collect_sorted_rows(grouped_table.read()) == [
        ("a", 3),
        ("b", 4),
        ("b", 4),
        ("c", 1),
        ("c", 2),
    ]
    assert collect_sorted_rows(grouped_table.read(1)) == [("a", 3), ("c", 1), ("c", 2)]
