"""Readers and schema validation for the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netclock.functions.sql import as_column
from netclock.sources import schemas

TABLE_SCHEMAS = {
    "process_tracking": schemas.EVENT_LOG_SCHEMA,
    "working_calendar": schemas.CALENDAR_SCHEMA,
    "site_calendars": schemas.SITE_CALENDARS_SCHEMA,
    "calendar_revisions": schemas.CALENDAR_REVISIONS_SCHEMA,
    "kpi_rules": schemas.KPI_RULES_SCHEMA,
    "tracking_feed": schemas.FEED_SCHEMA,
    "tracking_changes": schemas.CHANGES_SCHEMA,
    "process_spans": schemas.SPANS_SCHEMA,
    "process_holds": schemas.HOLDS_SCHEMA,
    "system_outages": schemas.OUTAGES_SCHEMA,
    "process_registry": schemas.REGISTRY_SCHEMA,
}

_FORMAT_OPTIONS = {
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
    },
}


class SchemaError(ValueError):
    """Raised when data does not match its declared schema."""


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the columns of ``schema``."""
    return spark.range(0).select(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def create_single_row_df(spark: SparkSession, *values: Column | str) -> DataFrame:
    """Create a single-row DataFrame of literals. A generator such as ``explode`` can change the row count."""
    return spark.range(1, numPartitions=1).select(*map(as_column, values))


def read_parquet(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet files or directories with an explicit schema instead of inferring one."""
    paths = [paths] if isinstance(paths, str) else paths
    return (
        spark.read.schema(schema).parquet(*paths).select(*schema.names)
        if paths
        else empty_table(spark, schema)
    )


def read_source(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet path, ``table:NAME``, ``orc:PATH``, ``json:PATH`` or ``csv:PATH`` (with a header row).

    A table can be in any of the session's catalogs, including a JDBC catalog. A text line that does not
    match the schema fails the job; use feed ingestion to quarantine such lines instead.
    """
    source_type, _, name_or_path = location.partition(":")
    if source_type == "table":
        return spark.table(name_or_path).select(
            *[F.col(field.name).cast(field.dataType) for field in schema]
        )
    if source_type in _FORMAT_OPTIONS:
        return spark.read.load(
            name_or_path, source_type, schema, **_FORMAT_OPTIONS[source_type]
        ).select(*schema.names)
    return read_parquet(spark, location, schema)


def read_log_with_arrival_date(spark: SparkSession, location: str) -> DataFrame:
    """Read an event log with ``read_source``, including ``arrival_date`` if a table or Parquet source has it."""
    source_type, _, name_or_path = location.partition(":")
    if source_type in _FORMAT_OPTIONS:
        return read_source(spark, location, schemas.EVENT_LOG_SCHEMA)
    source_df = (
        spark.table(name_or_path)
        if source_type == "table"
        else spark.read.parquet(location)
    )
    extra_columns = (
        {"arrival_date": schemas.DAY} if "arrival_date" in source_df.columns else {}
    )
    return read_source(
        spark, location, schemas.extend(schemas.EVENT_LOG_SCHEMA, **extra_columns)
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``TABLE_SCHEMAS`` from a data directory."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def as_event_log(
    df: DataFrame, keep: Sequence[str] = (), **columns: Column | str
) -> DataFrame:
    """Map another system's data to the event log schema, given an expression for each available column.

    Unmapped event log columns are null. ``keep`` lists passthrough columns, such as a tie-breaker.
    """
    unknown_columns = sorted(set(columns) - set(schemas.EVENT_LOG_SCHEMA.names))
    if unknown_columns:
        raise SchemaError(f"The event log has no column {', '.join(unknown_columns)}")
    mapped_cols = [
        as_column(columns.get(f.name, "null")).cast(f.dataType).alias(f.name)
        for f in schemas.EVENT_LOG_SCHEMA
    ]
    return df.select(*mapped_cols, *keep)


def validate_schema(df: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Return ``df`` in schema column order. Raises ``SchemaError`` if column names or types do not match."""
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = [
        f"{name} is {actual_types.get(name, 'absent')} but should be {expected_types.get(name, 'absent')}"
        for name in expected_types | actual_types
        if actual_types.get(name) != expected_types.get(name)
    ]
    if mismatches:
        raise SchemaError(f"{label} differs from its schema: {'; '.join(mismatches)}")
    return df.select(*schema.names)


def validate_not_null(df: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Return ``df`` unchanged. Raises ``SchemaError`` on nulls in non-nullable columns, which Parquet itself allows."""
    required_columns = [field.name for field in schema if not field.nullable]
    null_counts = df.agg(
        *[F.count_if(F.col(name).isNull()).alias(name) for name in required_columns]
    ).first()
    violations = [
        f"{name} ({null_counts[name]} rows)"
        for name in required_columns
        if null_counts[name]
    ]
    if violations:
        raise SchemaError(
            f"{label} has nulls in required columns: {', '.join(violations)}"
        )
    return df
