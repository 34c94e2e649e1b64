"""Helpers for comparing a Spark result with a DuckDB query over the same data directory."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"create view {table_path.stem} as select * from '{table_path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the query's schema and rows, ignoring row order and floating-point rounding errors."""
    assert_tables_equal(df.toArrow(), run_sql(data_dir, sql))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        actual_rel, expected_rel = (
            connection.from_arrow(table.select(exact_columns))
            for table in (actual, expected)
        )
        extra = actual_rel.except_(expected_rel).order("all").fetchall()
        missing = expected_rel.except_(actual_rel).order("all").fetchall()
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
    assert actual.num_rows == expected.num_rows

    if float_columns:
        sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in float_columns:
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9, atol=1e-12
        )


def _normalize_type(arrow_type: pa.DataType) -> str:
    return "decimal" if pa.types.is_decimal(arrow_type) else str(arrow_type)
