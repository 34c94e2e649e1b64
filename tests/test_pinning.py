"""Test that materializing a DataFrame between iterations keeps query planning cheap."""

from __future__ import annotations

from netclock.session import materialize_as_parquet


def test_size_estimate_stays_bounded_across_iterations(spark):
    df = spark.range(10)
    for _ in range(5):
        df = materialize_as_parquet(df.join(df, "id"))
    assert sorted(row.id for row in df.collect()) == list(range(10))
    assert (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        < 100_000
    )


def test_preserves_schema_of_empty_dataframe(spark):
    materialized_df = materialize_as_parquet(spark.range(0))
    assert (materialized_df.dtypes, materialized_df.collect()) == (
        [("id", "bigint")],
        [],
    )
