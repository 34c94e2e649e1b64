"""Predefined plans that run each operator, job and report on a directory of input tables.

Each plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write tables put them in a new
directory under ``spark.checkpoint.dir`` and return the written data. Each module has a companion ``_sql``
module with equivalent DuckDB queries, which the tests use as the reference implementation.
"""
