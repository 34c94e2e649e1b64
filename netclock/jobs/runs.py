"""Idempotency helpers that distinguish a retry from a different run, so neither silently leaves stale rows."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netclock.sources.folders import HadoopPath


def fingerprint(*inputs: object) -> str:
    """Return a digest of values and DataFrames. Each DataFrame is hashed regardless of row order, in one scan."""

    def compute_checksum(df: DataFrame) -> tuple:
        row_hash = F.xxhash64(
            *[expr for name in df.columns for expr in (F.col(name), F.isnull(name))]
        )
        return tuple(
            df.agg(F.count("*"), F.sum(row_hash.cast("decimal(28, 0)"))).first()
        )

    components = [
        compute_checksum(value) if isinstance(value, DataFrame) else value
        for value in inputs
    ]
    return hashlib.sha256(repr(components).encode()).hexdigest()[:32]


def run_conflict_error(target: str) -> FileExistsError:
    """Build the error for a target that already holds the output of a different run."""
    return FileExistsError(
        f"{target} holds the result of another run. Give this run a new target."
    )


def run_once(
    spark: SparkSession, target: str, run_key: object, write: Callable[[str], object]
) -> None:
    """Call ``write`` on a staging directory and atomically publish it as ``target``, once per ``run_key``.

    Raises ``FileExistsError`` before doing any work if a different run has written the target.
    """
    target_dir = HadoopPath(spark, target)
    marker = f"_run-{fingerprint(run_key)}"
    if (target_dir / marker).exists():
        return
    if target_dir.exists():
        raise run_conflict_error(target_dir.path)
    with target_dir.publishing() as staging:
        write(staging)
        (HadoopPath(spark, staging) / marker).create()
