"""Spark session setup, library configuration, and the shared directory for intermediate results."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# A key with more rows than this is split across multiple tasks.
SLICE_ROWS_CONF = "spark.netclock.sliceRows"
# Target number of events sorted per task. Larger logs get more tasks rather than larger ones.
TASK_ROWS_CONF = "spark.netclock.taskRows"
# A table of calendar days or hours with more rows than this is shuffled instead of broadcast.
BROADCAST_ROWS_CONF = "spark.netclock.broadcastRows"
# A key with more intervals than this on both sides of a join is matched by rank instead of by pairwise comparison.
SKEW_THRESHOLD_ROWS_CONF = "spark.netclock.crowdedRows"
# A linear system with more unknowns than this is reduced by Spark before it is solved.
DENSE_UNKNOWNS_CONF = "spark.netclock.denseUnknowns"

_CONF_DEFAULTS = {
    SLICE_ROWS_CONF: 100_000,
    TASK_ROWS_CONF: 500_000,
    BROADCAST_ROWS_CONF: 500_000,
    SKEW_THRESHOLD_ROWS_CONF: 1_024,
    DENSE_UNKNOWNS_CONF: 1_000,
}
_MAX_CONCURRENT_ACTIONS = 4
_CONF_OVERRIDE_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the library's jobs. Results do not depend on any of these settings."""
    builder = SparkSession.builder.appName("netclock").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Loads and micro-batches repeat the same plans, whose generated code exceeds the default cache size.
            "spark.sql.codegen.cache.maxEntries": "1000",
            # Recording the Python call site of every column expression slows planning severalfold.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_int_conf(spark: SparkSession, key: str) -> int:
    """Return the session's value for one of the library config keys above, or its default."""
    return int(spark.conf.get(key, str(_CONF_DEFAULTS[key])))


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, for example while a streaming query starts and copies the config."""
    with _CONF_OVERRIDE_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on one machine may go without the setting; it gets a temporary folder.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = _get_temp_dir().name
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use instead of ``pin`` for state carried through iterative joins.

    A checkpoint retains the optimizer's size estimate, which for a join is the product of its inputs' sizes. In a
    loop, the number of digits in that estimate grows exponentially until planning stalls. A Parquet table's size is
    estimated from its files instead.
    """
    path = new_scratch_path(df.sparkSession, "pass")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes, which is negative if broadcasting is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, wait for all of them, and return their results."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    """Return this Python process's temporary directory, which is removed when the process exits."""
    return tempfile.TemporaryDirectory(prefix="netclock-", ignore_cleanup_errors=True)
