"""Tests for checkpoint and scratch locations, concurrent actions, and temporary session config overrides."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from netclock.session import (
    overriding,
    pin,
    new_scratch_path,
    get_shared_dir,
    run_concurrently,
)


def create_session_without_shared_dir(master):
    session = Mock()
    session.sparkContext.master = master
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    return session


def test_checkpoints_and_scratch_tables_use_shared_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    checkpointed_df = pin(spark.range(3))
    assert (
        set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert Path(new_scratch_path(spark, "test")).parent == shared_dir


def test_cluster_session_requires_shared_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(create_session_without_shared_dir("yarn"))


def test_local_session_falls_back_to_temp_dir():
    assert Path(get_shared_dir(create_session_without_shared_dir("local[2]"))).is_dir()


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(5).count) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_overridden_config_is_restored_after_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), overriding(
        spark, {"spark.sql.shuffle.partitions": "3", "made.up": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert spark.conf.getAll == original_conf
