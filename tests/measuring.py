"""Helpers for reading Spark's query execution metrics. Adaptive query execution (AQE) must be disabled."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Run the query and return the number of rows written by each shuffle."""
    metrics = (
        node.metrics().get("shuffleRecordsWritten")
        for node in _get_executed_plan_nodes(df)
    )
    return [metric.get().value() for metric in metrics if metric.isDefined()]


def count_sort_tasks(df: DataFrame) -> list[int]:
    """Run the query and return the number of tasks (partitions) used by each sort."""
    sorts = (
        node
        for node in _get_executed_plan_nodes(df)
        if node.getClass().getSimpleName() == "SortExec"
    )
    return [sort.outputPartitioning().numPartitions() for sort in sorts]


def count_bucketed_scan_rows(df: DataFrame) -> int:
    """Run the query and return the total number of rows read by bucketed scans (one task per bucket)."""
    scans = (
        node
        for node in _get_executed_plan_nodes(df)
        if node.getClass().getSimpleName() == "FileSourceScanExec"
    )
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if scan.bucketedScan()
    )


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total number of rows its jobs read from files. Also works with AQE enabled."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def count_broadcast_join_rows(df: DataFrame) -> int:
    """Run the query and return the total number of rows output by broadcast hash joins."""
    nodes = _get_executed_plan_nodes(df)
    joins = (
        node
        for node in nodes
        if node.getClass().getSimpleName() == "BroadcastHashJoinExec"
    )
    return sum(join.metrics().apply("numOutputRows").value() for join in joins)


def _get_executed_plan_nodes(df: DataFrame) -> Iterator:
    def traverse(node) -> Iterator:
        yield node
        for child_index in range(node.children().size()):
            yield from traverse(node.children().apply(child_index))

    fresh_df = df.select("*")
    fresh_df.collect()
    return traverse(fresh_df._jdf.queryExecution().executedPlan())
