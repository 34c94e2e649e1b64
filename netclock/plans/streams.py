"""Plans that replay stored tables through the streaming jobs and return the output once all input is processed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from netclock.operators.events import filter_inserted_before, filter_inserted_since
from netclock.plans.inputs import RUN_DATE, Inputs
from netclock.session import new_scratch_path
from netclock.streaming.aggregates import HourlyActivityJob, ProcessStateJob
from netclock.streaming.histories import LiveAlertsJob, LiveBlocksJob, LiveFactJob
from netclock.streaming.holds import EventHoldJoinJob, union_events_and_holds
from netclock.streaming.ingest import MessageIngestJob
from netclock.streaming.job import read_stream, replay
from netclock.streaming.journal import AlertJournalJob

CHECK_TIMES = (
    datetime(2024, 1, 1),
    datetime(2024, 1, 16),
    datetime(2024, 2, 1),
    datetime(2024, 2, 8),
)


def stream_ingest_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's JSON messages and return each one's validation result, with typed values if accepted."""
    return MessageIngestJob(spark, new_scratch_path(spark, "messages")).drain(
        replay(Inputs(spark, data_dir).feed)
    )


def stream_kpi_fact(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the KPI fact table incrementally from the event stream."""
    inputs = Inputs(spark, data_dir)
    return LiveFactJob(
        inputs.calendar, new_scratch_path(spark, "live-fact"), run_date
    ).drain(replay(inputs.log))


def stream_process_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each process's current status and milestones from the event stream."""
    log = Inputs(spark, data_dir).log
    return ProcessStateJob(spark, new_scratch_path(spark, "state"), log.count()).drain(
        replay(log)
    )


def stream_blocked_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log and return the final blocked intervals with their end times."""
    return LiveBlocksJob(spark, new_scratch_path(spark, "live-blocks")).drain(
        replay(Inputs(spark, data_dir).log)
    )


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct events per hour in the event stream and flag working hours."""
    inputs = Inputs(spark, data_dir)
    job = HourlyActivityJob(
        inputs.calendar, new_scratch_path(spark, "hourly"), inputs.log.count()
    )
    return job.drain(replay(inputs.log))


def stream_target_alerts(
    spark: SparkSession, data_dir: str, now: date = RUN_DATE
) -> DataFrame:
    """Stream the event log and return the active alerts for spans that exceed their target."""
    inputs = Inputs(spark, data_dir)
    return LiveAlertsJob(inputs.calendar, new_scratch_path(spark, "alerts"), now).drain(
        replay(inputs.log)
    )


def stream_target_alerts_advancing(
    spark: SparkSession, data_dir: str, check_times: Sequence[datetime] = CHECK_TIMES
) -> DataFrame:
    """Stream the event log up to each check time and return the journal of raised, closed and withdrawn alerts."""
    inputs = Inputs(spark, data_dir)
    base_dir = new_scratch_path(spark, "journal")
    job = AlertJournalJob(inputs.calendar, f"{base_dir}/job")
    pending_events = inputs.log
    for check_time in check_times:
        filter_inserted_before(pending_events, check_time).write.mode("append").parquet(
            f"{base_dir}/inbox"
        )
        pending_events = filter_inserted_since(pending_events, check_time)
        job.drain(read_stream(spark, f"{base_dir}/inbox", inputs.log.schema))
        job.advance(check_time)
    return job.result()


def stream_events_in_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the event and hold streams to find non-block events logged while their process was on hold."""
    inputs = Inputs(spark, data_dir)
    stream = union_events_and_holds(replay(inputs.log), replay(inputs.holds))
    return EventHoldJoinJob(spark, new_scratch_path(spark, "in-holds")).drain(stream)
