"""Tests for streaming jobs with late events, restarts, and redelivered micro-batches."""

from __future__ import annotations

import itertools
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from netclock.operators.salting import SaltBuckets
from netclock.session import SLICE_ROWS_CONF
from netclock.sources.schemas import EVENT_LOG_SCHEMA, FEED_SCHEMA, HOLDS_SCHEMA
from netclock.streaming.aggregates import HourlyActivityJob, ProcessStateJob
from netclock.streaming.histories import LiveAlertsJob, LiveBlocksJob, LiveFactJob
from netclock.streaming.holds import EventHoldJoinJob, union_events_and_holds
from netclock.streaming.ingest import MessageIngestJob
from netclock.streaming.job import read_stream, replay
from netclock.streaming.journal import AlertJournalJob
from netclock.streaming.periods import PERIOD_DAYS
from tests.building import (
    RUN_DATE,
    at,
    corrupt_files,
    event,
    history,
    create_log_df,
    create_office_calendar,
    collect_sorted_rows,
    table,
    write_table,
)
from tests.measuring import count_input_rows


class FileStreamSource:
    """A streaming source backed by a directory that tests write to one Parquet file at a time."""

    def __init__(self, spark, source_dir, schema):
        source_dir.mkdir()
        self.folder = source_dir
        self.schema = schema
        self.numbers = itertools.count()
        self.stream = read_stream(spark, str(source_dir), schema)

    def receive(self, rows):
        write_table(self.folder / f"{next(self.numbers)}.parquet", self.schema, rows)
        return self.stream


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "events", EVENT_LOG_SCHEMA)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def get_period_glob(day: int) -> str:
    """Return the glob for a table's files in the period partition containing the given day of January 2024."""
    return f"*/period={(date(2024, 1, day) - date(1970, 1, 1)).days // PERIOD_DAYS}/*.parquet"


def drain_with_crash_recovery(job, stream):
    """Crash after the batch is written but before Spark commits it, then restart so that it is redelivered."""

    def store_and_crash(batch_df, batch_id):
        type(job).store(job, batch_df, batch_id)
        raise RuntimeError("stopped")

    job.store = store_and_crash
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.drain(stream)
    del job.store
    return job.drain(stream)


def test_late_event_replaces_fact_row(spark, inbox, folder):
    job = LiveFactJob(create_office_calendar(spark), folder, RUN_DATE)
    job.drain(inbox.receive(history("p", "t0 B B t1") + history("q", "t0 B B t1")))
    fact_df = drain_with_crash_recovery(
        job, inbox.receive([event("p", "01 10:15", "N"), event(None, None, "N")])
    )
    assert collect_sorted_rows(fact_df, "process_id", "kpi_t1_t0") == [
        ("p", 30),
        ("q", 20),
    ]
    assert (job.history.read().count(), job.quarantine.read().count()) == (9, 1)


def test_crash_between_history_and_result_writes_loses_no_data(spark, inbox, folder):
    stream = inbox.receive(history("p", "B B"))
    failing_job = LiveBlocksJob(spark, folder)
    failing_job.derive = None
    with pytest.raises(StreamingQueryException):
        failing_job.drain(stream)
    assert collect_sorted_rows(LiveBlocksJob(spark, folder).drain(stream)) == [
        ("p", at("01 10:00"), at("01 10:10"), None)
    ]
    assert failing_job.history.read().count() == 2


def test_late_events_extend_split_and_remove_blocks(spark, inbox, folder):
    job = LiveBlocksJob(spark, folder)
    job.drain(
        inbox.receive(
            history("longer", "B B")
            + history("split", "B B B B")
            + history("gone", "B B")
        )
    )
    late_events = [
        event("longer", "01 09:00", "B"),
        event("split", "01 10:15", "N"),
        event("gone", "01 10:05", "?"),
    ]
    assert collect_sorted_rows(
        drain_with_crash_recovery(job, inbox.receive(late_events))
    ) == [
        ("longer", at("01 09:00"), at("01 10:10"), None),
        ("split", at("01 10:00"), at("01 10:10"), at("01 10:15")),
        ("split", at("01 10:20"), at("01 10:30"), None),
    ]


def test_alerts_are_raised_updated_and_withdrawn(spark, inbox, folder):
    job = LiveAlertsJob(create_office_calendar(spark), folder, now=date(2024, 1, 2))
    raised_df = job.drain(inbox.receive(history("p", "t0") + history("q", "t0")))
    assert collect_sorted_rows(raised_df) == [
        ("p", "kpi_t1_t0", 420, True),
        ("q", "kpi_t1_t0", 420, True),
    ]
    remaining_df = job.drain(
        inbox.receive([event("p", "01 15:00", "t1"), event("q", "01 15:01", "t1")])
    )
    assert collect_sorted_rows(remaining_df) == [("q", "kpi_t1_t0", 241, False)]


def test_batch_is_scanned_once_and_its_stored_events_twice(spark, tmp_path, folder):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_CONF, 500)
    job = LiveAlertsJob(create_office_calendar(session), folder, now=date(2024, 1, 2))
    incomplete_rows = [
        event(None, "01 10:00", "t0"),
        event(None, "01 10:00", "t0"),
        event(None, None, "?"),
        event("p", None, "?"),
    ]
    for batch_id in range(2):
        rows = [
            row
            for n in range(10)
            for row in history(f"{batch_id}-{n}", "t0" + " N" * 99, minutes=1) * 2
        ] + incomplete_rows
        batch_df = session.read.parquet(
            write_table(tmp_path / f"{batch_id}.parquet", EVENT_LOG_SCHEMA, rows)
        )
        assert count_input_rows(
            session, partial(job.store, batch_df, batch_id)
        ) < 3.5 * len(rows)
    assert (
        collect_sorted_rows(job.result().drop("process_id"))
        == [("kpi_t1_t0", 420, True)] * 20
    )
    assert collect_sorted_rows(job.quarantine.read()) == collect_sorted_rows(
        create_log_df(session, incomplete_rows[:3] * 2)
    )
    assert job.history.read().count() == 2 * (len(rows) - 3)


def test_period_is_split_when_it_exceeds_slice_size_across_batches(spark, folder):
    session, split_flags = spark.newSession(), []
    session.conf.set(SLICE_ROWS_CONF, 20)
    job = LiveAlertsJob(create_office_calendar(session), folder, now=date(2024, 1, 2))
    job.summarize = lambda events_df, slices: split_flags.append(
        slices.any_cut
    ) or LiveAlertsJob.summarize(job, events_df, slices)
    job.store(create_log_df(session, history("p", "t0" + " N" * 14)), 0)
    job.store(create_log_df(session, history("p", "N " * 9 + "t1", "01 14:00")), 1)
    assert split_flags == [False, True] and collect_sorted_rows(job.result()) == [
        ("p", "kpi_t1_t0", 270, False)
    ]


def test_crash_between_history_and_quarantine_writes_preserves_null_id_rows(
    spark, folder
):
    batch_df = create_log_df(
        spark, [*history("p", "B B"), event(None, "01 10:00", "B")]
    )
    failing_job = LiveBlocksJob(spark, folder)
    failing_job.quarantine = None
    with pytest.raises(AttributeError):
        failing_job.store(batch_df, 0)
    job = LiveBlocksJob(spark, folder)
    job.store(batch_df, 0)
    assert (
        collect_sorted_rows(job.quarantine.read()) == [event(None, "01 10:00", "B")]
        and job.result().count() == 1
    )


def test_batch_reads_only_affected_history_partitions(any_spark, tmp_path, folder):
    # The process is blocked from the 1st to the 21st, with an event every six hours.
    long_history = history("p", "t0 " + "B " * 81 + "t1", minutes=360)
    late_events = [event("p", "12 11:00", "N")]
    jobs = LiveFactJob(
        create_office_calendar(any_spark), f"{folder}/fact", RUN_DATE
    ), LiveBlocksJob(any_spark, f"{folder}/blocks")
    for job in jobs:
        job.store(create_log_df(any_spark, long_history), 0)
    assert collect_sorted_rows(jobs[0].result(), "kpi_t1_t0") == [(300,)]
    for day in (1, 5, 19):
        corrupt_files(tmp_path, f"job/*/history/{get_period_glob(day)}")
    for job in jobs:
        job.store(create_log_df(any_spark, late_events), 1)
    assert collect_sorted_rows(jobs[0].result(), "kpi_t1_t0") == [(600,)]
    assert collect_sorted_rows(jobs[1].result()) == [
        ("p", at("01 16:00"), at("12 10:00"), at("12 11:00")),
        ("p", at("12 16:00"), at("21 16:00"), at("21 22:00")),
    ]


def test_crash_between_summary_and_result_writes_keeps_previous_blocks(spark, folder):
    job = LiveBlocksJob(spark, folder)
    late_df = create_log_df(spark, [event("p", "01 10:15", "N")])
    job.store(create_log_df(spark, history("p", "N B B N")), 0)
    job.derive = None
    with pytest.raises(TypeError):
        job.store(late_df, 1)
    assert job.result().count() == 1
    del job.derive
    job.store(late_df, 1)
    assert job.result().isEmpty()


def test_restart_with_different_calendar_recomputes_all_kpis(spark, folder):
    calendars = [
        create_office_calendar(spark),
        create_office_calendar(spark).filter("valid_range_start_id = 9"),
        create_office_calendar(spark),
    ]
    batches = [history("p", "t0 t1", minutes=300), history("q", "N"), []]
    for batch_id, (calendar_df, batch_rows, expected_minutes) in enumerate(
        zip(calendars, batches, (240, 180, 240))
    ):
        job = LiveFactJob(calendar_df, folder, RUN_DATE)
        job.store(create_log_df(spark, batch_rows), batch_id)
        assert collect_sorted_rows(
            job.result().filter("process_id = 'p'"), "kpi_t1_t0"
        ) == [(expected_minutes,)]


def test_journal_handles_elapsed_time_late_events_and_crash_recovery(spark, folder):
    job = AlertJournalJob(create_office_calendar(spark), folder)
    job.store(
        create_log_df(
            spark, [event("p", "01 17:00", "t0"), event("q", "01 17:00", "t0")]
        ),
        0,
    )
    job.advance(at("02 12:00"))
    job.advance(at("02 12:01"))
    job.store(
        create_log_df(
            spark,
            [
                event("p", "01 17:30", "t1", "02 09:00"),
                event("q", "02 12:30", "t1", "02 14:00"),
            ],
        ),
        1,
    )
    job.measures.derive = None
    with pytest.raises(TypeError):
        job.advance(at("02 14:00"))
    job = AlertJournalJob(create_office_calendar(spark), folder)
    for now in ("02 15:00", "02 15:00", "02 13:00"):
        job.advance(at(now))
    assert collect_sorted_rows(job.result().drop("kpi_name")) == [
        (at("02 12:01"), "p", "raised", 241, True),
        (at("02 12:01"), "q", "raised", 241, True),
        (at("02 14:00"), "p", "withdrawn", None, None),
        (at("02 15:00"), "q", "closed", 270, False),
    ]


def test_alert_check_without_new_events_processes_only_due_spans(
    spark, tmp_path, folder
):
    job = AlertJournalJob(create_office_calendar(spark), folder)
    closed_events = [
        row for n in range(20) for row in history(f"{n}", "t4 t5", minutes=2 * 24 * 60)
    ]
    idle_events = history("idle", "t4 B B N", "03 10:00", minutes=30)
    job.store(
        create_log_df(
            spark, [*closed_events, *idle_events, event("recent", "03 17:00", "t4")]
        ),
        0,
    )
    job.advance(at("04 09:00"))
    existing_files = set(tmp_path.rglob("*.parquet"))
    for pattern in ("measures/**/*.parquet", "journal/*/*.parquet"):
        corrupt_files(tmp_path / "job", pattern)

    # The idle process was blocked for 30 minutes, which delays its alert.
    for now in ("04 10:30:29", "04 10:30:30"):
        job.advance(at(now))
    assert job.journal.read(1).isEmpty()
    assert collect_sorted_rows(job.journal.read(2)) == [
        (at("04 10:30:30"), "idle", "kpi_t5_t4", "raised", 481, True)
    ]
    assert collect_sorted_rows(job.waiting.read(), "process_id") == [("recent",)]
    new_files = map(str, set(tmp_path.rglob("*.parquet")) - existing_files)
    assert collect_sorted_rows(
        spark.read.schema("process_id string").parquet(*new_files).dropna().distinct()
    ) == [("idle",)]


def test_withdrawn_alert_is_raised_again_and_calendar_change_applies_without_new_events(
    spark, folder
):
    job = AlertJournalJob(create_office_calendar(spark), folder)
    late_block_events = [
        event("p", time, "B", inserted="02 11:00") for time in ("01 11:00", "01 17:00")
    ]
    job.store(
        create_log_df(spark, [event("p", "01 09:00", "t4"), *late_block_events]), 0
    )
    for now in ("02 10:00", "02 12:00", "02 16:00"):
        job.advance(at(now))
    assert collect_sorted_rows(job.standing()) == [("p", "kpi_t5_t4", True)]
    job = AlertJournalJob(
        create_office_calendar(spark).filter("valid_range_start_id = 9"), folder
    )
    job.advance(at("02 17:00"))
    changes = [
        row[1:]
        for row in collect_sorted_rows(
            job.result(), "checked_at", "alert_change", "net_minutes"
        )
    ]
    assert (
        changes == [("raised", 540), ("withdrawn", None)] * 2
        and job.standing().isEmpty()
    )


@pytest.mark.parametrize("expected_rows", [None, 1])
def test_state_store_uses_rocksdb_regardless_of_expected_rows(
    spark, inbox, folder, expected_rows
):
    stream = inbox.receive(history("p", "t0"))
    hourly_job = HourlyActivityJob(
        create_office_calendar(spark), f"{folder}/hourly", expected_rows
    )
    for job in (ProcessStateJob(spark, f"{folder}/state", expected_rows), hourly_job):
        query = job.start(stream, availableNow=True)
        query.awaitTermination()
        operators = query.lastProgress.stateOperators
        assert operators and all(
            "rocksdbPutCount" in operator.customMetrics for operator in operators
        )


def test_out_of_order_event_does_not_overwrite_current_status(spark, inbox, folder):
    job = ProcessStateJob(spark, folder)
    drain_with_crash_recovery(job, inbox.receive(history("p", "t0 B")))
    drain_with_crash_recovery(job, inbox.receive([event("p", "01 09:00", "t0")]))
    state_df = job.drain(
        inbox.receive([event("p", "01 10:10", "A"), event("p", None, "N")])
    )
    assert collect_sorted_rows(state_df, "last_event_at", "last_status") == [
        (at("01 10:10"), "BLOCK")
    ]
    assert collect_sorted_rows(state_df, "t0", "row_count") == [(at("01 09:00"), 4)]


def test_events_are_deduplicated_regardless_of_lateness(spark, inbox, folder):
    job = HourlyActivityJob(create_office_calendar(spark), folder)
    drain_with_crash_recovery(
        job, inbox.receive([*history("p", "B ?"), event("p", "31 20:00", "N")])
    )
    counts_df = drain_with_crash_recovery(job, inbox.receive(history("p", "B ? N")))
    assert collect_sorted_rows(counts_df) == [
        (at("01 10:00"), True, 3, 1),
        (at("31 20:00"), False, 1, 0),
    ]


def test_events_join_holds_regardless_of_arrival_order(spark, inbox, tmp_path, folder):
    holds_source = FileStreamSource(spark, tmp_path / "holds", HOLDS_SCHEMA)
    job = EventHoldJoinJob(spark, folder)
    stream = union_events_and_holds(
        inbox.receive(history("p", "N B N")), holds_source.stream
    )
    assert job.drain(stream).isEmpty()
    holds_source.receive([(7, "p", at("01 10:00"), at("01 10:20"))])
    drain_with_crash_recovery(job, stream)
    inbox.receive(history("p", "N ?"))
    assert collect_sorted_rows(job.drain(stream), "hold_id", "event_datetime") == [
        (7, at("01 10:00"))
    ] * 2 + [(7, at("01 10:10"))]


def test_event_hold_join_prunes_partitions_that_cannot_match(spark, tmp_path, folder):
    def create_batch_df(events, holds):
        return union_events_and_holds(
            create_log_df(spark, events), table(spark, HOLDS_SCHEMA, holds)
        )

    job = EventHoldJoinJob(spark, folder)
    events = [event("p", f"{day:02d} 10:00", "N") for day in (1, 12, 26)]
    job.store(
        create_batch_df(
            events,
            [
                (1, "p", at("02 00:00"), at("03 00:00")),
                (2, "p", at("13 00:00"), at("20 00:00")),
            ],
        ),
        0,
    )
    for pattern in (
        f"events/{get_period_glob(1)}",
        f"events/{get_period_glob(26)}",
        f"holds/{get_period_glob(3)}",
    ):
        corrupt_files(tmp_path / "job", pattern)
    job.store(
        create_batch_df(
            [event("p", "14 10:00", "N")], [(3, "p", at("05 00:00"), at("19 00:00"))]
        ),
        1,
    )
    expected = [(2, at("14 10:00")), (3, at("12 10:00")), (3, at("14 10:00"))]
    assert collect_sorted_rows(job.result(), "hold_id", "event_datetime") == expected


def test_messages_are_ingested_exactly_once(spark, tmp_path, folder):
    feed_source = FileStreamSource(spark, tmp_path / "feed", FEED_SCHEMA)
    job = MessageIngestJob(spark, folder)
    # The truncated message is synthetic test data.
    drain_with_crash_recovery(
        job,
        feed_source.receive(
            [(1, "json", '{"process_id": "p"}'), (2, "json", '{"proc'), (3, "csv", "")]
        ),
    )
    outcomes_df = job.drain(feed_source.receive([(4, "json", '{"process_id": "p"}')]))
    assert [row[:3] for row in collect_sorted_rows(outcomes_df)] == [
        (1, "ok", "p"),
        (2, "malformed", None),
        (4, "ok", "p"),
    ]
    assert collect_sorted_rows(job.tables.quarantine.read(), "line_text") == [
        ('{"proc',)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_replay_delivers_all_rows_in_multiple_batches(spark, folder, partitions):
    batch_sizes = []
    writer = replay(spark.range(100, numPartitions=partitions)).writeStream.option(
        "checkpointLocation", folder
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (3, 100)


def test_batch_replaces_blocks_without_reading_previous_blocks(spark, tmp_path, folder):
    job = LiveBlocksJob(spark, folder)
    job.store(create_log_df(spark, history("p", "B B")), 0)
    corrupt_files(tmp_path, "job/current/*/*.parquet")
    job.store(create_log_df(spark, [event("p", "01 09:00", "B")]), 1)
    assert collect_sorted_rows(job.current.written(1)) == [
        ("p", at("01 09:00"), at("01 10:10"), None)
    ]


def test_history_is_read_only_when_batch_updates_existing_summary(
    any_spark, tmp_path, folder
):
    job = LiveAlertsJob(
        create_office_calendar(any_spark), folder, now=date(2024, 1, 13)
    )
    job.store(
        create_log_df(
            any_spark, [*history("done", "t4 t5"), event("reopened", "11 09:00", "t4")]
        ),
        0,
    )
    corrupt_files(tmp_path, f"job/history/{get_period_glob(1)}")
    new_events = [event("new", "01 09:00", "t4"), event("new", "02 11:00", "t5")]
    job.store(
        create_log_df(any_spark, [*new_events, event("reopened", "12 10:00", "t5")]), 1
    )
    assert collect_sorted_rows(job.result()) == [
        ("new", "kpi_t5_t4", 600, False),
        ("reopened", "kpi_t5_t4", 540, False),
    ]


def test_replayed_large_file_is_read_by_multiple_tasks(spark, folder):
    df = spark.range(3_000_000, numPartitions=1).selectExpr("xxhash64(id) as value")
    partition_sizes = []
    writer = replay(df, batches=1).writeStream.option("checkpointLocation", folder)
    writer = writer.foreachBatch(
        lambda batch_df, _: partition_sizes.extend(
            collect_sorted_rows(batch_df.groupBy(F.spark_partition_id()).count())
        )
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert (
        len(partition_sizes) > 1
        and sum(size for _, size in partition_sizes) == 3_000_000
    )


def test_alert_check_skips_hot_key_detection_on_journal(strained, folder, monkeypatch):
    monkeypatch.delattr(SaltBuckets, "of")
    job = AlertJournalJob(create_office_calendar(strained), folder)
    job.store(
        create_log_df(
            strained, [event("p", "01 09:00", "t4"), event("p", "05 09:00", "t5")]
        ),
        0,
    )
    for now in ("02 10:00", "05 10:00"):
        job.advance(at(now))
    assert collect_sorted_rows(job.result(), "alert_change", "net_minutes") == [
        ("closed", 1_920),
        ("raised", 540),
    ]
