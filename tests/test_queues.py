"""Test overtake counting on synthetic spans: correctness against brute force, shuffle volume and parallelism."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from netclock.reports.queues import count_overtakes
from netclock.session import TASK_ROWS_CONF
from netclock.sources.schemas import INT, TEXT, TIME, build_schema
from tests.building import at, collect_sorted_rows, table
from tests.measuring import count_shuffled_rows, count_sort_tasks

SPANS_SCHEMA = build_schema(
    process_id=TEXT,
    kpi_name=TEXT,
    site=TEXT,
    net_minutes=INT,
    span_start=TIME,
    span_end=TIME,
)


def span(
    process_id: str | None, site: str | None, start_minute: int, minutes: int
) -> tuple:
    start_time = at("01 00:00") + timedelta(minutes=start_minute)
    return (
        process_id,
        "kpi",
        site,
        minutes,
        start_time,
        start_time + timedelta(minutes=minutes),
    )


def test_counts_match_brute_force_with_ties_null_keys_and_duplicate_ids(any_spark):
    rng = random.Random(0)
    spans = [
        span(f"{n}", rng.choice(["a", None]), rng.randrange(40), rng.randrange(12))
        for n in range(120)
    ]
    spans += [*spans[:5], span(None, None, 3, 30), span("alone", "b", 1, 0)]
    overtook, overtaken_by = Counter(), Counter()
    for *fields, start, end in spans:
        queue = [other[4:] for other in spans if other[2] == fields[2]]
        row = (
            *fields,
            sum(other_start < start < other_end for other_start, other_end in queue),
        )
        overtook[row] += sum(
            other_start < start and other_end > end for other_start, other_end in queue
        )
        overtaken_by[row] += sum(
            other_start > start and other_end < end for other_start, other_end in queue
        )
    expected = Counter((*row, overtook[row], overtaken_by[row]) for row in overtook)
    assert (
        Counter(
            collect_sorted_rows(count_overtakes(table(any_spark, SPANS_SCHEMA, spans)))
        )
        == expected
    )
    assert count_overtakes(table(any_spark, SPANS_SCHEMA, [])).isEmpty()


def test_shuffles_each_span_once_per_digit_of_max_queue_size_and_scales_task_count(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(TASK_ROWS_CONF, 50)
    spans = [span(f"{n}", f"site {n % 5}", n, n % 17) for n in range(500)]
    totals_df = count_overtakes(table(session, SPANS_SCHEMA, spans)).agg(
        F.sum("overtook"), F.sum("overtaken_by")
    )
    assert max(count_shuffled_rows(totals_df)) == 2 * len(spans)
    assert count_sort_tasks(totals_df) == [2 * len(spans) // 50]
