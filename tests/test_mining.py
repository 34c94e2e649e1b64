"""Tests for process mining, using reference calculations and synthetic logs with known structure."""

from __future__ import annotations

import bisect
import random

import numpy as np
import pytest

from netclock.mining.chains import find_roots
from netclock.mining.conformance import milestone_conformance
from netclock.mining.discovery import discover_model, model_fitness
from netclock.mining.stays import build_status_intervals, build_timed_status_intervals
from netclock.mining.unusual import score_process_anomalies
from netclock.operators.clock import WorkingClock
from netclock.plans import mining
from netclock.plans.inputs import Inputs
from netclock.plans.mining_sql import STAYS
from netclock.sources.schemas import TEXT, build_schema
from tests.building import (
    history,
    create_log_df,
    create_office_calendar,
    collect_sorted_rows,
    table,
)
from tests.comparing import assert_matches_sql, run_sql


def create_stays_df(spark, events):
    return build_timed_status_intervals(
        create_log_df(spark, events), WorkingClock(create_office_calendar(spark))
    ).checkpoint()


def generate_histories(count, event_kinds, minutes=10):
    return [
        row
        for i in range(count)
        for row in history(f"{event_kinds} {i}", event_kinds, minutes=minutes + i % 3)
    ]


def test_status_intervals_are_numbered_across_slice_boundaries(strained, awkward_dir):
    columns = [
        "process_id",
        "stay_no",
        "process_status",
        "next_status",
        "stay_start",
        "stay_end",
    ]
    stays_df = build_status_intervals(
        Inputs(strained, awkward_dir).log, numbered=True
    ).select(*columns)
    assert_matches_sql(
        stays_df, awkward_dir, f"with {STAYS} select {', '.join(columns)} from stays"
    )


def test_expected_remaining_time_satisfies_markov_equations(any_spark, awkward_dir):
    estimates = {
        status: values
        for status, *values in mining.expected_remaining_time(
            any_spark, awkward_dir
        ).collect()
    }
    stays_pdf = run_sql(awkward_dir, f"with {STAYS} from stays").to_pandas()
    assert estimates.keys() == set(stays_pdf["process_status"])
    for status, status_pdf in stays_pdf.groupby("process_status"):
        _, finish_probability, remaining_minutes = np.mean(
            [
                estimates.get(next_status, (0, 0, 0))
                for next_status in status_pdf["next_status"]
            ],
            axis=0,
        )
        expected = (
            (1, 0)
            if status == "STATUS_6"
            else (
                finish_probability,
                remaining_minutes + status_pdf["working_us"].mean() / 60e6,
            )
        )
        assert estimates[status] == pytest.approx(
            [len(status_pdf), *expected], rel=1e-9
        )


def test_matched_steps_equal_longest_increasing_subsequence_length(any_spark):
    rng = random.Random(0)
    traces = {
        f"p{n}": rng.choices(range(6), k=rng.randrange(1, 25)) for n in range(100)
    }
    traces |= {
        "ideal": list(range(6)),
        "slow": sorted(list(range(6)) * 7),
        "backwards": [5, 4, 3, 2, 1, 0],
    }
    log_rows = [
        row
        for process_id, trace in traces.items()
        for row in history(process_id, " ".join(f"t{label}" for label in trace))
    ]

    def compute_lis_length(trace):
        tails = []
        for label in trace:
            position = bisect.bisect_left(tails, label)
            tails[position : position + 1] = [label]
        return len(tails)

    conformance_df = milestone_conformance(create_log_df(any_spark, log_rows * 2))
    expected = sorted(
        (process_id, len(trace), compute_lis_length(trace))
        for process_id, trace in traces.items()
    )
    assert (
        collect_sorted_rows(
            conformance_df, "process_id", "trace_length", "matched_steps"
        )
        == expected
    )


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(any_spark):
    parents = {f"c{n}": f"c{n - 1}" for n in range(70)} | {
        f"ring{n}": f"ring{(n + 1) % 3}" for n in range(3)
    }
    parents |= {f"fan{n}": "c40" for n in range(30)} | {
        "self": "self",
        "doomed": "ring0",
        "alone": None,
    }
    expected = {f"c{n}": ("c0", n) for n in range(70)} | {
        f"fan{n}": ("c0", 41) for n in range(30)
    }
    expected["alone"] = ("alone", 0)
    roots_df = find_roots(
        table(
            any_spark,
            build_schema(process_id=TEXT, previous_process_id=TEXT),
            parents.items(),
        )
    )
    assert collect_sorted_rows(roots_df) == sorted(
        (process_id, *expected.get(process_id, (None, None))) for process_id in parents
    )


def test_discovers_and_replays_known_process_model(spark):
    log_rows = (
        generate_histories(30, "t0 t1 t2 t5")
        + generate_histories(20, "t0 t1 t3 t5")
        + generate_histories(9, "t0 t1 t2 t1 t2 t5")
        + generate_histories(9, "t0 B t0 t1 t2 t5")
    )
    stays_df = create_stays_df(spark, log_rows + history("runaway", "t5 t0 " * 200))
    model_df = discover_model(stays_df)
    assert collect_sorted_rows(
        model_df, "from_activity", "to_activity", "construct"
    ) == [
        (None, "STATUS_1", "start"),
        (None, "STATUS_6", "noise"),
        ("BLOCK in STATUS_1", "STATUS_1", "resume"),
        ("STATUS_1", None, "noise"),
        ("STATUS_1", "BLOCK in STATUS_1", "pause"),
        ("STATUS_1", "STATUS_2", "sequence"),
        ("STATUS_1", "STATUS_6", "noise"),
        ("STATUS_2", "STATUS_3", "choice"),
        ("STATUS_2", "STATUS_4", "choice"),
        ("STATUS_3", "STATUS_2", "loop"),
        ("STATUS_3", "STATUS_6", "sequence"),
        ("STATUS_4", "STATUS_6", "sequence"),
        ("STATUS_6", None, "end"),
        ("STATUS_6", "STATUS_1", "noise"),
    ]
    assert collect_sorted_rows(
        model_df.where("construct = 'loop'"), "process_count", "mean_working_minutes"
    ) == [(9, 11)]
    assert collect_sorted_rows(
        model_fitness(stays_df, model_df).where("fitness < 1")
    ) == [("runaway", 401, 401, 0)]


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    log_rows = generate_histories(150, "t0 t1 t2 t3") + generate_histories(
        30, "t0 B t0 t1 t2 t3"
    )
    log_rows += history("order", "t3 t1 t0 t2") + history(
        "duration", "t0 t1 t2 t3", minutes=3 * 24 * 60
    )
    log_rows += history("blocking", "t0 B " * 30 + "t0 t1 t2 t3")
    scored_rows = collect_sorted_rows(
        score_process_anomalies(create_stays_df(spark, log_rows)),
        "unusual_score",
        "process_id",
        "main_reason",
    )
    assert len(scored_rows) == 183
    assert {row[1:] for row in scored_rows[-3:]} == {
        (reason, reason) for reason in ("order", "duration", "blocking")
    }


def test_all_edge_case_histories_get_anomaly_and_fitness_scores(strained, awkward_dir):
    stay_counts = run_sql(
        awkward_dir,
        f"with {STAYS} select process_id, count(*) from stays group by all order by all",
    )
    stay_counts = [tuple(row.values()) for row in stay_counts.to_pylist()]
    scored_df = mining.score_unusual_histories(strained, awkward_dir).where(
        "unusual_score between 0 and 100"
    )
    assert collect_sorted_rows(scored_df, "process_id", "stay_count") == stay_counts
    fitness_df = mining.process_model_fitness(strained, awkward_dir)
    assert collect_sorted_rows(fitness_df, "process_id", "step_count") == [
        (process_id, stay_count + 1) for process_id, stay_count in stay_counts
    ]
