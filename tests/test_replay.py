"""Test process model replay on a few traces against hand-computed model size, fitness and precision."""

from __future__ import annotations

from datetime import date

import pytest

from netclock.mining.replay import score_models, split_traces
from netclock.mining.stays import build_status_intervals
from netclock.plans.mining import compare_process_models
from netclock.sources.schemas import EVENT_LOG_SCHEMA, TEXT, build_schema
from tests.building import at, create_log_df, collect_sorted_rows, table, write_table

CUTOFF = date(2024, 1, 10)


def build_trace(process_id: str | None, statuses, day: int = 9) -> list[tuple]:
    return [
        (process_id, at(f"{day:02d} 00:{minute:02d}"), None, status)
        for minute, status in enumerate(statuses)
    ]


# With ^ and $ as start and end markers, the training traces are ^ab$, ^ab$, ^abab$ and ^ac$.
# The holdout ("later") traces start exactly at the cutoff.
LOG_ROWS = [
    *build_trace("1", "ab") * 2,
    *build_trace("2", "aab"),
    *build_trace("3", "abab"),
    *build_trace("4", "ac"),
    *build_trace(None, "zz"),
]
LOG_ROWS += [
    *build_trace("5", "ab", day=10),
    *build_trace("6", "b", day=10),
    ("7", None, None, "a"),
]


def test_stricter_models_are_smaller_and_fit_fewer_traces(spark, tmp_path):
    write_table(tmp_path / "process_tracking.parquet", EVENT_LOG_SCHEMA, LOG_ROWS)
    scores = collect_sorted_rows(
        compare_process_models(
            spark, str(tmp_path), percents=(25, 26, 100), cutoff=CUTOFF
        )
    )
    expected = [
        # Transitions ^a, ab, ac, ba, b$ and c$ allow ^ab, ^ac, aba, ab$, ac$, bab and bac. No trace contains bac.
        (25, "later", 6, 2, 1, (1 + 1 / 2) / 2, 2 / 7),
        (25, "training", 6, 4, 4, 1, 6 / 7),
        # Only ^a, ab and b$ meet the threshold.
        (26, "later", 3, 2, 1, (1 + 1 / 2) / 2, 1),
        (26, "training", 3, 4, 2, (1 + 1 + 4 / 5 + 1 / 3) / 4, 1),
        # ^a alone allows no pair of consecutive transitions, so precision is null.
        (100, "later", 1, 2, 0, (1 / 3 + 0) / 2, None),
        (100, "training", 1, 4, 0, (1 / 3 + 1 / 3 + 1 / 5 + 1 / 3) / 4, None),
    ]
    assert scores == [pytest.approx(row) for row in expected]


def test_scores_user_defined_models(any_spark):
    transitions = [
        (None, "a"),
        ("a", "c"),
        ("a", "c"),
        ("c", None),
        ("a", "unseen"),
        ("unseen", None),
    ]
    allowed_df = table(
        any_spark,
        build_schema(model=TEXT, from_status=TEXT, to_status=TEXT),
        [("handbook", *t) for t in transitions],
    )
    traces_df = split_traces(
        build_status_intervals(create_log_df(any_spark, LOG_ROWS)), CUTOFF
    )
    expected = [
        ("blank", "later", 0, 2, 0, 0, None),
        ("blank", "training", 0, 4, 0, 0, None),
        ("handbook", "later", 5, 2, 0, (1 / 3 + 0) / 2, 0),
        ("handbook", "training", 5, 4, 1, (1 / 3 + 1 / 3 + 1 / 5 + 1) / 4, 2 / 4),
    ]
    assert collect_sorted_rows(
        score_models(traces_df, allowed_df, ["handbook", "blank"])
    ) == [pytest.approx(row) for row in expected]
