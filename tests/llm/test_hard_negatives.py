"""Test hard negative mining (slots, combiners, suffix merges) against a brute-force search of each score window."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from netclock.llm.hard_negatives import mine_hard_negatives
from netclock.sources.schemas import LONG, TEXT, build_schema
from tests.building import collect_sorted_rows, table
from tests.llm.texts import read_parquet_rows, with_extra_columns

MAX_INT64 = 2**63 - 1


def embeddings(spark, rows, id_type=LONG):
    return table(
        spark,
        build_schema(vec_id=id_type, embedding=ArrayType(DoubleType()), label=TEXT),
        rows,
    )


def reference_negatives(
    rows, every=1, positives=5, negatives=5, percents=(80, 100), scale=256
) -> list[tuple]:
    points = {
        vec_id: (label, [math.floor(scale * x) for x in vector])
        for vec_id, vector, label in rows
    }
    triplets = []
    for anchor, (label, vector) in points.items():
        if anchor % every:
            continue
        scores = {
            n: min(MAX_INT64, sum(a * b for a, b in zip(vector, other)))
            for n, (_, other) in points.items()
        }
        ranked = sorted(set(points) - {anchor}, key=lambda n: (-scores[n], n))
        for positive in [n for n in ranked if points[n][0] == label][:positives]:
            lower, upper = (percent * scores[positive] for percent in percents)
            candidates = [
                n
                for n in ranked
                if points[n][0] != label and lower <= 100 * scores[n] <= upper
            ]
            for rank, negative in enumerate(candidates[:negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def test_score_window_selects_from_own_slot_then_lower_slots(spark):
    same_label_rows = [(0, [1], "a"), (1, [100], "a"), (2, [90], "a")]
    other_label_rows = [
        (10 + n, [score], "b") for n, score in enumerate([101, 100, 90, 80, 79, 72, 71])
    ]
    result_df = mine_hard_negatives(
        embeddings(spark, same_label_rows + other_label_rows),
        "vec_id = 0",
        negatives=4,
        scale=1,
    )
    assert collect_sorted_rows(
        result_df, "positive_score", "rank", "negative_score"
    ) == [
        *[(90, 1, 90), (90, 2, 80), (90, 3, 79), (90, 4, 72)],
        *[(100, 1, 100), (100, 2, 90), (100, 3, 80)],
    ]


@pytest.mark.parametrize(
    ("block_values", "options"),
    [
        (1 << 22, {}),
        (60, {"positives": 30, "negatives": 2, "percents": (30, 95)}),
        (90, {"negatives": 40}),
    ],
)
def test_handles_tied_zero_and_negative_scores_across_block_sizes(
    spark, block_values, options
):
    rng = random.Random(block_values)
    rows = [
        (n, [rng.uniform(-2, 2) for _ in range(3)], rng.choice("aaaabcd"))
        for n in range(-30, 90)
    ]
    rows += [(n, [1.0, 0.5, -1.0], "ab"[n % 2]) for n in range(90, 150)]
    rows += [(150, [0.0] * 3, "a"), (153, [1.0] * 3, "e")]
    embeddings_df = embeddings(spark, rows).repartition(3)
    result_df = mine_hard_negatives(
        embeddings_df,
        F.col("vec_id") % 3 == 0,
        scale=3,
        block_values=block_values,
        **options,
    )
    assert collect_sorted_rows(result_df) == reference_negatives(
        rows, every=3, scale=3, **options
    )


def test_sample_embeddings_match_reference(strained, small_dir):
    rows = [row.values() for row in read_parquet_rows(small_dir, "embeddings")]
    result_df = mine_hard_negatives(
        strained.read.parquet(f"{small_dir}/embeddings.parquet"), "vec_id % 20 = 0"
    )
    assert collect_sorted_rows(result_df) == reference_negatives(rows, every=20) != []


def test_ignores_invalid_rows_and_scores_large_or_ragged_vectors_exactly(spark):
    rows = [
        (1, [1.0], "a"),
        (2, [1.0, 0.5], "a"),
        (3, [0.9, *[0.1] * 5000], "b"),
        (4, [], "a"),
        (5, [], "b"),
    ]
    rows += [
        (6, [2**20 + 1 / 256], "c"),
        (7, [2**20 + 3 / 256], "c"),
        (8, [2**20 + 1 / 256], "d"),
    ]
    rows += [(9, [2.0**40], "e"), (10, [2.0**40], "e"), (11, [2.0**41], "f")]
    ignored_rows = [
        (20 + n, [1.0, invalid_value], "b")
        for n, invalid_value in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    ignored_rows += [
        (None, [1.0], "b"),
        (30, None, "b"),
        (31, [1.0], None),
        *[rows[0]] * 50,
        (1, [1.0], "b"),
    ]
    embeddings_df = with_extra_columns(
        embeddings(spark, rows + ignored_rows),
        "id",
        "point",
        "vector",
        "is_anchor",
        "score",
    )
    assert collect_sorted_rows(
        mine_hard_negatives(embeddings_df, "true")
    ) == reference_negatives(rows)


def test_supports_string_ids(spark):
    rows = [("x", [1.0], "a"), ("y", [1.0], "a"), ("q", [1.0], "b"), ("p", [1.0], "c")]
    result_df = mine_hard_negatives(
        embeddings(spark, rows, TEXT), "vec_id = 'x'", scale=1
    )
    assert collect_sorted_rows(result_df) == [
        ("x", "y", 1, "p", 1, 1),
        ("x", "y", 2, "q", 1, 1),
    ]


def test_handles_empty_input_and_rejects_reversed_score_window(spark):
    assert mine_hard_negatives(embeddings(spark, []), "true").collect() == []
    with pytest.raises(ValueError, match="percents"):
        mine_hard_negatives(embeddings(spark, []), "true", percents=(90, 80))
