"""Test the interval overlap join against a brute-force nested loop join."""

from __future__ import annotations

import random

import pytest

from netclock.operators.overlaps import overlap_join
from netclock.sources.schemas import LONG, TEXT, build_schema
from tests.building import collect_sorted_rows, table

LEFT = build_schema(process_id=TEXT, a=LONG, b=LONG)
RIGHT = build_schema(process_id=TEXT, c=LONG, d=LONG)


def periods(rng: random.Random, count: int) -> list[tuple]:
    def generate_interval() -> tuple:
        start = rng.randrange(60)
        bounds = [start, start + rng.choice([-9, -1, 0, 1, 1, 2, 3, 40])]
        return rng.choice(["hot"] * 12 + ["a", "b", None]), *[
            None if rng.random() < 0.04 else bound for bound in bounds
        ]

    return (
        [generate_interval() for _ in range(count)]
        + [("hot", 20, 22)] * 12
        + [("rare", 1, 5)]
    )


@pytest.mark.parametrize("keep_unmatched", [False, True])
def test_matches_brute_force_join(any_spark, keep_unmatched):
    rng = random.Random(keep_unmatched)
    left_rows = periods(rng, 220) + [("hot", 500, 600)] * 2
    right_rows = periods(rng, 220)
    expected = []
    for key, a, b in left_rows:
        matches = [
            (c, d)
            for k, c, d in right_rows
            if k == key and None not in (k, a, b, c, d) and max(a, c) < d and c < b
        ]
        expected += [
            (key, a, b, *match) for match in matches or [(None, None)] * keep_unmatched
        ]

    input_dfs = table(any_spark, LEFT, left_rows), table(any_spark, RIGHT, right_rows)
    joined_df = overlap_join(
        *input_dfs, ("a", "b"), ("c", "d"), keep_unmatched=keep_unmatched
    )
    assert sorted(collect_sorted_rows(joined_df), key=str) == sorted(expected, key=str)


def test_skewed_join_key_avoids_cartesian_product(spark):
    left_df = spark.range(100_000).selectExpr(
        "'hot' as process_id", "id * 10 as a", "id * 10 + 10 as b"
    )
    right_df = spark.range(100_000).selectExpr(
        "'hot' as process_id", "id * 10 + 5 as c", "id * 10 + 15 as d"
    )
    assert overlap_join(left_df, right_df, ("a", "b"), ("c", "d")).count() == 199_999
