"""Test bin completion against exhaustive search, and packed chunks against the reference tokenizer."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from netclock.llm import plans
from netclock.llm.best_fit import assign_sequences, chunk_documents
from netclock.llm.bin_completion import (
    pack_best_fit_decreasing,
    pack_bin_completion,
    bin_count_lower_bound,
)
from netclock.llm.packing import assemble_sequences
from netclock.llm.tokenizing import get_tokenizer_path
from netclock.sources.schemas import LONG, build_schema
from tests.building import collect_sorted_rows, table
from tests.llm.test_packing import TOKENIZER_FILE, group_rows
from tests.llm.test_tokenizing import reference_token_ids
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_parquet_rows,
    with_extra_columns,
)

MAX_STEPS = 10**9


def reference_min_bins(lengths: list[int], capacity: int) -> int:
    """Return the minimum bin count by trying each length in every bin it fits and in a new bin."""
    states = {()}
    for length in lengths:
        states = {
            tuple(sorted((*bins[:i], load + length, *bins[i + 1 :])))
            for bins in states
            for i, load in enumerate((*bins, 0))
            if load + length <= capacity
        }
    return min(map(len, states))


def reference_chunks(doc_id, text, capacity: int) -> list[tuple]:
    ids = np.array([*reference_token_ids(TOKENIZER_FILE, text), 1], "<u4")
    chunks = [ids[start : start + capacity] for start in range(0, len(ids), capacity)]
    return [
        (doc_id, n, n * capacity, len(chunk), zlib.crc32(chunk))
        for n, chunk in enumerate(chunks)
    ]


def assert_valid_packing(bins, lengths, capacity: int) -> None:
    assert sorted(chain(*bins)) == sorted(lengths) and all(
        0 < sum(items) <= capacity for items in bins
    )


def get_sequence_lengths(rows) -> list[int]:
    return [
        sum(chunk.length for chunk in chunks)
        for chunks in group_rows(rows, "sequence_id", "offset").values()
    ]


def test_bin_completion_uses_fewer_bins_than_best_fit():
    assert pack_best_fit_decreasing([5, 4, 3, 3, 3, 2], 10) == [[5, 4], [3, 3, 3], [2]]
    assert pack_bin_completion([5, 4, 3, 3, 3, 2], 10, MAX_STEPS) == [
        [5, 3, 2],
        [4, 3, 3],
    ]


def test_bin_completion_is_optimal_when_best_fit_exceeds_lower_bound():
    rng, outcomes = random.Random(0), Counter()
    while outcomes.total() < 150:
        capacity = rng.choice([12, 30, 100])
        lengths = [
            rng.randint(capacity // 6, capacity * 3 // 5)
            for _ in range(rng.randint(5, 10))
        ]
        best_fit_count = len(pack_best_fit_decreasing(lengths, capacity))
        if best_fit_count > bin_count_lower_bound(lengths, capacity):
            bins = pack_bin_completion(lengths, capacity, MAX_STEPS)
            assert_valid_packing(bins, lengths, capacity)
            assert len(bins) == reference_min_bins(lengths, capacity)
            outcomes[len(bins) < best_fit_count] += 1
    assert min(outcomes[True], outcomes[False]) > 20


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 20), max_size=9), st.integers(0, 30))
def test_step_limited_search_is_valid_and_no_worse_than_best_fit(lengths, max_steps):
    bins = pack_bin_completion(lengths, 20, max_steps)
    assert_valid_packing(bins, lengths, 20)
    assert (
        bin_count_lower_bound(lengths, 20)
        <= reference_min_bins(lengths, 20)
        <= len(bins)
        <= len(pack_best_fit_decreasing(lengths, 20))
    )


def test_large_pool_reaches_lower_bound():
    rng = random.Random(0)
    lengths = [min(4095, 100 + int(rng.lognormvariate(6.3, 1))) for _ in range(8000)]
    bins = pack_bin_completion(lengths, 4096, 500_000)
    assert_valid_packing(bins, lengths, 4096)
    assert (
        len(bins)
        == bin_count_lower_bound(lengths, 4096)
        < len(pack_best_fit_decreasing(lengths, 4096))
    )


def test_plan_packs_all_documents_into_fewest_sequences(spark, small_dir):
    rows = plans.tightly_packed_documents(spark, small_dir).collect()
    expected = [
        reference_chunks(doc["doc_id"], doc["text"], 4096)
        for doc in read_parquet_rows(small_dir, "documents")
    ]
    assert sorted(row[:5] for row in rows) == sorted(chain(*expected))
    lengths = get_sequence_lengths(rows)
    assert max(lengths) <= 4096 and len(lengths) == math.ceil(sum(lengths) / 4096)


def test_packs_edge_case_long_and_duplicate_documents_across_pools(any_spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 20_000),
        "a " * 31,
        "a " * 32,
        *["twice"] * 40,
        "no id",
    ]
    doc_ids = [*range(len(EDGE_CASE_TEXTS) + 3), *[99] * 40, None]
    docs_df = with_extra_columns(
        documents(any_spark, texts, doc_ids), "piece", "ids", "length"
    ).repartition(3)
    packed_df = assign_sequences(
        chunk_documents(docs_df, get_tokenizer_path(TOKENIZER_FILE), 1, 32),
        32,
        pool_size=15,
    )
    rows = packed_df.collect()
    expected = Counter(
        chunk
        for doc_id, text in zip(doc_ids, texts)
        for chunk in reference_chunks(doc_id, text, 32)
    )
    assert Counter((*row[:4], zlib.crc32(row.ids)) for row in rows) == expected
    lengths = get_sequence_lengths(rows)
    assert max(lengths) == 32 and Counter(packed_df.collect()) == Counter(rows)
    assert sorted(
        sum(row.loss_mask) for row in assemble_sequences(packed_df, 0, 32).collect()
    ) == sorted(lengths)


def test_fills_remaining_capacity_across_pools(spark):
    rng = random.Random(0)
    lengths = [1 + int(rng.expovariate(1 / 15)) % 64 for _ in range(3_000)]
    rows = assign_sequences(
        table(spark, build_schema(length=LONG), zip(lengths)), 64, pool_size=150
    ).collect()
    assert (
        sorted(row.length for row in rows) == sorted(lengths)
        and max(get_sequence_lengths(rows)) == 64
    )
    assert len(get_sequence_lengths(rows)) <= math.ceil(sum(lengths) / 64) + 1


def test_isolates_chunks_with_invalid_length_and_preserves_extra_columns(spark):
    lengths = [5, 4, 3, 3, 3, 2, None, 0, -1, 10, 11]
    chunks_df = with_extra_columns(
        table(spark, build_schema(length=LONG), zip(lengths)),
        "Sequence_Id",
        "piece_no",
        "pool",
    )
    packed_df = assign_sequences(chunks_df, 10)
    assert packed_df.columns == [
        name for name in chunks_df.columns if name != "Sequence_Id"
    ] + ["sequence_id", "offset"]
    sequences = {}
    for sequence_id, _, length, extra_value in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length", "piece_no"
    ):
        sequences.setdefault((sequence_id, extra_value), []).append(length)
    assert sorted(sequences.values(), key=str) == [
        [-1],
        [0],
        [10],
        [11],
        [4, 3, 3],
        [5, 3, 2],
        [None],
    ]


def test_handles_empty_input_and_rejects_zero_capacity(spark):
    chunks_df = chunk_documents(
        documents(spark, []), get_tokenizer_path(TOKENIZER_FILE), 1
    )
    assert assign_sequences(chunks_df).collect() == []
    with pytest.raises(ValueError, match="at least one token"):
        assign_sequences(chunks_df, 0)
