"""Test that sequence packing preserves every example, respects all limits and adds little padding."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from netclock.llm import plans
from netclock.llm.packing import (
    SequenceLimits,
    ExampleChunk,
    assemble_sequences,
    pack_examples,
    pack_pieces,
)
from netclock.llm.tokenizing import get_tokenizer_path
from tests.building import collect_sorted_rows
from tests.llm.test_tokenizing import reference_token_ids
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_parquet_rows,
    with_extra_columns,
)

TOKENIZER_FILE = "word_bpe_49k.json"


def run_packing(
    sizes, limits, max_padding=None, pool_size=100
) -> list[list[ExampleChunk]]:
    """Pack synthetic examples, where ``sizes`` holds the (prompt, answer) token counts of each."""
    examples = [
        ExampleChunk(n, sum(size), size[0], 0, np.arange(sum(size)))
        for n, size in enumerate(sizes)
    ]
    return list(pack_pieces(examples, limits, max_padding, pool_size))


def reference_dot_product_packing(sizes, limits: SequenceLimits) -> list[list[int]]:
    """Return the example indices in each sequence, assuming every example fits a sequence without filling it."""
    demands = {
        n: np.array([sum(size), 1, size[1]]) / limits.vector
        for n, size in enumerate(sizes)
    }
    total_demand = sum(demands.values())
    sequences = []
    while demands:
        remaining_capacity = np.ones(3)
        sequences.append([])
        while candidates := [
            n for n in demands if all(demands[n] <= remaining_capacity)
        ]:
            sequences[-1].append(
                max(
                    candidates,
                    key=lambda n: sum(total_demand * demands[n] * remaining_capacity),
                )
            )
            remaining_capacity -= demands.pop(sequences[-1][-1])
    return sequences


def group_rows(rows, key_col, offset_col) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[offset_col]):
        groups[row[key_col]].append(row)
    for group in groups.values():
        assert [row[offset_col] for row in group] == [
            0,
            *accumulate(row.length for row in group),
        ][:-1]
    return groups


def test_packs_complementary_examples_together():
    # Packing by length alone would pair the two long answers and exceed the loss token limit.
    sequences = run_packing(
        [(0, 5), (0, 5), (4, 1), (4, 1)],
        SequenceLimits(tokens=10, segments=4, loss_tokens=6),
    )
    assert [[chunk.doc_id for chunk in sequence] for sequence in sequences] == [
        [0, 2],
        [1, 3],
    ]


@pytest.mark.parametrize("seed", range(5))
def test_always_selects_example_with_largest_dot_product(seed):
    # Power-of-two limits avoid floating-point rounding in both implementations.
    sizes = np.random.default_rng(seed).integers((0, 1), (90, 33), (64, 2)).tolist()
    limits = SequenceLimits(128, 4, 32)
    actual = [
        [chunk.doc_id for chunk in sequence] for sequence in run_packing(sizes, limits)
    ]
    assert actual == reference_dot_product_packing(sizes, limits)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 20), st.integers(1, 20)), max_size=25),
    st.builds(
        SequenceLimits,
        st.integers(1, 24),
        st.integers(1, 5),
        st.none() | st.integers(1, 24),
    ),
    st.none() | st.integers(0, 3),
    st.integers(1, 30),
)
def test_packs_each_token_once_within_all_limits(sizes, limits, max_padding, pool_size):
    sequences = run_packing(sizes, limits, max_padding, pool_size)
    chunks = [chunk for sequence in sequences for chunk in sequence]
    assert all(sequences) and all(chunk.ids[0] == chunk.start for chunk in chunks)
    assert all(
        (np.sum([chunk.needs for chunk in sequence], axis=0) <= limits.vector).all()
        for sequence in sequences
    )
    packed_tokens = sorted(
        (chunk.doc_id, token) for chunk in chunks for token in chunk.ids
    )
    assert packed_tokens == [
        (n, token) for n, size in enumerate(sizes) for token in range(sum(size))
    ]
    assert sum(chunk.loss_tokens for chunk in chunks) == sum(
        answer_tokens for _, answer_tokens in sizes
    )
    if max_padding is None:
        expected_unsplit_ids = [
            n
            for n, size in enumerate(sizes)
            if sum(size) <= limits.tokens and size[1] <= limits.vector[2]
        ]
        assert (
            sorted(
                chunk.doc_id for chunk in chunks if len(chunk.ids) == chunk.doc_tokens
            )
            == expected_unsplit_ids
        )


def test_plan_packs_all_documents_with_little_padding(spark, small_dir):
    rows = plans.packed_documents(spark, small_dir).collect()
    chunks_by_doc_id = group_rows(rows, "doc_id", "start")
    for doc in read_parquet_rows(small_dir, "documents"):
        ids, chunks = np.array(
            [*reference_token_ids(TOKENIZER_FILE, doc["text"]), 1], "<u4"
        ), chunks_by_doc_id.pop(doc["doc_id"])
        assert (
            {chunk.doc_tokens for chunk in chunks}
            == {len(ids)}
            == {sum(chunk.length for chunk in chunks)}
        )
        assert all(
            chunk.ids_crc32 == zlib.crc32(ids[chunk.start :][: chunk.length])
            for chunk in chunks
        )
    sequences = group_rows(rows, "sequence_id", "offset").values()
    lengths = sorted(sum(chunk.length for chunk in chunks) for chunks in sequences)
    assert not chunks_by_doc_id and lengths[1] >= 2048 - 16 and lengths[-1] == 2048


def test_handles_edge_case_long_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 20_000), "twice", "twice", "no id"]
    doc_ids = [*range(len(EDGE_CASE_TEXTS) + 1), 99, 99, None]
    docs_df = with_extra_columns(
        documents(spark, texts, doc_ids), "start", "ids", "prompt"
    ).repartition(3, "text")
    packed_df = pack_examples(
        docs_df,
        get_tokenizer_path(TOKENIZER_FILE),
        1,
        SequenceLimits(64, 4),
        max_padding=0,
        pool_size=5,
    )
    rows = packed_df.collect()
    actual = Counter(
        (r.doc_id, *token)
        for r in rows
        for token in enumerate(np.frombuffer(r.ids, "<u4"), r.start)
    )
    expected = [
        (n, *token)
        for n, text in zip(doc_ids, texts)
        for token in enumerate([*reference_token_ids(TOKENIZER_FILE, text), 1])
    ]
    assert actual == Counter(expected)
    assert max(map(len, group_rows(rows, "sequence_id", "offset").values())) <= 4
    assert packed_df.collect() == packed_df.coalesce(1).collect() == rows


def test_loss_mask_excludes_prompt_tokens(spark):
    docs_df = (
        documents(spark, ["yes", "no"])
        .coalesce(1)
        .withColumn("question", F.when(F.col("doc_id") == 0, "is it"))
    )
    packed_df = pack_examples(
        docs_df,
        get_tokenizer_path(TOKENIZER_FILE),
        1,
        SequenceLimits(tokens=8),
        prompt_col="question",
    )
    ((_, ids, segment_lengths, loss_mask),) = collect_sorted_rows(
        assemble_sequences(packed_df, pad_id=300, length=8)
    )
    first_ids = reference_token_ids(TOKENIZER_FILE, "is it yes")
    second_ids = reference_token_ids(TOKENIZER_FILE, "no")
    assert np.frombuffer(ids, "<u4").tolist() == [
        *first_ids,
        1,
        *second_ids,
        1,
        300,
        300,
    ]
    assert (segment_lengths, loss_mask) == (
        [4, 2],
        [False, False, True, True, True, True, False, False],
    )


def test_assembly_deduplicates_chunks_and_rejects_overlong_sequences(spark):
    packed_df = pack_examples(
        documents(spark, ["one two three"]),
        get_tokenizer_path(TOKENIZER_FILE),
        1,
        SequenceLimits(8),
    ).checkpoint()
    duplicated_df = with_extra_columns(
        packed_df.union(packed_df).union(packed_df.withColumn("ids", F.lit(None))),
        "parts",
    )
    assert collect_sorted_rows(
        assemble_sequences(duplicated_df, 0, 4)
    ) == collect_sorted_rows(assemble_sequences(packed_df, 0, 4))
    with pytest.raises(PySparkException, match="more than 3 tokens"):
        assemble_sequences(packed_df, 0, 3).collect()


def test_handles_empty_input_and_rejects_zero_limit(spark):
    packed_df = pack_examples(
        documents(spark, []), get_tokenizer_path(TOKENIZER_FILE), 1
    )
    assert packed_df.collect() == assemble_sequences(packed_df, 0).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(loss_tokens=0)
