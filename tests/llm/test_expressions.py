"""Test the helpers shared by the operators: column expressions, spans, batching and the word cache."""

from __future__ import annotations

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from netclock.llm.batches import slices, segment_sums
from netclock.llm.expressions import (
    to_code_points,
    cut,
    prefix_scan,
    text_of,
    with_struct_fields,
)
from netclock.llm.spans import mask_spans, find_matches, replace_spans
from netclock.llm.words import WordCache
from tests.building import collect_sorted_rows
from tests.llm.texts import documents


def test_prefix_scan_matches_accumulate_across_array_lengths(spark):
    numbers = F.expr(
        "filter(transform(sequence(0, 20), n -> n * 7 % 5), (n, at) -> at < id)"
    )
    result_df = spark.range(19).select(
        numbers,
        prefix_scan(numbers, lambda a, b: a + b),
        prefix_scan(numbers, F.greatest),
    )
    for values, sums, maxima in result_df.collect():
        assert (sums, maxima) == (
            list(accumulate(values)),
            list(accumulate(values, max)),
        )


def test_find_matches_and_cut_use_code_point_offsets(spark):
    texts = ["", "12", "🙂 1 é22\ufeff333", "no digits"]
    result_df = documents(spark, texts).select(
        "text", find_matches(F.col("text"), "[0-9]+")
    )
    for text, matches in result_df.collect():
        assert matches == [
            (*match.span(), match[0]) for match in re.finditer("[0-9]+", text)
        ]
    assert (
        spark.range(1)
        .select(cut(to_code_points(F.lit("🙂a\ufeffb🙂")), F.lit(2), F.lit(9)))
        .first()[0]
        == "\ufeffb🙂"
    )


def test_replace_spans_merges_overlapping_spans(spark):
    spans = F.array(
        *[
            F.expr(f"struct({a} as start, {b} as end)")
            for a, b in [(7, 8), (1, 4), (2, 3), (3, 6), (6, 7)]
        ]
    )
    replaced = replace_spans(
        F.lit("0123456789"), spans, lambda span: F.format_string("<%d>", span["start"])
    )
    assert spark.range(1).select(replaced).first()[0] == "0<1><6><7>89"


def test_masking_overlapping_spans_preserves_offsets(spark):
    spans = F.array(
        *[
            F.expr(f"struct({a} as start, {b} as end)")
            for a, b in [(7, 8), (1, 4), (2, 3), (3, 6), (1, 4)]
        ]
    )
    assert (
        spark.range(1).select(mask_spans(F.lit("0🙂2345é789"), spans)).first()[0]
        == "0\n\n\n\n\né\n89"
    )


def test_invalid_utf8_becomes_replacement_characters(spark):
    assert (
        spark.sql("select string(X'61FF62') as `a.b`").select(text_of("a.b")).first()[0]
        == "a\ufffdb"
    )


def test_struct_fields_replace_columns_case_insensitively(spark):
    result_df = with_struct_fields(
        spark.sql("select 1 as Score, 2 as other"),
        F.expr("struct(Score + 10 as score)"),
    )
    assert (result_df.columns, collect_sorted_rows(result_df)) == (
        ["other", "score"],
        [(2, 11)],
    )


def test_slices_and_segment_sums_handle_empty_items():
    assert slices(np.array([3, 0, 9, 1, 1]), 4) == [slice(0, 3), slice(3, 5)]
    assert segment_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


def test_full_word_cache_evicts_only_least_used_words():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int64())

    cache = WordCache(compute_lengths, capacity=2)
    for words in (["a", "bb", "a", "ccc", "ccc"], [], ["ccc", "bb", "a", "dddd"]):
        results, indices = cache.look_up(pa.array(words, pa.string()))
        assert results.take(indices).to_pylist() == list(map(len, words))
    assert cache_misses == ["a", "bb", "ccc", "bb", "dddd"]
