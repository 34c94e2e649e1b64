"""Test interval-based BM25 search against exhaustive scoring of all documents. The queries are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from netclock.llm import plans
from netclock.llm.batches import sizes_to_offsets
from netclock.llm.intervals import PostingLists, SparseTable
from netclock.llm.search import Bm25Params, build_index, search
from tests.building import collect_sorted_rows
from tests.llm.test_decontamination import benchmark, words_of
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_parquet_rows,
    with_extra_columns,
)


def reference_search(docs, items, top=10, k1=8, b=90) -> Counter:
    doc_term_counts = [
        (doc_id, Counter(words_of(text))) for doc_id, text in docs if words_of(text)
    ]
    lengths = [counts.total() for _, counts in doc_term_counts]
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    idf = {
        term: math.floor(
            1000 * math.log((2 * len(doc_term_counts) + 2) / (2 * doc_freq + 1))
        )
        for term, doc_freq in doc_freqs.items()
    }
    norms = [
        100 - b + b * length * len(doc_term_counts) // sum(lengths)
        for length in lengths
    ]
    results = Counter()
    for item_id in {item_id for item_id, _ in items}:
        terms = {
            term
            for other_id, text in items
            if other_id == item_id
            for term in words_of(text)
        }
        scores = [
            (
                sum(
                    idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * norm))
                    for t in terms & tf.keys()
                ),
                doc_id,
            )
            for (doc_id, tf), norm in zip(doc_term_counts, norms)
        ]
        ranked = sorted(
            scores, key=lambda pair: (-pair[0], pair[1] is None, pair[1] or 0)
        )[:top]
        results.update(
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(ranked, 1)
            if score
        )
    return results


def build_posting_lists(impacts: np.ndarray) -> PostingLists:
    """Build posting lists from a term-by-document impact matrix, where a negative impact means no posting."""
    has_posting = impacts >= 0
    return PostingLists(
        np.nonzero(has_posting)[1],
        impacts[has_posting],
        sizes_to_offsets(has_posting.sum(axis=1)),
    )


@given(st.lists(st.integers(0, 9), min_size=1, max_size=40))
def test_sparse_table_returns_maximum_of_every_range(values):
    starts, stops = np.triu_indices(len(values) + 1, 1)
    actual = SparseTable(np.array(values), len(values)).maxima(starts, stops)
    assert actual.tolist() == [
        max(values[start:stop]) for start, stop in zip(starts, stops)
    ]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.integers(0, 99),
    st.integers(1, 6),
    st.integers(1, 3000),
    st.sampled_from([1, 3, 10**10]),
    st.integers(1, 12),
)
def test_top_k_matches_exhaustive_ranking(
    seed, list_count, doc_count, max_impact, top_k
):
    impacts = np.random.default_rng(seed).integers(
        -max_impact, max_impact + 1, (list_count + 1, doc_count)
    )
    totals = impacts[1:].clip(0).sum(axis=0)
    expected = [
        doc for doc in np.argsort(-totals, kind="stable")[:top_k] if totals[doc]
    ]
    docs, scores = build_posting_lists(impacts).best(
        np.arange(1, list_count + 1), top_k
    )
    assert (docs.tolist(), scores.tolist()) == (expected, totals[expected].tolist())


@pytest.mark.parametrize("spread", [0, 1])
def test_upper_bounds_prune_most_documents_even_with_duplicates(spread):
    impacts = (
        np.random.default_rng(0).lognormal(8, spread, (3, 1 << 16)).astype(np.int64)
    )
    posting_lists = build_posting_lists(impacts)
    docs, _ = posting_lists.best(np.arange(3), 10)
    assert (
        docs.tolist() == np.argsort(-impacts.sum(axis=0), kind="stable")[:10].tolist()
    )
    assert posting_lists.documents_scored < 1000


def test_plan_matches_reference_ranking(spark, medium_dir):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_parquet_rows(medium_dir, "documents")
    ]
    items = [
        tuple(item.values()) for item in read_parquet_rows(medium_dir, "benchmark")
    ]
    assert Counter(
        collect_sorted_rows(plans.benchmark_matches(spark, medium_dir))
    ) == reference_search(docs, items)


def test_handles_edge_cases_ties_and_duplicates_across_shards_and_blocks(any_spark):
    rng = random.Random(0)

    def generate_text(max_fragments: int) -> str:
        return "all " + "".join(
            rng.choices(
                ["a ", "B, ", "ab\n", "é ", "É-", "7_", "c "],
                k=rng.randint(0, max_fragments),
            )
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(12) for _ in range(120)),
        *["all c"] * 60,
        generate_prose(1, 100_000),
    ]
    docs = [*zip(rng.sample(range(-99, 999), len(texts)), texts)]
    docs += [(None, "all c"), (1000, "rare"), (None, "rare")] * 2
    items = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "ALL", "c c c", "unseen", generate_prose(2, 20_000)]
        )
    ]
    items += [(30, "b"), (30, "7"), (None, "rare")]
    ids, texts = zip(*docs)
    index_df = build_index(
        with_extra_columns(documents(any_spark, texts, ids), "term", "shard"),
        shard_bytes=400,
    )
    result_df = search(
        index_df,
        with_extra_columns(benchmark(any_spark, items * 2), "term", "item", "rank"),
        5,
        block_size=4,
    )
    assert Counter(collect_sorted_rows(result_df)) == reference_search(
        docs, items, top=5
    )


def test_stored_index_supports_appends_custom_params_and_string_ids(spark, tmp_path):
    docs = [(f"doc-{n}", generate_prose(n, 5 + 3 * n)) for n in range(30)]
    items = [("question", generate_prose(99, 20))]
    for batch in (docs[:20], docs[20:]):
        index_df = build_index(
            spark.createDataFrame(batch, "Doc_Id string, Text string")
        )
        index_df.coalesce(1).write.parquet(str(tmp_path / "index"), mode="append")
    queries_df = spark.createDataFrame(items, "name string, text string")
    result_df = search(
        spark.read.parquet(str(tmp_path / "index")),
        queries_df,
        3,
        Bm25Params(12, 75),
        id_col="name",
    )
    assert Counter(collect_sorted_rows(result_df)) == reference_search(
        docs, items, top=3, k1=12, b=75
    )


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "a")]), (["a"], []), ([None, "?"], [(1, "a")])]
)
def test_empty_index_or_queries_return_no_rows(spark, texts, items):
    assert (
        search(build_index(documents(spark, texts)), benchmark(spark, items)).collect()
        == []
    )
