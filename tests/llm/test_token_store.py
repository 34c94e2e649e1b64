"""Test that grammar compression and the token store round-trip token IDs, for both full and range reads."""

from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from netclock.llm import plans
from netclock.llm.grammar import compress
from netclock.llm.token_store import read_tokens, write_tokens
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

TOKENIZER_FILE = "byte_bpe_50k.json"


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 1, 2, 70_000]), min_size=1, max_size=60),
        min_size=1,
        max_size=5,
    ),
    st.integers(2, 4),
    st.integers(0, 40),
    st.integers(0, 70),
)
def test_expand_round_trips_any_document_range(docs, min_uses, start, stop):
    grammar, offsets = compress([np.array(ids, np.uint32) for ids in docs], min_uses)
    for ids, doc_start, doc_stop in zip(docs, offsets, offsets[1:]):
        assert grammar.expand(grammar.symbols[doc_start:doc_stop]).tolist() == ids
        assert (
            grammar.expand(grammar.symbols[doc_start:doc_stop], start, stop).tolist()
            == ids[start:stop]
        )


def test_replaces_most_frequent_pair_first():
    docs = [1, 2, 3, 1, 2, 3, 2, 3], [1], [2, 3]
    grammar, offsets = compress([np.array(ids, np.uint32) for ids in docs], min_uses=2)
    assert (grammar.first_rule, grammar.rules.tolist(), grammar.lengths.tolist()) == (
        4,
        [[2, 3], [1, 4]],
        [2, 3],
    )
    assert (grammar.symbols.tolist(), offsets.tolist()) == (
        [5, 5, 4, 1, 4],
        [0, 3, 4, 5],
    )


@pytest.mark.parametrize("seed", range(3))
def test_grammar_size_is_close_to_sequential_pair_replacement(seed):
    ids = list(generate_prose(seed, 400).encode())
    symbols, rule_count = "".join(map(chr, ids)), 0
    while (
        symbols.count(
            pair := max(sorted(set(map("".join, pairwise(symbols)))), key=symbols.count)
        )
        >= 2
    ):
        symbols = symbols.replace(pair, chr(256 + rule_count))
        rule_count = rule_count + 1
    grammar, _ = compress([np.array(ids, np.uint32)], min_uses=2)
    assert len(grammar.symbols) + 2 * len(grammar.rules) < 1.1 * (
        len(symbols) + 2 * rule_count
    )
    compressed = "".join(map(chr, grammar.symbols))
    assert max(compressed.count("".join(pair)) for pair in pairwise(compressed)) == 1


def test_runs_and_duplicates_compress_to_few_symbols():
    passage = np.random.default_rng(0).permutation(5_000).astype(np.uint32)
    grammar, _ = compress([np.zeros(100_001, np.uint32), *[passage] * 8])
    assert len(grammar.symbols) < 40 and len(grammar.rules) < 5_020


def test_plan_round_trips_every_document(spark, small_dir):
    expected, start = [], 0
    for doc in sorted(
        read_parquet_rows(small_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array([*reference_token_ids(TOKENIZER_FILE, doc["text"]), 0], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(plans.stored_token_ids(spark, small_dir)) == expected


def test_round_trips_edge_case_rows_across_parts_and_shards(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 20_000)], -3),
        *[(50, "again " * 9)] * 30,
    ]
    rows += [(n, generate_prose(n, 30)) for n in range(60, 100)]
    ids, texts = zip(*reversed(rows))
    docs_df = with_extra_columns(
        documents(session, texts, ids), "origin", "text_hash", "part"
    )
    store_path = str(tmp_path / "store")
    write_tokens(
        docs_df,
        store_path,
        get_tokenizer_path(TOKENIZER_FILE),
        end_id=0,
        shard_tokens=200,
    )
    token_stream = [
        (doc_id, token)
        for doc_id, text in rows
        for token in [*reference_token_ids(TOKENIZER_FILE, text), 0]
    ]
    assert spark.read.parquet(f"{store_path}/parts").count() > 3

    end = len(token_stream)
    for start, stop in [
        (0, None),
        (3, 4),
        (500, end - 1_000),
        (end - 5, end + 5),
        (700, 700),
        (end, None),
    ]:
        result_rows = sorted(
            read_tokens(session, store_path, start, stop).collect(),
            key=lambda row: row.start,
        )
        assert all(4 * row.n_tokens == len(row.ids) for row in result_rows)
        actual = [
            (offset, (r.doc_id, token))
            for r in result_rows
            for offset, token in enumerate(np.frombuffer(r.ids, "<u4"), r.start)
        ]
        assert actual == list(enumerate(token_stream))[start:stop]


def test_empty_store_is_readable_and_not_overwritten(spark, tmp_path):
    store_path = str(tmp_path / "store")
    write_tokens(
        documents(spark, []), store_path, get_tokenizer_path(TOKENIZER_FILE), end_id=0
    )
    with pytest.raises(FileExistsError):
        write_tokens(
            documents(spark, ["more"]),
            store_path,
            get_tokenizer_path(TOKENIZER_FILE),
            end_id=0,
        )
    assert read_tokens(spark, store_path).collect() == []
