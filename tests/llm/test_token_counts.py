"""Test that token counts match the output lengths of reference unigram and BPE tokenizers."""

from __future__ import annotations

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from netclock.llm import plans
from netclock.llm.token_counts import (
    SPACE_MARKER,
    TokenCounter,
    Vocabulary,
    count_tokens,
)
from netclock.llm.tokenizing import get_tokenizer_path
from tests.building import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_parquet_rows,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_sentencepiece(get_tokenizer_path("piece_bpe_32k.model"))


def reference_unigram_counts(
    vocabulary: Vocabulary, texts: list[str | None]
) -> list[int]:
    """Count unigram tokens by encoding each full text with the ``tokenizers`` library."""
    min_score = min(score for _, score in vocabulary.pieces)
    fallback_pieces = [
        "<unk>",
        *[f"<0x{byte:02X}>" for byte in range(256) if vocabulary.byte_fallback],
    ]
    pieces = [*[(piece, min_score) for piece in fallback_pieces], *vocabulary.pieces]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    return [
        len(tokenizer.encode(f" {text}".replace(" ", SPACE_MARKER))) if text else 0
        for text in texts
    ]


def test_plan_counts_tokens_for_every_document(spark, small_dir, vocabulary):
    docs = read_parquet_rows(small_dir, "documents")
    expected = zip(
        [doc["doc_id"] for doc in docs],
        reference_unigram_counts(vocabulary, [doc["text"] for doc in docs]),
    )
    assert collect_sorted_rows(
        plans.token_counts(spark, small_dir), "doc_id", "n_tokens"
    ) == sorted(expected)


def test_handles_edge_case_long_and_duplicate_texts(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "a",
        f"x{SPACE_MARKER}y",
        "z" * 50_000,
        generate_prose(1, 40_000),
    ]
    counts_df = count_tokens(
        with_extra_columns(documents(spark, texts), "N_Tokens", "score"), vocabulary
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(reference_unigram_counts(vocabulary, texts))
    )
    assert collect_sorted_rows(
        counts_df.filter("text is null"), "n_tokens", "score", "row"
    ) == [(0, 0.0, "clutter")]


def test_bpe_counts_match_sentencepiece(spark, small_dir, vocabulary):
    texts = [*EDGE_CASE_TEXTS, f"x{SPACE_MARKER}y", "z" * 5_001, " " * 77, "=" * 99]
    texts += [doc["text"] for doc in read_parquet_rows(small_dir, "documents")]
    model = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    expected = [len(model.encode(text or "")) for text in texts]
    counts_df = count_tokens(documents(spark, texts), vocabulary)
    assert collect_sorted_rows(counts_df, "doc_id", "n_bpe_tokens") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize(("score", "count"), [(-1.0, 2), (-0.5, 3)])
def test_bpe_tie_break_prefers_leftmost_merge(score, count):
    pieces = (
        *[(letter, -9.0) for letter in "abcd"],
        ("ab", -1.0),
        ("bc", score),
        ("cd", -2.0),
    )
    assert TokenCounter(Vocabulary(pieces)).count(pa.array(["abcd"]))[
        "n_bpe_tokens"
    ].tolist() == [count]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


@pytest.mark.parametrize(("score", "count"), [(-2.0, 1), (-2.5, 2)])
def test_unigram_tie_break_prefers_longer_last_piece(score, count):
    counter = TokenCounter(Vocabulary((("a", -1.0), ("b", -1.0), ("ab", score))))
    assert {
        name: values.tolist()
        for name, values in counter.count(pa.array(["ab"])).items()
    } == {
        "n_tokens": [count],
        "score": [-2.0],
        "n_bpe_tokens": [1],
    }


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.dictionaries(
        st.text(f"abé{SPACE_MARKER}", min_size=1, max_size=3),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.booleans(),
    st.lists(st.text("abé🙂 ", min_size=1, max_size=12), min_size=1, max_size=4),
)
def test_counts_match_reference_with_tied_scores_and_unknown_characters(
    scores, byte_fallback, texts
):
    vocabulary = Vocabulary(tuple(scores.items()), byte_fallback)
    counts = TokenCounter(vocabulary).count(pa.array([f" {text}" for text in texts]))
    assert counts["n_tokens"].tolist() == reference_unigram_counts(vocabulary, texts)
