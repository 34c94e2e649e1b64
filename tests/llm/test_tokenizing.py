"""Test that per-word encoding produces the same token IDs as tokenizing the full text."""

from __future__ import annotations

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from netclock.llm.tokenizing import Encoder, read_tokenizer_json, get_tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, read_parquet_rows

TOKENIZER_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
EDGE_CASE_TEXT_STRATEGY = st.text(
    "  \n\n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000abstST'.,!^01éΣİ\u0301\u0338=…テ🙂",
    max_size=14,
)


@cache
def plain_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def encoder(name: str) -> Encoder:
    return Encoder(read_tokenizer_json(get_tokenizer_path(name)))


def assert_token_ids_match(name: str, texts: list[str]) -> None:
    encoded = encoder(name).encode(pa.array(["cut off", *texts])[1:])
    assert [ids.tolist() for ids in encoded] == [
        reference_token_ids(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_matches_reference_on_sample_and_edge_case_texts(name, small_dir):
    assert encoder(name).by_word
    assert_token_ids_match(name, [text or "" for text in EDGE_CASE_TEXTS])
    assert_token_ids_match(
        name, [row["text"] for row in read_parquet_rows(small_dir, "documents")]
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=6))
def test_matches_reference_on_random_whitespace_and_punctuation(name, texts):
    assert_token_ids_match(name, texts)


def test_falls_back_to_full_text_when_merges_cross_word_boundaries():
    cross_word_tokenizer = Tokenizer(
        models.BPE({"f": 0, " ": 1, "f ": 2}, [("f", " ")])
    )
    full_text_encoder = Encoder(cross_word_tokenizer.to_str())
    assert not full_text_encoder.by_word and [
        ids.tolist() for ids in full_text_encoder.encode(pa.array(["f f", ""]))
    ] == [[2, 0], []]
