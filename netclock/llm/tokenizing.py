"""Encode text to token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain, compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from netclock.llm.batches import (
    sizes_to_offsets,
    build_byte_mask,
    get_byte_buffer,
    slices,
    slice_by_bytes,
)
from netclock.llm.words import WordCache, split_words

_SLICE_BYTES = 20 << 20
_WORD_CACHE_SIZE = 750_000
_WORDS_PER_TEXT = 200
_WORDS_PER_GATHER = 10_000

_IS_BLANK_BYTE = build_byte_mask(b" \n")
# Control characters, the space, and the UTF-8 lead bytes of all non-ASCII whitespace.
_IS_WHITESPACE_LEAD_BYTE = build_byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
_IS_LETTER_BYTE = build_byte_mask(string.ascii_letters.encode())
_IS_PUNCTUATION_BYTE = build_byte_mask(b".,;:!?")

# Sample text used to detect whether a tokenizer merges tokens across word boundaries.
_PROBE_TEXT = "It's one of the best.\nIn the end,  e.g. at example.com: 12 345 (é e\u0301)!\n\n \tNew York?\u00a0 a \n"
# A rare word used as a delimiter, so that many words can be encoded in one call and split afterwards.
_WORD_SEPARATOR = " ^"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON on the driver, so that executors do not need the file."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def encoder_for(definition: str, cached_words: int = _WORD_CACHE_SIZE) -> Encoder:
    """Return the Python worker's shared encoder, whose word cache is reused across tasks."""
    return Encoder(definition, cached_words)


class Encoder:
    """Encodes texts to the same ids as the tokenizer, without special tokens, padding or truncation.

    Special token strings are treated as plain text. If the tokenizer never merges tokens across a space or across
    punctuation that follows a letter, each distinct word is encoded once and cached. Otherwise texts are encoded whole.
    """

    def __init__(self, definition: str, cached_words: int = _WORD_CACHE_SIZE):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        probe_ids, self._divider, *ids_per_word = self._encode(
            [
                _PROBE_TEXT,
                _WORD_SEPARATOR,
                *_pretokenize(pa.array([_PROBE_TEXT]))[0].to_pylist(),
            ]
        )
        self.by_word: bool = (
            probe_ids == list(chain(*ids_per_word)) and len(self._divider) == 1
        )
        self._cache = WordCache(self._encode_words, cached_words)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text as unsigned 32-bit integers. ``texts`` must not contain nulls."""
        if not self.by_word:
            yield from (
                np.array(self._encode([text.as_py()])[0], np.uint32) for text in texts
            )
            return
        for text_slice in slice_by_bytes(texts, _SLICE_BYTES):
            words, text_offsets = _pretokenize(texts[text_slice])
            token_ids, word_indices = self._cache.look_up(words)
            for gather_slice in slices(np.diff(text_offsets), _WORDS_PER_GATHER):
                yield from _gather_token_ids(
                    token_ids,
                    word_indices,
                    text_offsets[gather_slice.start : gather_slice.stop + 1],
                )

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode each word. Words starting with a space or newline cannot merge with the separator, so are batched."""
        is_batchable = np.array(
            [
                w[0] in " \n" and not w[-1].isspace() and _WORD_SEPARATOR[1] not in w
                for w in words
            ],
            bool,
        )
        batchable_words, other_words = (
            list(compress(words, mask.tolist()))
            for mask in (is_batchable, ~is_batchable)
        )
        token_ids = pa.concat_arrays(
            [self._encode_together(batchable_words), self._encode_apart(other_words)]
        )
        return token_ids.take(np.argsort(np.argsort(~is_batchable, kind="stable")))

    def _encode_together(self, words: list[str]) -> pa.Array:
        texts = (
            _WORD_SEPARATOR.join([*batch, ""])
            for batch in batched(words, _WORDS_PER_TEXT)
        )
        token_ids = np.fromiter(
            chain.from_iterable(self._encode([text])[0] for text in texts), np.uint32
        )
        is_separator = token_ids == self._divider[0]
        if is_separator.sum() != len(words):
            return self._encode_apart(words)
        token_counts = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        return pa.ListArray.from_arrays(
            sizes_to_offsets(token_counts).astype(np.int32), token_ids[~is_separator]
        )

    def _encode_apart(self, words: list[str]) -> pa.Array:
        return pa.array(self._encode(words), pa.list_(pa.uint32()))


def _gather_token_ids(
    token_ids: pa.ListArray, word_indices: np.ndarray, text_offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the concatenated token ids of each text's words. ``text_offsets`` delimits texts in ``word_indices``."""
    token_offsets = token_ids.offsets.to_numpy()
    word_indices = word_indices[text_offsets[0] : text_offsets[-1]].astype(np.int64)
    starts = token_offsets[word_indices]
    token_counts = token_offsets[1:][word_indices] - starts
    output_offsets = sizes_to_offsets(token_counts)
    gathered = token_ids.values.to_numpy()[
        np.repeat(starts - output_offsets[:-1], token_counts)
        + np.arange(output_offsets[-1])
    ]
    return (
        gathered[start:stop]
        for start, stop in pairwise(
            output_offsets[text_offsets - text_offsets[0]].tolist()
        )
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before a space or newline that ends a whitespace run, and before punctuation after a letter."""
    data, byte_offsets = get_byte_buffer(texts)
    is_word_start = np.zeros(len(data), bool)
    blank_positions = np.flatnonzero(_IS_BLANK_BYTE[data[:-1]])
    is_word_start[blank_positions] = ~_IS_WHITESPACE_LEAD_BYTE[
        data[1:][blank_positions]
    ]
    punctuation_positions = np.flatnonzero(_IS_PUNCTUATION_BYTE[data[1:]])
    is_word_start[1:][punctuation_positions] = _IS_LETTER_BYTE[
        data[punctuation_positions]
    ]
    # Do not split at a text's trailing space or newline: the next byte in the buffer belongs to another text.
    last_byte_positions = byte_offsets[byte_offsets > 0] - 1
    is_word_start[last_byte_positions] &= ~_IS_BLANK_BYTE[data[last_byte_positions]]
    return split_words(data, byte_offsets, is_word_start)
