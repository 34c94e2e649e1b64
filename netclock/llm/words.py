"""Split batches of texts into words, and cache expensive computations per distinct word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from netclock.llm.batches import get_byte_buffer

# ``bytes.translate`` table for UTF-8: lowercases A-Z and maps non-alphanumeric ASCII bytes to zero.
TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()

_WORDS_PER_CALL = 20_000


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts into terms, and return the terms with each text's offsets into them.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """
    data, byte_offsets = get_byte_buffer(texts)
    data = np.frombuffer(data.tobytes().translate(TERM_TRANSLATION_TABLE), np.uint8)
    is_term_byte = data != 0
    follows_delimiter = np.append(True, ~is_term_byte)
    follows_delimiter[byte_offsets] = True
    is_term_start = is_term_byte & follows_delimiter[:-1]
    term_offsets = np.flatnonzero(np.append(is_term_start[is_term_byte], True)).astype(
        np.int32
    )
    terms = pa.StringArray.from_buffers(
        len(term_offsets) - 1,
        pa.py_buffer(term_offsets),
        pa.py_buffer(data[is_term_byte]),
    )
    return terms, np.searchsorted(np.flatnonzero(is_term_start), byte_offsets)


def split_words(
    data: np.ndarray, byte_offsets: np.ndarray, is_word_start: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split ``get_byte_buffer`` output at each word start, and return the words with each text's offsets into them."""
    is_boundary = np.append(is_word_start, True)
    is_boundary[byte_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, byte_offsets.astype(np.int32))


class WordCache:
    """LFU cache of ``compute`` results for up to ``capacity`` words. Caching does not affect the results."""

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], capacity: int = 750_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._results = compute([])
        self._uses = np.zeros(0, np.int64)

    def look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return one result per distinct word, and the index into those results for each of ``words``."""
        if not len(words):
            return self._results, np.zeros(0, np.int32)
        encoded = pa.chunked_array([self._words, words]).dictionary_encode().chunks[-1]
        distinct_words = encoded.dictionary
        indices = encoded.indices.to_numpy()
        batch_starts = range(len(self._words), len(distinct_words), _WORDS_PER_CALL)
        new_results = [
            self._compute(distinct_words[start : start + _WORDS_PER_CALL].to_pylist())
            for start in batch_starts
        ]
        results = pa.concat_arrays([self._results, *new_results])

        use_counts = np.bincount(indices, minlength=len(distinct_words))
        use_counts[: len(self._uses)] += self._uses
        self._words, self._results, self._uses = distinct_words, results, use_counts
        if len(distinct_words) > self._capacity:
            top_indices = np.sort(
                np.argpartition(-use_counts, self._capacity)[: self._capacity]
            )
            self._words, self._results, self._uses = (
                distinct_words.take(top_indices),
                results.take(top_indices),
                use_counts[top_indices],
            )
        pa.default_memory_pool().release_unused()
        return results, indices
