"""Unigram token counting using a Viterbi search that never materialises the tokens.

An Aho-Corasick automaton finds the vocabulary pieces that end at each position. Each position stores only the best
prefix score and its token count, so no lattice or backpointers are needed.

The same matches give the token count for a BPE tokenizer with this vocabulary. The BPE segmentation is the only one
in which every adjacent pair of tokens re-encodes to the same pair (van Antwerpen and Neubeck, 2024), so each position
only needs to store its last piece and token count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netclock.llm.batches import get_byte_buffer, segment_sums, with_arrow_columns
from netclock.llm.expressions import text_of
from netclock.llm.words import WordCache, split_words

# SentencePiece's space marker, and the penalty it subtracts from the lowest piece score for unknown characters.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

_SLICE_BYTES = 20 << 20
_PAIR_CACHE_SIZE = 1 << 19
_RESULT_SCHEMA = pa.schema(
    [("n_tokens", pa.int64()), ("score", pa.float64()), ("n_bpe_tokens", pa.int64())]
)


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer pieces and their scores. With ``byte_fallback``, an unknown character counts as one token per UTF-8
    byte; otherwise, consecutive unknown characters count as a single token."""

    pieces: tuple[tuple[str, float], ...]
    byte_fallback: bool = False

    def __post_init__(self) -> None:
        if not self.pieces:
            raise ValueError("A vocabulary needs at least one piece.")

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """Load the non-special pieces and scores from a SentencePiece model. Its normalisation rules are not applied."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        piece_ids = range(model.vocab_size())
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            i
            for i in piece_ids
            if not any(is_special(i) for is_special in special_checks)
        ]
        return cls(
            tuple((model.id_to_piece(i), model.get_score(i)) for i in normal_ids),
            any(map(model.is_byte, piece_ids)),
        )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add unigram and BPE token counts for each text, using the given vocabulary.

    ``n_tokens`` and ``score`` are the length and total score of the best unigram segmentation. ``n_bpe_tokens`` is
    the length of the BPE segmentation, obtained by repeatedly merging the highest-scoring adjacent pair.

    As in SentencePiece, a space is prepended to each text. As in the unigram model of the ``tokenizers`` library,
    scores are summed in double precision and ties at a position go to the path with the longer last piece.
    Ties between BPE merges go to the leftmost pair.

    Null or empty texts have 0 tokens and score 0. Each row, including duplicates, is counted independently and without
    truncation, and empty input gives empty output. Existing columns with the output names are overwritten.
    """

    def count_batch(texts: pa.Array) -> dict:
        return _get_token_counter(vocabulary).count(texts)

    text = F.replace(text_of(text_col), F.lit(SPACE_MARKER), F.lit(" "))
    prefixed_text = F.when(text != "", F.concat(F.lit(" "), text)).otherwise("")
    return with_arrow_columns(
        docs, count_batch, _RESULT_SCHEMA, prefixed_text, slice_bytes=_SLICE_BYTES
    )


class TokenCounter:
    """Counts tokens in texts that use literal spaces rather than ``SPACE_MARKER``."""

    def __init__(self, vocabulary: Vocabulary):
        scores = {
            piece.replace(SPACE_MARKER, " "): score
            for piece, score in vocabulary.pieces
        }
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1, piece))
        self._automaton.make_automaton()
        self._scores = scores
        self._stay_apart = lru_cache(_PAIR_CACHE_SIZE)(self._merge_into)
        self._known = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = vocabulary.byte_fallback
        # If no piece spans the boundary between a word and the next space, every segmentation splits there, so
        # words can be tokenized independently.
        self._by_word = " " in self._known and not any(
            " " in piece.lstrip(" ") for piece in scores
        )
        self._cache = WordCache(self._search_all)

    def count(self, texts: pa.Array) -> dict:
        """Return ``n_tokens``, ``score`` and ``n_bpe_tokens`` for each text."""
        data, offsets = get_byte_buffer(texts)
        is_word_start = (data == ord(" ")) & self._by_word
        is_word_start[1:] &= data[:-1] != ord(" ")
        words, word_offsets = split_words(data, offsets, is_word_start)
        word_results, indices = (
            self._cache.look_up(words)
            if self._by_word
            else (self._search_all(words.to_pylist()), ...)
        )
        return {
            name: segment_sums(
                word_results.field(name).to_numpy()[indices], word_offsets
            )
            for name in _RESULT_SCHEMA.names
        }

    def _search_all(self, words: list[str]) -> pa.Array:
        counts, scores, bpe_counts = (
            np.array([self._search(word) for word in words], float).reshape(-1, 3).T
        )
        return pa.StructArray.from_arrays(
            [counts.astype(np.int32), scores, bpe_counts.astype(np.int32)],
            _RESULT_SCHEMA.names,
        )

    def _search(self, word: str) -> tuple[int, float, int]:
        # The automaton yields matches ordered by end position, longest first within each position.
        matches = list(self._automaton.iter(word))
        if not self._known.issuperset(word):
            matches = sorted(
                [*matches, *self._unknowns(word)], key=lambda match: match[0]
            )
        return *self._best_path(matches, len(word)), self._merged_path(
            matches, len(word)
        )

    @staticmethod
    def _best_path(matches: list[tuple], word_length: int) -> tuple[int, float]:
        # Index i holds the state for the prefix ending at character i (inclusive); index -1 is the empty prefix.
        scores = [-inf] * word_length + [0.0]
        counts = [0] * (word_length + 1)
        last_unknown = None
        for end, (length, score, n_tokens, _) in matches:
            score += scores[end - length]
            if score > scores[end]:
                if n_tokens is None:
                    n_tokens = int(last_unknown != end - 1)
                    last_unknown = end
                scores[end], counts[end] = score, counts[end - length] + n_tokens
        return counts[word_length - 1], scores[word_length - 1]

    def _merged_path(self, matches: list[tuple], word_length: int) -> int:
        pieces = [None] * word_length + [""]
        counts = [0] * (word_length + 1)
        last_unknown = None
        for end, (length, _, n_tokens, piece) in matches:
            # A single character is the last candidate at its position, so it must be valid if no longer piece was.
            if pieces[end] is None and (
                length == 1 or self._stay_apart(pieces[end - length], piece)
            ):
                if n_tokens is None:
                    n_tokens = int(last_unknown != end - 1)
                    last_unknown = end
                pieces[end], counts[end] = piece, counts[end - length] + n_tokens
        return counts[word_length - 1]

    def _merge_into(self, left: str, right: str) -> bool:
        """Return whether BPE-encoding ``left + right`` yields exactly these pieces. ``left`` may be empty."""
        symbols = list(left + right)
        while len(symbols) > 1:
            merge_scores = [
                self._scores.get(first + second, -inf)
                for first, second in pairwise(symbols)
            ]
            if (best_score := max(merge_scores)) == -inf:
                break
            i = merge_scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == ([left, right] if left else [right])

    def _unknowns(self, word: str) -> list[tuple]:
        """Return matches for out-of-vocabulary characters. A token count of None means adjacent ones share a token."""
        return [
            (
                i,
                (
                    1,
                    self._unknown_score,
                    len(escaped_char.encode()) if self._byte_fallback else None,
                    char,
                ),
            )
            for i, (char, escaped_char) in enumerate(
                zip(word, word.replace(" ", SPACE_MARKER))
            )
            if char not in self._known
        ]


@lru_cache(maxsize=1)
def _get_token_counter(vocabulary: Vocabulary) -> TokenCounter:
    return TokenCounter(vocabulary)
