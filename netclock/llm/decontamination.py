"""Detect benchmark contamination in documents, using one Aho-Corasick automaton and a single pass over each text.

Documents and benchmark texts are normalised the same way: A-Z is lowercased, and words are runs of ASCII letters,
digits and non-ASCII characters. The automaton contains every word n-gram of every benchmark text and is broadcast to
each executor once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netclock.llm.automaton import STATE_BYTES, UNKNOWN_WORD, WordAutomaton
from netclock.llm.batches import sizes_to_offsets, with_arrow_columns
from netclock.llm.expressions import column, extract_terms, text_of
from netclock.llm.words import TERM_TRANSLATION_TABLE, split_terms

_SLICE_BYTES = 4 << 20
_RANGES_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    *,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    max_bytes: int = 1 << 30,
) -> DataFrame:
    """Annotate each document with its matches against the benchmark's n-grams of ``window_words`` words.

    Adds ``n_words``, ``n_hit`` (words covered by a match), ``contaminated``, the sorted matching ``item_ids``, and the
    merged match ranges as ``word_spans`` (word offsets) and ``spans`` (code point offsets in the original text).

    N-grams are generated separately for each of ``item_text_cols``, such as a question and its answer. A shorter text
    forms a single n-gram, and a null or wordless text forms none. Every Python worker holds the automaton, which
    takes up to 16 bytes per word of each n-gram. Its size is estimated up front, and ``ValueError`` is raised if it
    could exceed ``max_bytes``. The default allows about 250,000 items of 32 words.

    Null text has no words. Every row is scanned in full and returned regardless of its ID, including duplicates, and
    empty input produces empty output. Items with a null ID still match but are omitted from ``item_ids``, and an empty
    benchmark matches nothing. Existing columns with the same names as the output columns are replaced.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    item_text = F.explode(F.array(*map(text_of, item_text_cols))).alias("text")
    items = benchmark.select(column(item_col).alias("item_id"), item_text).distinct()
    ngram_count = F.greatest(
        F.size(extract_terms(F.col("text"))) - window_words + 1, F.lit(1)
    ).cast("long")
    est_bytes = (
        items.agg(
            F.sum(ngram_count * window_words * STATE_BYTES + F.octet_length("text"))
        ).first()[0]
        or 0
    )
    if est_bytes > max_bytes:
        raise ValueError(
            f"The benchmark's automaton may take {est_bytes} bytes. Raise max_bytes, or check it in parts."
        )
    scanner = ContaminationScanner(items.toArrow(), window_words)
    scanner_bc = docs.sparkSession.sparkContext.broadcast(scanner)
    text = text_of(text_col)
    return with_arrow_columns(
        docs,
        lambda texts: scanner_bc.value.scan(texts),
        scanner.fields,
        text,
        slice_bytes=_SLICE_BYTES,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``. Other rows, including null and empty texts, are unchanged."""
    wrapped_docs = docs.select(
        F.struct("*").alias("row"), column(text_col).alias("text")
    )
    return (
        find_contamination(wrapped_docs, benchmark, **options)
        .filter("not contaminated")
        .select("row.*")
    )


class ContaminationScanner:
    """Scans texts for n-grams from benchmark items, given as a table of ``item_id`` and ``text``."""

    def __init__(self, items: pa.Table, window_words: int):
        terms, offsets = split_terms(items["text"].combine_chunks())
        words = terms.dictionary_encode()
        word_counts = np.diff(offsets)
        lengths = np.minimum(word_counts, window_words)
        starts = np.flatnonzero(
            np.arange(len(words)) <= np.repeat(offsets[1:] - lengths, word_counts)
        )
        row_indices = np.repeat(np.arange(len(items)), word_counts)[starts]
        self._vocabulary = words.dictionary
        self._automaton = WordAutomaton(
            words.indices.to_numpy(), starts, lengths[row_indices]
        )

        self._item_ids = items["item_id"].drop_null().unique().sort()
        item_indices = (
            pc.index_in(items["item_id"], self._item_ids)
            .fill_null(-1)
            .to_numpy()[row_indices]
        )
        # Pack each n-gram's final state and item index into one sorted 64-bit key.
        self._owners = np.unique(
            (self._automaton.final_states.astype(np.int64) << 32 | item_indices)[
                item_indices >= 0
            ]
        )
        summary_fields = [
            ("n_words", pa.int64()),
            ("n_hit", pa.int64()),
            ("contaminated", pa.bool_()),
        ]
        match_fields = [
            ("item_ids", pa.list_(self._item_ids.type)),
            ("word_spans", _RANGES_TYPE),
            ("spans", _RANGES_TYPE),
        ]
        self.fields = pa.schema(summary_fields + match_fields)

    def scan(self, texts: pa.Array) -> dict:
        """Compute the columns in ``fields`` for an array of non-null texts."""
        terms, offsets = split_terms(texts)
        matches = self._automaton.find(
            pc.index_in(terms, self._vocabulary).fill_null(UNKNOWN_WORD).to_numpy()
        )
        matches = matches[:, np.argsort(matches[0])]
        text_indices = np.searchsorted(offsets, matches[0], "right") - 1
        in_one_text = matches[1] <= offsets[text_indices + 1]
        matched_texts, group_starts = np.unique(
            text_indices[in_one_text], return_index=True
        )

        results = [
            (n_words, 0, False, [], [], []) for n_words in np.diff(offsets).tolist()
        ]
        for i, (starts, ends, states) in zip(
            matched_texts, np.hsplit(matches[:, in_one_text], group_starts[1:])
        ):
            word_spans = _merge_ranges(starts - offsets[i], ends - offsets[i])
            n_hit = sum(end - start for start, end in word_spans)
            spans = _to_char_spans(word_spans, texts[i].as_buffer())
            results[i] = (
                results[i][0],
                n_hit,
                True,
                self._items_ending_in(states),
                word_spans,
                spans,
            )
        return dict(zip(self.fields.names, zip(*results)))

    def _items_ending_in(self, states: np.ndarray) -> list:
        ranges = np.searchsorted(
            self._owners, (np.unique(states)[:, None] + [0, 1]) << 32
        )
        item_indices = (
            np.concatenate(
                [self._owners[start:stop] for start, stop in ranges.tolist()]
            )
            & 0xFFFFFFFF
        )
        return self._item_ids.take(np.unique(item_indices)).to_pylist()


def _merge_ranges(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    has_gap = starts[1:] > max_ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            max_ends[np.append(has_gap, True)].tolist(),
        )
    )


def _to_char_spans(
    word_spans: list[tuple[int, int]], text: pa.Buffer
) -> list[tuple[int, int]]:
    """Convert word spans to code point spans in a UTF-8 text. Normalisation preserves byte offsets."""
    data = np.frombuffer(text.to_pybytes().translate(TERM_TRANSLATION_TABLE), np.uint8)
    word_boundaries = np.flatnonzero(np.diff(data != 0, prepend=False, append=False))
    char_offsets = sizes_to_offsets(data & 0xC0 != 0x80)[word_boundaries].tolist()
    return [
        (char_offsets[2 * start], char_offsets[2 * end - 1])
        for start, end in word_spans
    ]
