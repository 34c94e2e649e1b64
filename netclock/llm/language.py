"""Language identification using prediction by partial matching (PPM): pick the language that compresses a text best.

Each language has a tree of the byte contexts seen in its training texts. A byte is encoded in the longest known
context. If it never followed that context, the model encodes an escape and backs off to the next shorter context,
excluding the bytes the longer one would have predicted (method C with exclusion; Moffat, 1990). After an escape from
the empty context, all remaining bytes are equally likely. Counts are frozen during scoring, so a text's code length
is exact and can be computed as a sum over its n-grams.

N-grams are packed into little-endian integers: the first byte is the least significant.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netclock.llm.batches import (
    get_byte_buffer,
    distribute_package,
    segment_sums,
    slice_by_bytes,
    with_arrow_columns,
)
from netclock.llm.expressions import column, text_of
from netclock.operators.salting import Lookup
from netclock.session import pin

UNDETERMINED_LANGUAGE = "und"
MAX_ORDER = 6

# Left-pads the context at the start of a text. This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF
_SLICE_BYTES = 2 << 20
_NGRAMS_PER_FLUSH = 1 << 20


@dataclass(frozen=True)
class ContextTreeLevel:
    """The nodes at one depth of a context tree, sorted by their packed byte values."""

    grams: np.ndarray
    gram_counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    followers: np.ndarray
    # Count to exclude on backoff: the total, in the next shorter context, of the bytes seen after this context.
    excluded: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """Frozen n-gram statistics for one language. ``levels[n]`` holds the contexts of n bytes."""

    levels: tuple[ContextTreeLevel, ...]

    @classmethod
    def of(
        cls, depths: np.ndarray, ngrams: np.ndarray, counts: np.ndarray, order: int
    ) -> ContextTree:
        """Build a tree from n-gram counts and context ``depths``. The input must include every n-gram's suffixes."""
        levels: list[ContextTreeLevel] = []
        for depth in range(order + 1):
            rows = np.flatnonzero(depths == depth)
            rows = rows[np.argsort(ngrams[rows])]
            contexts, context_ids = np.unique(
                _get_ngram_context(ngrams[rows], depth), return_inverse=True
            )
            # The empty context backs off to a uniform distribution, where every byte has a count of 1.
            backoff = (
                _lookup_values(
                    ngrams[rows] >> 8, levels[-1].grams, levels[-1].gram_counts
                )[0]
                if depth
                else None
            )
            sums = [
                np.bincount(context_ids, weights, len(contexts))
                for weights in (counts[rows], None, backoff)
            ]
            levels.append(ContextTreeLevel(ngrams[rows], counts[rows], contexts, *sums))
        return cls(tuple(levels))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each full-length n-gram, given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = np.zeros(len(ngrams))
        for depth, level in reversed(list(enumerate(self.levels))):
            (count,) = _lookup_values(ngrams, level.grams, level.gram_counts)
            total, num_successors, next_excluded = _lookup_values(
                _get_ngram_context(ngrams, depth),
                level.contexts,
                level.totals,
                level.followers,
                level.excluded,
            )
            # The escape count is the number of distinct bytes seen after the context. Unseen contexts add no bits.
            is_known = num_successors > 0
            weight = np.where(count > 0, count, num_successors)
            bits[pending[is_known]] -= np.log2(
                weight[is_known] / (total - excluded + num_successors)[is_known]
            )
            is_escape = count == 0
            pending = pending[is_escape]
            ngrams = ngrams[is_escape] >> 8
            excluded = next_excluded[is_escape]
        bits[pending] += np.log2(256 - excluded)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name, with contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of code lengths in bits, with one row per text and one column per language."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams, indices = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        indices = indices[encoded.indices.to_numpy()]
        bits = [
            segment_sums(tree.code_lengths(unique_ngrams)[indices], offsets)
            for tree in self.trees.values()
        ]
        return np.array(bits).reshape(len(self.trees), len(texts)).T

    def predict(self, texts: pa.Array, has_letter: pa.Array) -> dict:
        """Compute the output columns of ``identify_language`` for a batch of texts."""
        is_classifiable = has_letter.to_numpy(zero_copy_only=False) & bool(self.trees)
        bits = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        min_bits = bits.min(axis=1)
        labels = np.array([*self.trees, UNDETERMINED_LANGUAGE], object)
        return {
            "lang_pred": labels[np.where(is_classifiable, bits.argmin(axis=1), -1)],
            "score": is_classifiable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "code_bits": pa.array(min_bits, mask=~is_classifiable),
        }


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    sample_bytes: int = 32 << 20,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Build a context tree for each language from all byte n-grams in a sample of whole texts.

    Sampling limits the size of the model, which every executor holds in memory. ``sample_bytes`` is split evenly
    across languages, and texts are selected in hash order. A language with less text than its quota uses all of it.

    Rows with a null language or null or empty text are skipped, texts are deduplicated within each language, and
    other columns are ignored. Empty input produces a model with no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}.")
    distribute_package(docs.sparkSession)
    labelled = docs.select(
        column(lang_col).cast("string").alias("lang"), text_of(text_col).alias("text")
    )
    ngram_counts = (
        _sample_texts(labelled.filter("lang is not null and text != ''"), sample_bytes)
        .mapInArrow(
            lambda batches: _count_ngrams(batches, order),
            "lang string, gram long, count long",
        )
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(order))).alias("depth"))
        .groupBy(
            "lang", "depth", F.expr(f"shiftright(gram, 8 * ({order} - depth)) as gram")
        )
        .agg(F.sum("count").alias("count"))
    )
    table, trees = ngram_counts.toArrow(), {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_table = table.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree.of(
            *[lang_table[name].to_numpy() for name in ("depth", "gram", "count")], order
        )
    return LanguageModel(order, trees)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Predict each document's language, adding ``lang_pred`` (the language with the shortest code for the whole
    text), ``code_bits`` (that code's length) and ``score`` (the posterior probability under a uniform prior).

    Ties go to the language whose name sorts first. If the text is null or has no letters, or the model has no
    languages, the result is ``und`` with score 0 and null ``code_bits``. Rows are scored independently, including
    duplicates, and empty input produces empty output. Existing columns with the output names are overwritten.
    """
    fields = pa.schema(
        [
            ("lang_pred", pa.string()),
            ("score", pa.float64()),
            ("code_bits", pa.float64()),
        ]
    )
    text = text_of(text_col)
    return with_arrow_columns(
        docs,
        model.predict,
        fields,
        text,
        text.rlike(r"\p{L}"),
        slice_bytes=_SLICE_BYTES,
    )


def _sample_texts(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample distinct texts per language, up to and including the hash band that reaches the language's byte quota."""
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    # Bands are log-scaled, so each adds about 4% to the cumulative sample, however small the sampling fraction is.
    band = F.floor(16 * F.log2(text_hash + 1.0))
    texts = labelled.select(
        "lang", text_hash, band.alias("band"), F.octet_length("text").alias("bytes")
    ).distinct()
    band_sizes = pin(texts.groupBy("lang", "band").agg(F.sum("bytes").alias("bytes")))
    quota = sample_bytes / max(1, band_sizes.select("lang").distinct().count())
    prior_bytes = F.sum("bytes").over(
        Window.partitionBy("lang").orderBy("band")
    ) - F.col("bytes")
    cutoffs = (
        band_sizes.withColumn("before", prior_bytes)
        .filter(F.col("before") < quota)
        .groupBy("lang")
        .max("band")
    )
    sampled = (
        Lookup(cutoffs.toDF("lang", "last_band"), ["lang"])
        .join(labelled)
        .filter(band <= F.col("last_band"))
    )
    return sampled.drop("last_band").distinct()


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte of the texts, and the offsets that delimit each text's n-grams."""
    data, offsets = get_byte_buffer(texts)
    padded = np.pad(data, (order, 8))
    ngrams = np.ndarray(len(data), "<i8", padded, strides=1) & (
        (1 << 8 * (order + 1)) - 1
    )
    for position in range(order):
        indices_to_pad = (offsets[:-1] + position)[np.diff(offsets) > position]
        ngrams[indices_to_pad] |= int.from_bytes(
            bytes([_PADDING_BYTE]) * (order - position)
        )
    return ngrams, offsets


def _get_ngram_context(ngrams: np.ndarray, depth: int) -> np.ndarray:
    return ngrams & ((1 << 8 * depth) - 1)


def _lookup_values(
    wanted: np.ndarray, keys: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Look up ``wanted`` in the sorted ``keys`` and return each column's matching values, or 0 for missing keys."""
    if not len(keys):
        return [np.zeros(len(wanted)) for _ in columns]
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    is_present = keys[indices] == wanted
    return [values[indices] * is_present for values in columns]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield n-gram counts for one partition, pre-aggregated map-side in a bounded buffer."""
    pending: list[pa.Table] = []
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
                ngrams, counts = pc.value_counts(
                    _extract_ngrams(texts[row_slice], order)[0]
                ).flatten()
                pending.append(
                    pa.table(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )
                )
                if sum(map(len, pending)) > _NGRAMS_PER_FLUSH:
                    yield from _aggregate_counts(pending)
                    pending = []
    yield from _aggregate_counts(pending)


def _aggregate_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    if not counts:
        return []
    sums = (
        pa.concat_tables(counts)
        .group_by(["lang", "gram"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return (
        sums.rename_columns({"count_sum": "count"})
        .select(["lang", "gram", "count"])
        .to_batches()
    )
