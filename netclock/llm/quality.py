"""Quality filtering with weak supervision, using built-in Spark functions.

Each rule is a labeling function that votes positive, votes negative or abstains. No ground-truth labels are needed:
rule accuracies are estimated from their agreement across the corpus using expectation-maximisation (Dawid and Skene,
1979; Ratner et al., 2016). Texts are filtered on their probability of being high quality, so a single weak negative
vote does not remove a text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netclock.llm.expressions import (
    column,
    bind_once,
    text_of,
    unique_column_name,
    with_struct_fields,
)
from netclock.operators.salting import SaltBuckets, Lookup
from netclock.session import pin

# Only the distinct vote combinations are collected to the driver, and there are at most 3 ** MAX_RULES of them.
MAX_RULES = 12
WINDOW_WORDS = 5
BASELINE_FAILURE_CONDITION = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *(
        "the",
        "of",
        "and",
        "to",
        "in",
        "a",
        "is",
        "that",
        "it",
        "for",
        "with",
        "was",
        "on",
        "as",
        "be",
    ),
    *(
        "der",
        "die",
        "das",
        "und",
        "den",
        "von",
        "zu",
        "mit",
        "ist",
        "nicht",
        "ein",
        "auf",
        "sich",
    ),
    *(
        "le",
        "la",
        "les",
        "de",
        "des",
        "du",
        "et",
        "un",
        "une",
        "est",
        "dans",
        "que",
        "qui",
        "pour",
    ),
    *("el", "los", "las", "y", "en", "se", "del", "por", "con", "para", "una", "al"),
)

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_ALPHANUMERIC_CHARS = r"\p{L}\p{M}\p{N}"
# Matches a word, number or address, optionally in brackets or quotes and followed by one punctuation mark.
_PLAIN_WORD_PATTERN = rf"""(?<![^{_WHITESPACE_CHARS}])[("+]?[{_ALPHANUMERIC_CHARS}][{_ALPHANUMERIC_CHARS}'’.@-]*+[)"]?[.,;:!?]?(?![^{_WHITESPACE_CHARS}])"""


@dataclass(frozen=True)
class QualityRule:
    """A labeling function defined by two SQL predicates over the quality metrics. ``bad`` overrides ``good``."""

    name: str
    bad: str
    good: str = "false"

    @property
    def vote(self) -> Column:
        """The rule's vote: 1 for positive, -1 for negative, 0 to abstain."""
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


QUALITY_RULES = (
    QualityRule("length", bad="n_words < 10"),
    QualityRule(
        "word_length", bad="word_chars < 3 * n_words or word_chars > 12 * n_words"
    ),
    QualityRule("symbols", bad="n_symbols > 0.1 * n_words"),
    QualityRule(
        "alphanumeric",
        bad="n_alphanumeric < 0.75 * word_chars",
        good="n_alphanumeric > 0.93 * word_chars",
    ),
    QualityRule("capitals", bad="n_capitals > 0.4 * n_alphanumeric"),
    QualityRule("exclamations", bad="n_exclamations > 0.2 * n_words"),
    QualityRule(
        "plain_words",
        bad="n_plain_words < 0.6 * n_words",
        good="n_plain_words > 0.85 * n_words",
    ),
    QualityRule(
        "stop_words",
        bad="n_words >= 30 and n_stop_words < 0.04 * n_words",
        good="n_stop_words > 0.15 * n_words",
    ),
    QualityRule("sentences", bad="n_words >= 50 and n_sentence_ends = 0"),
    QualityRule("duplicate_lines", bad="n_dup_lines > 0.3 * n_lines"),
    QualityRule("repetition", bad="n_repeat_words > 0.2 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model: the prior probability that a text is high quality, and the accuracy of each rule."""

    rules: tuple[QualityRule, ...]
    prior: float
    accuracies: tuple[float, ...]

    def judge(self, metrics_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``votes``, the ``quality`` probability and the ``kept`` flag to the output of ``with_quality_metrics``."""
        weighted_votes = [
            rule.vote * float(_logit(accuracy))
            for rule, accuracy in zip(self.rules, self.accuracies)
        ]
        quality = 1 / (
            1 + F.exp(-sum(weighted_votes, F.lit(float(_logit(self.prior)))))
        )
        votes = F.struct(*[rule.vote.alias(rule.name) for rule in self.rules])
        passes_filter = ~F.col("base_failed") & (quality >= threshold)
        return metrics_df.withColumns(
            {"kept": passes_filter, "quality": quality, "votes": votes}
        )


def with_quality_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the metric columns used by the quality rules. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by repeated 5-grams.
    ``base_failed`` flags texts that are too short or repetitive to keep, regardless of the rule votes.
    """
    metrics_df = with_struct_fields(
        docs, bind_once(text_of(text_col), _compute_text_metrics)
    )
    return metrics_df.withColumn("base_failed", F.expr(BASELINE_FAILURE_CONDITION))


def fit_label_model(
    metrics_df: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    *,
    prior_accuracy: float = 0.8,
    pseudo_count: float = 10.0,
) -> LabelModel:
    """Estimate rule accuracies from the full output of ``with_quality_metrics``.

    Spark counts the texts per vote combination, which is a sufficient statistic for the fit. Texts flagged
    ``base_failed`` are treated as known negatives. Each rule is smoothed with ``pseudo_count`` votes at
    ``prior_accuracy``, so a rule that always abstains keeps that accuracy. Accuracies are clamped to at least 0.5.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"There must be between 1 and {MAX_RULES} rules.")
    vote_counts_df = metrics_df.groupBy(
        "base_failed", *[rule.vote.alias(f"vote_{i}") for i, rule in enumerate(rules)]
    ).count()
    vote_counts = np.array(sorted(vote_counts_df.collect()), float).reshape(
        -1, len(rules) + 2
    )
    passes_baseline = 1 - vote_counts[:, 0]
    votes = vote_counts[:, 1:-1]
    doc_counts = vote_counts[:, -1]

    prior = 0.5
    accuracies = np.full(len(rules), prior_accuracy)
    while True:
        expected_good = (
            doc_counts
            * passes_baseline
            / (1 + np.exp(-_logit(prior) - votes @ _logit(accuracies)))
        )
        correct_votes = (
            expected_good @ (votes > 0)
            + (doc_counts - expected_good) @ (votes < 0)
            + pseudo_count * prior_accuracy
        )
        previous_params = np.append(accuracies, prior)
        accuracies = np.maximum(
            0.5, correct_votes / (doc_counts @ (votes != 0) + pseudo_count)
        )
        prior = (expected_good.sum() + 1) / (doc_counts.sum() + 2)
        if np.allclose(
            np.append(accuracies, prior), previous_params, rtol=0, atol=1e-9
        ):
            return LabelModel(tuple(rules), float(prior), tuple(accuracies.tolist()))


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per input row with ``doc_id``, the quality metrics of its full text, and the predictions of
    a label model fitted on all rows. The texts are scanned once.

    Null or empty texts have no words and are rejected. ``threshold`` is inclusive. Null ids are preserved, duplicate
    rows are each counted and returned, other columns are ignored, and empty input gives empty output.
    """
    texts_df = docs.select(
        column(id_col).alias("doc_id"), column(text_col).alias("text")
    )
    metrics_df = pin(with_quality_metrics(texts_df).drop("text"))
    return fit_label_model(metrics_df, rules).judge(metrics_df, threshold)


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the input rows that ``score_quality`` marks as ``kept``, unchanged.

    Only the text digests and their metrics are materialised. Rejected digests are removed with an anti join that
    shuffles little more than the dropped rows. If there are too many for that, the metrics are recomputed instead.
    """
    digest_col = unique_column_name(docs, "_digest")
    keyed_df = with_struct_fields(
        docs, F.struct(F.unhex(F.sha2(text_of(text_col), 256)).alias(digest_col))
    )
    metrics_df = pin(
        with_quality_metrics(
            keyed_df.select(digest_col, column(text_col).alias("text"))
        ).drop("text")
    )
    model = fit_label_model(metrics_df, rules)
    rejected_lookup = Lookup(
        model.judge(metrics_df, threshold)
        .filter("not kept")
        .select(digest_col)
        .distinct(),
        [digest_col],
    )
    if rejected_lookup.spares_others:
        return rejected_lookup.join(
            keyed_df, "left_anti", SaltBuckets.of(metrics_df, [digest_col])
        ).drop(digest_col)
    nested_df = docs.select(F.struct("*").alias("row"), column(text_col).alias("text"))
    return (
        model.judge(with_quality_metrics(nested_df), threshold)
        .filter("kept")
        .select("row.*")
    )


def _compute_text_metrics(text: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_metrics(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        word_chars = F.length(F.concat_ws("", words))
        metrics = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_alphanumeric": word_chars
            - count_matches(f"[^{_ALPHANUMERIC_CHARS}{_WHITESPACE_CHARS}]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_exclamations": F.octet_length(text)
            - F.octet_length(F.replace(text, F.lit("!"))),
            "n_sentence_ends": count_matches("[.!?。]"),
            "n_plain_words": count_matches(_PLAIN_WORD_PATTERN),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(*STOP_WORDS))
            ),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in metrics.items()]
        )

    words = F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]+"), "")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return bind_once(
        F.struct(words.alias("words"), lines.alias("lines")), build_metrics
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Short-circuits to 0 when all n-gram hashes are distinct."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + i] for i in range(WINDOW_WORDS)]

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def equals_neighbour(ngram: Column, i: Column) -> Column:
            return ngram["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, equals_neighbour)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        increments = F.transform(
            repeated_starts,
            lambda start, i: F.least(
                start - F.get(repeated_starts, i - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes,
            lambda ngram_hash, start: F.struct(
                ngram_hash.alias("hash"),
                F.concat_ws(" ", *get_ngram(start)).alias("window"),
                start.alias("start"),
            ),
        )
        exact_count = bind_once(
            bind_once(F.sort_array(ngrams), find_repeated_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), exact_count
        ).otherwise(0)

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    return F.when(
        F.size(words) > WINDOW_WORDS, bind_once(hashes, count_from_hashes)
    ).otherwise(0)


def _logit(probability: float | np.ndarray) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)
