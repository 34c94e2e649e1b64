"""Detect personally identifiable information (PII) by format and then by context, using built-in Spark functions.

Valid email addresses, IP addresses, card numbers and phone numbers serve as seeds, along with unambiguous access
keys. Patterns are built from their surrounding words and from their shapes, i.e. their spellings with digits
normalized (Collins and Singer, 1999). Every identifier in the corpus is an instance, linked to its patterns in a
bipartite graph. Confidence is propagated through the graph by bootstrapping (Brin, 1998; Agichtein and Gravano, 2000):
a pattern is scored from its instances, and an instance takes the score of its best pattern. For example, the learned
context "call me on" can detect a number in a format no rule covers, and that number's shape and other contexts can
then become patterns too.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count, islice
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netclock.llm.expressions import (
    to_code_points,
    column,
    cut,
    bind_once,
    columns_except,
    text_of,
    with_struct_fields,
)
from netclock.llm.spans import mask_spans, find_matches, replace_spans
from netclock.operators.salting import SaltBuckets, Lookup
from netclock.session import pin

SECRET_KIND = "secret"

_CONTEXT_LENGTH = 48
# Every PII format contains at least one of these characters; plain words contain none.
_TRIGGER_CHAR_PATTERN = "[0-9@_]"
# A space between digit groups. A run of twelve or more digits is treated as a separate number.
_DIGIT_SEPARATOR_PATTERN = r"(?<=[0-9])(?<![0-9]{12})\)? \(?(?=[0-9])(?![0-9]{12})"
# A token is one or more alphanumeric runs joined by punctuation or a digit separator.
_TOKEN_CHAR_PATTERN = r"[\p{L}\p{N}@_]"
_TOKEN_PATTERN = rf"(?:\+(?=[0-9]))?{_TOKEN_CHAR_PATTERN}++(?:(?:[.+/-]|{_DIGIT_SEPARATOR_PATTERN}){_TOKEN_CHAR_PATTERN}++)*+"
_TOKEN_START_PATTERN = rf"(?<!{_TOKEN_CHAR_PATTERN})(?<!{_TOKEN_CHAR_PATTERN}[.+/-])"
_TRIGGER_LOOKAHEAD_PATTERN = rf"(?=\+?(?:\p{{L}}++[.+/-]?)*+{_TRIGGER_CHAR_PATTERN})"
# Published formats for AWS key ids, GitHub, Slack and Stripe tokens, and JSON Web Tokens.
_API_KEY_PATTERNS = (
    r"(?:AKIA|ASIA)[0-9A-Z]{16}",
    r"gh[opsru]_[0-9A-Za-z]{36,}+",
    r"xox[abprs]-[0-9A-Za-z-]{10,}+",
    r"[rs]k_(?:live|test)_[0-9A-Za-z]{16,}+",
    r"eyJ[\w-]++\.eyJ[\w-]++\.[\w-]++",
)
# The assignment preceding a quoted credential in code or config, and the shape of a randomly generated credential.
_KEY_ASSIGNMENT_PATTERN = (
    r"""(?i)(?:api[_-]?key|token|secret|password)["']? *+[=:] *+["']\z"""
)
_RANDOM_TOKEN_PATTERN = r"\A(?=.*[0-9])(?=.*[A-Za-z])[0-9A-Za-z+/]{20,}+\z"


@dataclass(frozen=True)
class PiiFormat:
    """Detection rule for one kind of PII: a regex, a cheaper ``hint`` regex to prefilter on, and a match validator."""

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_valid_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        weighted = F.transform(
            F.split(F.reverse(digits), ""),
            lambda digit, i: digit.cast("int") * (1 + i % 2),
        )
        total = F.aggregate(
            weighted, F.lit(0), lambda acc, n: acc + F.when(n > 9, n - 9).otherwise(n)
        )
        return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(
            False
        )

    return bind_once(_extract_digits(value), passes_luhn)


# Lookbehinds and possessive quantifiers do not change the matches. They keep matching linear-time and prevent stack
# overflows on long runs of characters.
PII_FORMATS = (
    PiiFormat(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    PiiFormat(
        "ip", r"\.[0-9]++\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_valid_ipv4
    ),
    PiiFormat(
        "card",
        r"[0-9](?:[ -]?[0-9]){12}",
        r"[0-9](?:[ -]?[0-9])++",
        _is_valid_card_number,
    ),
    PiiFormat(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)
PII_KINDS = (*(fmt.kind for fmt in PII_FORMATS), SECRET_KIND)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for pattern bootstrapping and identifier extraction.

    A pattern is accepted for a kind when at least ``min_support`` of its distinct instances are labelled with that
    kind and its confidence reaches ``min_confidence``. Its confidence is the sum of those instances' confidences,
    divided by its total instance count plus the smoothing term ``doubt``. Patterns and instances are scored
    alternately until no new instances are found, for at most ``iterations`` rounds.

    Identifiers are alphanumeric runs joined by ``.+/-`` or by a space between digits. They must have at least
    ``min_length`` characters and, unless ``plain_words`` is set, contain a digit, ``@`` or ``_``.
    """

    min_confidence: float = 0.6
    min_support: int = 5
    doubt: float = 2.0
    iterations: int | None = None
    min_length: int = 6
    plain_words: bool = False

    def admitting(self, seeds: DataFrame) -> BootstrapConfig:
        """Return a copy with the identifier constraints relaxed so that every seed ``value`` can be matched.

        Raises ``ValueError`` if a value could never be extracted from a text, such as a multi-word value.
        """
        value = F.col("value")
        unformatted = seeds.dropna(subset="kind").filter(
            (value != "") & ~_matches_format(value, is_valid=True)
        )
        mismatch_flags = [
            F.max(~value.rlike(pattern))
            for pattern in (rf"\A{_TOKEN_PATTERN}\z", _TRIGGER_CHAR_PATTERN)
        ]
        min_length, has_invalid_seed, has_plain_word = unformatted.agg(
            F.min(F.length(value)), *mismatch_flags
        ).first()
        if has_invalid_seed:
            raise ValueError(
                "Every seed must have a known format, or be letters and digits joined by . + / or -"
            )
        min_length = min(self.min_length, min_length or self.min_length)
        return replace(
            self,
            min_length=min_length,
            plain_words=self.plain_words or bool(has_plain_word),
        )

    @property
    def identifier(self) -> str:
        """The regular expression for identifiers of any length."""
        return (
            _TOKEN_START_PATTERN
            + ("" if self.plain_words else _TRIGGER_LOOKAHEAD_PATTERN)
            + _TOKEN_PATTERN
        )


def extract_mentions(
    text: Column, options: BootstrapConfig = BootstrapConfig()
) -> Column:
    """Return an array of all valid format matches in a text and all identifiers outside those matches.

    Each mention has ``start``, ``end``, ``kind`` (null unless it matches a format), the lowercased ``instance``, its
    ``patterns``, and ``is_key``, which flags unambiguous access keys.
    """

    def find_identifiers(masked_text: Column) -> Column:
        matches = find_matches(masked_text, options.identifier)
        return _matches_to_spans(
            F.filter(
                matches, lambda match: F.length(match["value"]) >= options.min_length
            ),
            None,
        )

    def build_mentions(text: Column) -> Column:
        spans = bind_once(
            _find_format_spans(text),
            lambda valid: F.concat(
                valid, bind_once(mask_spans(text, valid), find_identifiers)
            ),
        )
        return bind_once(
            to_code_points(text),
            lambda chars: F.transform(
                spans, lambda span: _with_context_patterns(span, chars)
            ),
        )

    return bind_once(text, build_mentions)


def score_instances(
    mentions: DataFrame,
    seeds: DataFrame | None = None,
    options: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Label instances by bootstrapping from the seeds, returning ``instance``, ``kind``, ``confidence`` and
    ``source`` (``seed`` or ``pattern``).

    ``mentions`` is the exploded output of ``extract_mentions`` and is scanned twice. ``seeds`` supplies additional
    known identifiers of any kind, as ``kind`` and ``value``. An instance's confidence is fixed when it is first found,
    which prevents self-reinforcement. Ties go to the kind whose name sorts last.
    """
    seed_labels = mentions.select(
        "instance",
        F.coalesce("kind", F.when(F.col("is_key"), SECRET_KIND)).alias("kind"),
    )
    if seeds is not None:
        seed_labels = seed_labels.union(seeds.select(F.lower("value"), "kind"))
    seed_labels = _select_most_likely_kind(
        seed_labels.dropna().withColumn("confidence", F.lit(1.0)), "instance"
    )
    labels = pin(seed_labels.withColumn("source", F.lit("seed")))

    edges = pin(
        mentions.select("instance", F.explode("patterns").alias("pattern")).distinct()
    )
    pattern_sizes = (
        edges.groupBy("pattern")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > options.min_support)
    )
    edges = pin(Lookup(pattern_sizes, ["pattern"]).join(edges))
    for _ in islice(count(), options.iterations):
        confidence = F.round(F.sum("confidence") / (F.max("size") + options.doubt), 9)
        accepted_patterns = (
            Lookup(labels, ["instance"], stored=True)
            .join(edges)
            .groupBy("pattern", "kind")
            .agg(confidence.alias("confidence"), F.count("*").alias("support"))
            .filter(
                (F.col("confidence") >= options.min_confidence)
                & (F.col("support") >= options.min_support)
            )
        )
        candidates = _select_most_likely_kind(
            Lookup(
                _select_most_likely_kind(accepted_patterns, "pattern"), ["pattern"]
            ).join(edges),
            "instance",
        )
        new_labels = pin(
            candidates.join(labels, "instance", "left_anti").withColumn(
                "source", F.lit("pattern")
            )
        )
        if not new_labels.count():
            break
        labels = labels.union(new_labels)
    return labels


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    options: BootstrapConfig = BootstrapConfig(),
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Detect PII, returning the ``keep`` columns (all by default) plus ``spans``, an array of ``start``, ``end``,
    ``kind``, ``source`` and ``confidence`` sorted by position.

    Spans with source ``format`` are each format's leftmost matches that pass validation; those of different kinds
    may overlap. The remaining spans are all other mentions of the instances that ``score_instances`` finds in the
    corpus, including access keys as seeds of kind ``secret``. These never overlap another span.

    The corpus is scanned twice: once for rows that may contain an identifier, which are materialized, and once for
    all other rows.

    Null or empty texts have no spans, and long texts are searched in full. Document ids are not used. Duplicate texts
    get the same spans and count once towards a pattern's support. Empty input produces empty output. An existing
    ``spans`` column is overwritten.
    """
    options = options if seeds is None else options.admitting(seeds)
    passthrough_cols = columns_except(
        docs if keep is None else docs.select(*map(column, keep)), ["spans"]
    )
    rows = docs.select(
        F.struct(*passthrough_cols).alias("row"), text_of(text_col).alias("text")
    )
    text = F.col("text")
    is_candidate = bind_once(text, lambda text: _may_have_mentions(text, options))
    row_no = F.monotonically_increasing_id().alias("row_no")
    candidates = pin(
        rows.filter(is_candidate).select(
            "row", row_no, extract_mentions(text, options).alias("mentions")
        )
    )

    mentions = candidates.select("row_no", F.inline("mentions"))
    instances = Lookup(
        score_instances(mentions, seeds, options), ["instance"], stored=True
    )
    instance_spans = (
        instances.join(
            pin(
                mentions.filter("kind is null").select(
                    "row_no", "start", "end", "instance"
                )
            )
        )
        .groupBy("row_no")
        .agg(
            F.collect_list(
                F.struct("start", "end", "kind", "source", "confidence")
            ).alias("further")
        )
    )
    format_spans = F.expr(
        "transform(filter(mentions, m -> m.kind is not null),"
        " m -> struct(m.start, m.end, m.kind, 'format' as source, 1D as confidence))"
    )
    spans = F.sort_array(
        F.concat(format_spans, F.coalesce("further", F.array()))
    ).alias("spans")
    # The join key is unique, so there is no skew and no need for salting.
    joined = Lookup(instance_spans, ["row_no"]).join(
        candidates, "left", SaltBuckets(("row_no",), 0)
    )
    annotated = with_struct_fields(joined, F.struct(spans)).select("row.*", "spans")
    return annotated.union(rows.filter(~is_candidate).select("row.*", F.array()))


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    options: BootstrapConfig = BootstrapConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder for its kind, such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans are merged into one replacement. Texts without spans,
    including nulls, are unchanged.
    """
    rows = docs.select(F.struct("*").alias("row"), column(text_col).alias("text"))
    annotated = find_personal_data(rows, seeds, options, keep=["row"]).withColumn(
        "text", F.col("row")[text_col]
    )
    redacted = bind_once(
        text_of("text"),
        lambda text: replace_spans(
            text,
            F.col("spans"),
            lambda span: F.format_string("[%s]", F.upper(span["kind"])),
        ),
    )
    text = F.when(F.size("spans") > 0, redacted).otherwise(F.col("text"))
    # Let Spark resolve the column name, since its case may differ from the schema's.
    other_cols = docs.drop(column(text_col)).columns
    return annotated.select(
        *[
            (F.col("row")[name] if name in other_cols else text).alias(name)
            for name in docs.columns
        ]
    )


def _may_have_mentions(text: Column, options: BootstrapConfig) -> Column:
    """Return a cheap prefilter for ``extract_mentions`` that has no false negatives."""
    tokens = F.regexp_extract_all(text, F.lit(options.identifier), 0)
    hints = [text.rlike(fmt.hint) for fmt in PII_FORMATS]
    has_match = reduce(
        or_,
        [*hints, F.exists(tokens, lambda token: F.length(token) >= options.min_length)],
    )
    return (
        has_match
        if options.plain_words
        else text.rlike(_TRIGGER_CHAR_PATTERN) & has_match
    )


def _matches_format(value: Column, is_valid: bool) -> Column:
    """Check whether the value fully matches any PII format with a validation result equal to ``is_valid``."""
    conditions = [
        value.rlike(rf"\A(?:{fmt.pattern})\z") & (fmt.is_valid(value) == is_valid)
        for fmt in PII_FORMATS
    ]
    return reduce(or_, conditions)


def _find_format_spans(text: Column) -> Column:
    def find_spans(fmt: PiiFormat) -> Column:
        valid_matches = F.filter(
            find_matches(text, fmt.pattern), lambda match: fmt.is_valid(match["value"])
        )
        return F.when(
            text.rlike(fmt.hint), _matches_to_spans(valid_matches, fmt.kind)
        ).otherwise(F.array())

    return F.when(
        text.rlike(_TRIGGER_CHAR_PATTERN), F.concat(*map(find_spans, PII_FORMATS))
    ).otherwise(F.array())


def _matches_to_spans(matches: Column, kind: str | None) -> Column:
    kind_field = F.lit(kind).cast("string").alias("kind")
    return F.transform(
        matches,
        lambda m: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), kind_field
        ),
    )


def _with_context_patterns(span: Column, chars: Column) -> Column:
    """Annotate a span with its patterns: the previous word, the previous two words, the next two words, one word on
    each side, and the shape of its value."""
    start, end = span["start"], span["end"]
    value = cut(chars, start, end)
    left_context = cut(chars, F.greatest(start - _CONTEXT_LENGTH, F.lit(0)), start)

    def tokenize(context: Column) -> Column:
        return F.regexp_extract_all(F.lower(context), F.lit(r"[\p{L}\p{N}]+"), 0)

    def build_patterns(context_words: Column) -> Column:
        prev_word, second_prev_word = (
            F.try_element_at(context_words["before"], F.lit(n)) for n in (-1, -2)
        )
        next_word, second_next_word = (
            F.try_element_at(context_words["after"], F.lit(n)) for n in (1, 2)
        )
        patterns = F.array(
            F.concat(prev_word, F.lit(" _")),
            F.concat(second_prev_word, F.lit(" "), prev_word, F.lit(" _")),
            F.concat(F.lit("_ "), next_word, F.lit(" "), second_next_word),
            F.concat(prev_word, F.lit(" _ "), next_word),
            bind_once(value, _build_shape_pattern),
        )
        # A pattern is null if any of its context words is missing.
        return F.filter(patterns, lambda pattern: pattern.isNotNull())

    context_words = F.struct(
        tokenize(left_context).alias("before"),
        tokenize(cut(chars, end, end + _CONTEXT_LENGTH)).alias("after"),
    )
    return F.struct(
        *[span[name].alias(name) for name in ("start", "end", "kind")],
        F.lower(value).alias("instance"),
        bind_once(context_words, build_patterns).alias("patterns"),
        _is_secret_key(value, left_context).alias("is_key"),
    )


def _build_shape_pattern(value: Column) -> Column:
    """Return a shape pattern such as ``=emp-0000``, or null if the value matches a format but fails its validation,
    since its shape is then not evidence of PII."""
    shape = F.concat(F.lit("="), F.regexp_replace(F.lower(value), "[0-9]", "0"))
    return F.when(~_matches_format(value, is_valid=False), shape)


def _is_secret_key(value: Column, left_context: Column) -> Column:
    return value.rlike(rf"\A(?:{'|'.join(_API_KEY_PATTERNS)})\z") | (
        value.rlike(_RANDOM_TOKEN_PATTERN) & left_context.rlike(_KEY_ASSIGNMENT_PATTERN)
    )


def _select_most_likely_kind(scored: DataFrame, key: str) -> DataFrame:
    best = scored.groupBy(key).agg(F.max(F.struct("confidence", "kind")).alias("best"))
    return best.select(key, "best.kind", "best.confidence")
