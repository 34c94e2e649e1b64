"""Test format-based PII detection against Python's regular expressions, and context-based PII discovery.

All addresses, numbers, keys and other identifiers are synthetic.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

import pytest

from netclock.llm import plans
from netclock.llm.pii import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
    score_instances,
)
from netclock.sources.schemas import TEXT, build_schema
from tests.building import collect_sorted_rows, table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    read_parquet_rows,
    with_extra_columns,
)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PHONE_TEXTS = [f"Please ring +1 555 010 01{n:02d} today" for n in range(40)]


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str | None) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def collect_learned_pii(spark, texts, **options) -> set[tuple]:
    rows = find_personal_data(documents(spark, texts), **options).collect()
    return {
        (s.kind, row.text[s.start : s.end])
        for row in rows
        for s in row.spans
        if s.source != "format"
    }


def reference_bootstrap(
    edges: set[tuple], seeds: dict[str, str], options: BootstrapConfig
) -> dict[str, tuple]:
    known, instances_by_pattern = {
        instance: (1.0, kind) for instance, kind in seeds.items()
    }, defaultdict(list)
    for instance, pattern in edges:
        instances_by_pattern[pattern].append(instance)
    while True:
        candidates = defaultdict(list)
        for instances, kind in product(
            instances_by_pattern.values(), set(seeds.values())
        ):
            support = [
                known[instance][0]
                for instance in instances
                if known.get(instance, (0, None))[1] == kind
            ]
            confidence = round(sum(support) / (len(instances) + options.doubt), 9)
            if (
                len(support) >= options.min_support
                and confidence >= options.min_confidence
            ):
                for instance in set(instances) - set(known):
                    candidates[instance].append((confidence, kind))
        if not candidates:
            return known
        known |= {
            instance: max(scored_kinds) for instance, scored_kinds in candidates.items()
        }


def test_plan_reports_all_pii_formats(spark, medium_dir):
    rows_by_id = {
        row.doc_id: row for row in plans.personal_data(spark, medium_dir).collect()
    }
    docs = read_parquet_rows(medium_dir, "documents")
    assert (
        len(rows_by_id) == len(docs)
        and sum(row.n_email for row in rows_by_id.values()) > 0
    )
    for doc in docs:
        row, spans = rows_by_id[doc["doc_id"]], reference_spans(doc["text"])
        labels = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in PII_PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert [label for label in row.spans.split(",") if label in labels] == labels
        assert row.spans.count(":") == 2 * (len(labels) + row.n_seeded + row.n_learned)
        assert row.n_seeded >= row.spans.count("secret")


def test_format_spans_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    parts = [
        "a@b.c",
        "_",
        "@",
        ".",
        "1.2.3.4",
        "256",
        "0",
        "007",
        " ",
        "-",
        "+1",
        "(555)",
        "4" + "1" * 15,
        "🙂",
        "x",
    ]
    texts = [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "4111 1111-1111 1111", "+4222222222222"]
    texts += ["1.2.3.00000000000004 1.2.3.99999999999"]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(500)]
    rows = find_personal_data(
        with_extra_columns(documents(spark, texts), "spans", "mentions", "kind")
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.source == "format"
        ]
        assert sorted(spans) == sorted(reference_spans(row.text)), row.text


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "x@y" + ".z" * 100_000,
        "é 10.0.0.1 " * 10_000,
    ]
    result_df = find_personal_data(documents(spark, texts)).selectExpr(
        "doc_id", "size(spans) n", "array_max(spans.end) e"
    )
    assert collect_sorted_rows(result_df) == [
        (0, 0, None),
        (1, 0, None),
        (2, 1, 200_003),
        (3, 10_000, 109_999),
    ]


def test_bootstrapping_learns_new_identifiers_and_patterns_each_iteration(any_spark):
    local_numbers = [f"555-02{n:02d}" for n in range(12)]
    texts = (
        PHONE_TEXTS
        + [f"Please ring {number} soon" for number in local_numbers]
        + [f"Fax: {number}" for number in local_numbers]
    )
    texts += [
        "Fax: 555/0300",
        "Order 555-0400 shipped",
        "Please ring tomorrow",
        "555-0200 is mine",
    ]
    options = {"min_confidence": 0.55, "min_support": 5}
    first_iteration = {("phone", number) for number in local_numbers}
    assert collect_learned_pii(
        any_spark, texts, options=BootstrapConfig(iterations=2, **options)
    ) == first_iteration | {("phone", "555/0300")}
    assert (
        collect_learned_pii(
            any_spark, texts, options=BootstrapConfig(iterations=1, **options)
        )
        == first_iteration
    )


def test_scoring_converges_to_reference_result(spark):
    rng = random.Random(0)
    options = BootstrapConfig(min_confidence=0.2, min_support=3, doubt=0.5)
    seeds = {f"r{n}": "ab"[n % 2] for n in range(16)} | {f"c{n}": "a" for n in range(4)}
    edges = {(f"r{rng.randrange(60)}", f"random {n % 25}") for n in range(220)}
    # Each pattern in this chain discovers one instance, which the next pattern needs to reach min_support.
    edges |= {
        (f"c{n}", f"chain {link}")
        for link in range(6)
        for n in (0, 1, link + 3, link + 4)
    }
    rows = [
        (instance, seeds.get(instance), False, [pattern]) for instance, pattern in edges
    ]
    mentions_df = spark.createDataFrame(
        rows * 2, "instance string, kind string, is_key boolean, patterns array<string>"
    )
    actual = score_instances(mentions_df, options=options).collect()
    expected = reference_bootstrap(
        edges, {instance: kind for instance, kind, *_ in rows if kind}, options
    )
    assert {
        row.instance: (pytest.approx(row.confidence), row.kind) for row in actual
    } == expected and "c9" in expected
    assert all((row.source == "seed") == (row.instance in seeds) for row in actual)


def test_detects_short_or_plain_seeds_and_rejects_unmatchable_seeds(spark):
    valid_seeds = {
        ("room", "B7"),
        ("login", "kimlee"),
        ("path", "a/" * 50 + "x9"),
        ("email", "50%@example.com"),
    }
    seeds_df = table(
        spark,
        build_schema(kind=TEXT, value=TEXT),
        [*valid_seeds, ("room", ""), (None, "two words")],
    )
    texts = [
        f"Ask about {value}, not about B8 or kimleeds." for _, value in valid_seeds
    ]
    assert collect_learned_pii(spark, texts, seeds=seeds_df) == {
        seed for seed in valid_seeds if seed[0] != "email"
    }
    with pytest.raises(ValueError, match="Every seed"):
        collect_learned_pii(
            spark,
            texts,
            seeds=table(
                spark, build_schema(kind=TEXT, value=TEXT), [("name", "Kim Lee")]
            ),
        )


def test_ignores_low_confidence_patterns_and_duplicate_support(spark):
    mixed_texts = [f"See +1 555 010 01{n:02d}" for n in range(6)] + [
        f"See ref-90{n:02d}" for n in range(10)
    ]
    assert (
        collect_learned_pii(
            spark, mixed_texts + ["Dial +1 555 010 0199"] * 50 + ["Dial 555-0123"]
        )
        == set()
    )


def test_custom_seeds_add_new_pii_kinds(spark):
    badges = {("badge", f"EMP-00{n}") for n in range(8)}
    seeds_df = table(
        spark, build_schema(kind=TEXT, value=TEXT), [*badges, ("badge", None)]
    )
    texts = [f"Staff badge EMP-00{n}." for n in range(8)] + [
        "Staff badge Q7-XY-22.",
        "Room Q8-XY-22.",
    ]
    assert collect_learned_pii(spark, texts, seeds=seeds_df) == badges | {
        ("badge", "Q7-XY-22")
    }


def test_recognized_secrets_bootstrap_secrets_of_unknown_format(spark):
    keys = [hashlib.sha1(bytes([n])).hexdigest() for n in range(8)]
    prefixed_key = "ghp_" + "made0up" * 6
    checksum = hashlib.sha1(b"a file").hexdigest()
    texts = [f'token = "{key}"' for key in keys] + [
        f"Pasted {keys[0]} by mistake",
        f"Use {prefixed_key}.",
    ]
    texts += ["My token: kq7-zz19", f'checksum = "{checksum}"', 'token = "placeholder"']
    assert collect_learned_pii(spark, texts) == {
        ("secret", key) for key in [*keys, prefixed_key, "kq7-zz19"]
    }


def test_shape_pattern_detects_identifiers_without_context(spark):
    badges = {("badge", f"EMP-00{n}") for n in range(8)}
    texts = [value for _, value in badges] + ["emp-731", "EMP-7310", "ROOM-731"]
    actual = collect_learned_pii(
        spark, texts, seeds=table(spark, build_schema(kind=TEXT, value=TEXT), badges)
    )
    assert actual == badges | {("badge", "emp-731")}


def test_detects_phone_when_adjacent_number_breaks_format_match(spark):
    texts = [
        *PHONE_TEXTS,
        "🙂 +1 555 010 0777 192.0.2.144",
        "+1 555 010 0888 1234567890123456",
    ]
    assert not any(
        kind == "phone" for text in texts[-2:] for kind, *_ in reference_spans(text)
    )
    assert collect_learned_pii(spark, texts) == {
        ("phone", "+1 555 010 0777"),
        ("phone", "+1 555 010 0888"),
    }


def test_shape_pattern_does_not_override_failed_validation(spark):
    assert (
        collect_learned_pii(
            spark, [f"192.0.2.1{n:02d}" for n in range(40)] + ["192.0.2.999"]
        )
        == set()
    )


def test_redaction_changes_only_pii_spans(spark):
    cases = {
        None: None,
        "": "",
        "Nothing here, in version 4.0.": "Nothing here, in version 4.0.",
        "🙂 ann@example.com, 192.0.2.1 and 4111 1111 1111 1111": "🙂 [EMAIL], [IP] and [CARD]",
        "bo@192.0.2.1!": "[EMAIL]!",
        "Please ring 555 0123 now": "Please ring [PHONE] now",
    }
    docs_df = with_extra_columns(
        documents(spark, [*cases, *cases, *PHONE_TEXTS], [*range(6)] * 2 + [None] * 40),
        "spans",
    )
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [(None, "Please ring [PHONE] today")] * 40 + [
        row for row in enumerate(cases.values()) for _ in range(2)
    ]
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "spans") == [
        (*row, "clutter") for row in expected
    ]


@pytest.mark.parametrize(
    ("name", "text_col"),
    [("Text", "text"), ("the.body", "THE.BODY"), ("spans", "spans")],
)
def test_redacts_text_column_regardless_of_name_or_case(spark, name, text_col):
    docs_df = documents(spark, ["mail ann@example.com now"]).toDF("doc_id", name)
    redacted_df = redact_personal_data(docs_df, text_col=text_col)
    assert redacted_df.columns == docs_df.columns and redacted_df.collect() == [
        (0, "mail [EMAIL] now")
    ]


def test_empty_input_returns_no_rows(spark):
    assert redact_personal_data(documents(spark, [])).collect() == []
