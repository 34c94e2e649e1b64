"""Test the matching automaton against brute-force n-gram lookup. All benchmark items are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from netclock.llm import plans
from netclock.llm.decontamination import drop_contaminated, find_contamination
from netclock.sources.schemas import LONG, TEXT, build_schema
from tests.building import collect_sorted_rows, table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_parquet_rows,
    with_extra_columns,
)


def words_of(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def reference_overlaps(texts, items, ngram_size: int = 10) -> list[tuple]:
    ngram_index = {}
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for start in range(max(1, len(words) - ngram_size + 1) if words else 0):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    results, lengths = [], set(map(len, ngram_index))
    for words in map(words_of, texts):
        matches = [
            (start, n)
            for n in lengths
            for start in range(len(words) - n + 1)
            if words[start : start + n] in ngram_index
        ]
        matched_ids = {
            item_id
            for start, n in matches
            for item_id in ngram_index[words[start : start + n]]
        } - {None}
        results.append(
            (
                len(words),
                len({start + offset for start, n in matches for offset in range(n)}),
                sorted(matched_ids),
            )
        )
    return results


def benchmark(spark, rows):
    return table(spark, build_schema(item_id=LONG, text=TEXT, answer=TEXT), rows)


def test_plan_reports_all_overlaps(spark, medium_dir):
    docs = read_parquet_rows(medium_dir, "documents")
    items = [row.values() for row in read_parquet_rows(medium_dir, "benchmark")]
    expected = []
    for doc, (n_words, n_hit, matched_ids) in zip(
        docs, reference_overlaps([doc["text"] for doc in docs], items)
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        expected.append(
            (doc["doc_id"], n_words, n_hit, len(matched_ids), digest, n_hit > 0)
        )
    assert collect_sorted_rows(plans.benchmark_overlap(spark, medium_dir)) == sorted(
        expected
    ) and any(row[-1] for row in expected)


@pytest.mark.parametrize("window_words", [1, 4, 7])
def test_handles_overlapping_ngrams_and_edge_case_rows(spark, window_words):
    rng = random.Random(0)

    def random_text(max_words: int) -> str:
        return "".join(
            rng.choices(
                ["a ", "B, ", "ab\n", "é ", "É-", "7_", "c "],
                k=rng.randint(3, max_words),
            )
        )

    items = [
        *enumerate(random_text(8) for _ in range(12)),
        (3, "x🙂"),
        (3, "x🙂"),
        (None, "leading"),
        (20, None),
        (21, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(40) for _ in range(150)),
        "a",
        random_text(100_000),
    ]
    docs_df = with_extra_columns(documents(spark, texts), "n_hit", "spans", "_found")
    result_df = find_contamination(docs_df, benchmark(spark, items), window_words)
    rows = collect_sorted_rows(result_df, "doc_id", "n_words", "n_hit", "item_ids")
    assert [row[1:] for row in rows] == reference_overlaps(texts, items, window_words)


def test_large_benchmark_scans_documents_once_and_enforces_max_bytes(spark):
    rng = random.Random(0)
    vocabulary = generate_prose(0, 5_000).split()
    items = [(n, " ".join(rng.choices(vocabulary, k=32))) for n in range(20_000)]
    texts = [
        f"{generate_prose(n, 200)} {items[n * 400][1][n * 6 :]} {generate_prose(n, 200)}"
        for n in range(50)
    ]
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda text: rows_read.add(1) or text).asNondeterministic()
    docs_df = documents(spark, texts).withColumn("text", counting_udf("text"))
    rows = collect_sorted_rows(
        find_contamination(docs_df, benchmark(spark, items)),
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
    )
    assert [row[1:] for row in rows] == reference_overlaps(
        texts, items
    ) and rows_read.value == len(texts)
    with pytest.raises(ValueError, match="Raise max_bytes"):
        find_contamination(docs_df, benchmark(spark, items), max_bytes=64 << 20)


def test_span_offsets_refer_to_original_text(spark):
    text = "🙂 ...WHAT is—not this. What  is, the café?? Forty-two! fortytwo"
    items_df = benchmark(spark, [(5, "what is the café", "forty two")])
    row = find_contamination(
        documents(spark, [text]), items_df, 3, item_text_cols=["text", "answer"]
    ).first()
    assert [text[start:end] for start, end in row.spans] == [
        "What  is, the café?? Forty-two"
    ]
    assert (row.n_words, row.n_hit, row.item_ids, row.word_spans) == (
        11,
        6,
        [5],
        [(4, 10)],
    )


def test_drops_only_contaminated_rows(spark):
    item_text = generate_prose(1, 30)
    clean_text = generate_prose(2, 30)
    nine_words, ten_words = (
        " ".join(item_text.split()[5:][:count]) for count in (9, 10)
    )
    texts = [
        None,
        "",
        clean_text,
        clean_text,
        f"{clean_text} {nine_words}",
        f"{clean_text} {ten_words.upper()}",
        item_text,
    ]
    docs_df = with_extra_columns(
        documents(spark, texts, [0, 1, None, None, 4, 4, 6]), "contaminated"
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, item_text)]))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, clean_text),
        (None, clean_text),
        (0, None),
        (1, ""),
        (4, texts[4]),
    ]


def test_handles_empty_input(spark):
    assert (
        drop_contaminated(documents(spark, ["kept"]), benchmark(spark, [])).count() == 1
    )
    assert (
        drop_contaminated(
            documents(spark, []), benchmark(spark, [(1, "item")])
        ).collect()
        == []
    )
