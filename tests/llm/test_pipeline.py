"""Test that the packed sequences reflect every pipeline stage. The texts and email address are synthetic."""

from __future__ import annotations

import re

import numpy as np
import pytest

import corpus_pipeline
from netclock.llm import plans
from netclock.sources.schemas import LONG, TEXT, build_schema
from tests.building import collect_sorted_rows, table, write_table
from tests.llm.test_tokenizing import reference_token_ids
from tests.llm.texts import generate_prose, with_extra_columns
from tests.measuring import count_shuffled_rows

DOCUMENTS_SCHEMA = build_schema(
    doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG
)
ITEM = generate_prose(1, 20)
LONG_TEXT = generate_prose(2, 20_000)
LETTER = generate_prose(3, 60)
UNNAMED = generate_prose(6, 60)
DOCUMENT_ROWS = [
    (1, LONG_TEXT),
    (1, LONG_TEXT),
    (2, f"{LONG_TEXT} Nearly."),
    (3, f"{generate_prose(4, 40)} {ITEM}"),
    (4, f"{LETTER} kim@example.com"),
    (5, generate_prose(5, 60).upper().replace(" ", "!! ")),
    (6, None),
    (7, ""),
    (None, UNNAMED),
]


@pytest.fixture
def data_dir(tmp_path):
    write_table(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, DOCUMENT_ROWS)
    write_table(
        tmp_path / "benchmark.parquet",
        build_schema(item_id=LONG, text=TEXT),
        [(1, ITEM)],
    )
    return str(tmp_path)


def test_packs_only_filtered_deduplicated_redacted_documents(spark, data_dir):
    token_ids_by_doc = {}
    for doc_id, _, ids in collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "start", "ids"
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4"))
    expected_texts = {None: UNNAMED, 1: LONG_TEXT, 4: f"{LETTER} [EMAIL]"}
    assert token_ids_by_doc == {
        doc_id: [*reference_token_ids("word_bpe_49k.json", text), 1]
        for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, 1, 1, 2, 3, 4]),
        ("simhash_near_dedup", [None, 1, 3, 4, 5, 6]),
        ("benchmark_decontamination", [None, 1, 1, 2, 4, 5, 6, 7]),
        ("pii", [None, 1, 1, 2, 3, 4, 5, 6, 7]),
    ],
)
def test_each_stage_accepts_raw_rows_and_preserves_schema(spark, data_dir, name, kept):
    docs_df = with_extra_columns(
        table(spark, DOCUMENTS_SCHEMA, DOCUMENT_ROWS),
        "kept",
        "fingerprint",
        "contaminated",
        "spans",
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    assert (
        result_df.dtypes == docs_df.dtypes
        and [doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")] == kept
    )


def test_pack_accepts_raw_rows_and_redact_adds_no_columns(spark, data_dir):
    docs_df = with_extra_columns(
        table(spark, DOCUMENTS_SCHEMA, DOCUMENT_ROWS), "ids", "length"
    ).withColumnRenamed("text", "Text")
    first_chunks_df = corpus_pipeline.pack(spark, docs_df, data_dir).where("start = 0")
    assert [doc_id for (doc_id,) in collect_sorted_rows(first_chunks_df, "doc_id")] == [
        None,
        1,
        *range(1, 8),
    ]
    letter_df = docs_df.where("doc_id = 4")
    redacted_text = f"{LETTER} [EMAIL]"
    assert collect_sorted_rows(
        corpus_pipeline.redact(spark, letter_df.select("Text"), data_dir)
    ) == [(redacted_text,)]
    assert collect_sorted_rows(
        corpus_pipeline.redact(spark, letter_df, data_dir), "Text", "n_chars"
    ) == [(redacted_text, len(redacted_text))]


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.filter_quality, corpus_pipeline.deduplicate]
)
def test_filter_checkpoints_no_text_and_shuffle_size_scales_with_dropped_rows(
    spark, medium_dir, stage, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1KB")
    docs_df = session.read.parquet(f"{medium_dir}/documents.parquet")
    checkpointed_schemas = []
    original_checkpoint = type(docs_df).checkpoint
    monkeypatch.setattr(
        type(docs_df),
        "checkpoint",
        lambda df: checkpointed_schemas.append(df.schema) or original_checkpoint(df),
    )
    filtered_df = stage(session, docs_df, medium_dir)
    assert checkpointed_schemas and not any(
        "string" in schema.simpleString() for schema in checkpointed_schemas
    )
    session.conf.set("spark.sql.adaptive.enabled", False)
    assert (
        0
        < max(count_shuffled_rows(filtered_df))
        < 1.5 * (docs_df.count() - filtered_df.count())
        < docs_df.count() / 3
    )


def test_empty_corpus_returns_no_rows(spark, data_dir, tmp_path):
    write_table(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []


@pytest.mark.parametrize(
    "plan", [plans.document_quality, plans.personal_data, plans.chat_perspectives]
)
def test_quality_pii_and_chat_plans_run_no_python_on_executors(
    spark, small_dir, plan, capsys, monkeypatch
):
    # Disable checkpointing so that the full lineage appears in a single query plan.
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df: df)
    plan(spark, small_dir).explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
