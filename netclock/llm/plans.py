"""Entry points that run each operator on a directory of tables. Each maps ``(spark, data_dir)`` to a compact report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netclock.llm.best_fit import assign_sequences, chunk_documents
from netclock.llm.chat import render_speaker_perspectives
from netclock.llm.decontamination import find_contamination
from netclock.llm.html_examples import generate_example_pages
from netclock.llm.html_text import extract_main_text, label_blocks, train_block_tree
from netclock.llm.language import identify_language, train_language_model
from netclock.llm.packing import SequenceLimits, pack_examples
from netclock.llm.pii import PII_FORMATS, PII_KINDS, find_personal_data
from netclock.llm.quality import score_quality
from netclock.llm.search import build_index, search
from netclock.llm.simhash import find_near_duplicates
from netclock.llm.token_counts import Vocabulary, count_tokens
from netclock.llm.token_store import read_tokens, write_tokens
from netclock.llm.tokenizing import get_tokenizer_path
from netclock.session import new_scratch_path
from netclock.sources.inputs import table_path


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the token count and score of each document's best unigram segmentation, plus its BPE token count."""
    vocabulary = Vocabulary.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    counts = count_tokens(_table(spark, data_dir, "documents"), vocabulary)
    return counts.select("doc_id", "n_tokens", "score", "n_bpe_tokens")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a fifth of the documents excluded from training as ``held_out``."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    predictions = identify_language(
        docs, train_language_model(docs.filter("not held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "code_bits")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, its probability of being high quality, and whether it passes the filter."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = score_quality(_table(spark, data_dir, "documents"))
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(
        _table(spark, data_dir, "documents"), shingle_words=4, radius=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with span counts and a digest of the format matches."""
    by_format, seeded, learned = (
        _filter_spans(F.col("spans"), "source", source)
        for source in ("format", "seed", "pattern")
    )
    return find_personal_data(
        _table(spark, data_dir, "documents"), keep=["doc_id"]
    ).select(
        "doc_id",
        *[
            F.size(_filter_spans(by_format, "kind", fmt.kind))
            .cast("long")
            .alias(f"n_{fmt.kind}")
            for fmt in PII_FORMATS
        ],
        F.sha2(_format_spans(by_format), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        F.size(seeded).cast("long").alias("n_seeded"),
        F.size(learned).cast("long").alias("n_learned"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from each participant's perspective, one row per message, with loss spans."""
    return render_speaker_perspectives(_table(spark, data_dir, "conversations"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents' token ids to a new token store, then read them back and summarize each document."""
    store_path = new_scratch_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_tokens(
        _table(spark, data_dir, "documents"), store_path, tokenizer_path, end_id=0
    )
    return read_tokens(spark, store_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using a decision tree trained on the library's example pages."""
    tree = train_block_tree(label_blocks(generate_example_pages(spark)))
    extracted = extract_main_text(_table(spark, data_dir, "pages"), tree)
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage, with a digest of the matched item ids."""
    contamination = find_contamination(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", item_ids), 256).alias("items_sha256"),
        "contaminated",
    )


def tightly_packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack documents to minimize the number of 4,096-token sequences, splitting only those over that length."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    chunks = chunk_documents(
        _table(spark, data_dir, "documents"), tokenizer_path, end_id=1, capacity=4096
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return assign_sequences(
        chunks.select("doc_id", "piece", "start", "length", checksum), capacity=4096
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 10 documents for each benchmark item, which finds paraphrases as well as verbatim matches."""
    return search(
        build_index(_table(spark, data_dir, "documents")),
        _table(spark, data_dir, "benchmark"),
        top=10,
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences. There are no prompts, so every token contributes to the loss."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    chunks = pack_examples(
        docs,
        tokenizer_path,
        end_id=1,
        limits=SequenceLimits(tokens=2048, segments=64),
        max_padding=16,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _filter_spans(spans: Column, field: str, value: str) -> Column:
    return F.filter(spans, lambda span: span[field] == value)


def _format_spans(spans: Column) -> Column:
    by_kind = F.concat(*[_filter_spans(spans, "kind", kind) for kind in PII_KINDS])
    labels = F.transform(
        by_kind, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.concat_ws(",", labels)
