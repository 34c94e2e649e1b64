"""Pipeline from raw documents to packed training sequences: ``spark-submit corpus_pipeline.py DATA_DIR TARGET``.

Each stage reads the full output of the previous one and is checkpointed as Parquet to shared storage, so losing an
executor recomputes at most part of one stage. Every stage except the last preserves its input columns.

No stage requires ids to be non-null or unique, and each accepts empty input and extra columns. See the operator
docstrings for edge cases; in short, null texts, empty texts and duplicate rows are removed by the end of the
second stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netclock.llm.decontamination import drop_contaminated
from netclock.llm.pii import redact_personal_data
from netclock.llm.plans import pack_documents
from netclock.llm.quality import filter_by_quality
from netclock.llm.simhash import drop_near_duplicates
from netclock.session import build_session, new_scratch_path
from netclock.sources.inputs import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules, weighting each rule by its estimated accuracy."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each group."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    _limit_arrow_batch_size(spark)
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type, and recompute ``n_chars`` if the column exists."""
    length_cols = {
        name: F.length("text").try_cast(dtype)
        for name, dtype in docs.dtypes
        if name.lower() == "n_chars"
    }
    return redact_personal_data(docs).withColumns(length_cols)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per chunk with its ids and position in a sequence."""
    _limit_arrow_batch_size(spark)
    return pack_documents(docs)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at 2 MB instead of Spark's default 64 MB, unless a size is already set.

    The JVM-only stages fill the executor heaps, which leaves little memory for off-heap buffers.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(conf_key, spark.conf.get(conf_key, "2m"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``benchmark``."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.target)
