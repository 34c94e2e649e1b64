"""Synthetic texts and helpers for building small test DataFrames."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netclock.sources.schemas import LONG, TEXT, build_schema
from tests.building import table

DOCUMENTS_SCHEMA = build_schema(doc_id=LONG, text=TEXT)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "trailing space ",
    "  Leading  and   doubled\n\nspaces \n x",
    "It's 12.5%, isn't it?! We'll see...",
    "\ufeffa byte order mark, a no-break\u00a0 \u00a0space, an em\u2003 space and a next\x85line",
    "Ünïcödé ΟΔΟΣ İstanbul e\u0301 \u0301 日本語 テキスト 🙂🙂 x🙂",
    "nul\x00inside and a unit\x1f separator",
    "<|endoftext|> ^ a^ ^b ^^ ^",
)


def generate_prose(seed: int, word_count: int) -> str:
    """Generate deterministic sentences that mix synthetic words with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(("the", "of", "and", "to", "in", "with"))
        return "".join(
            rng.choices(
                "ba con del fi gor hu lem no ra st".split(), k=rng.randint(2, 4)
            )
        )

    words = [generate_word() for _ in range(word_count)]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, word_count, 9)
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with the given IDs, or with sequential IDs starting at 0."""
    return table(
        spark, DOCUMENTS_SCHEMA, enumerate(texts) if ids is None else zip(ids, texts)
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that a transformation must tolerate: the given names, a map, and colliding or dotted names."""
    extra_columns = dict.fromkeys(
        (*names, "row", "lane", "count", "_digest", "with.dot"), F.lit("clutter")
    )
    return df.withColumns(
        extra_columns | {"a_map": F.create_map(F.lit("key"), F.lit(1))}
    )


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
