"""Repair IDs, codes and timestamps in the event log that would split a process history or distort a KPI."""

from __future__ import annotations

import string
from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netclock.definitions import BLOCKED_STATUS, MILESTONES, Milestone
from netclock.functions.time import instant
from netclock.operators.events import distinct_process_ids
from netclock.operators.salting import Lookup
from netclock.sources.schemas import EVENT_LOG_SCHEMA

# Timestamp sent by source systems whose clock is not set.
PLACEHOLDER_TIME = datetime(1970, 1, 1)
# Maps each repairable column to the flag that records whether it was repaired.
REPAIR_FLAGS = {
    "process_id": "id_repaired",
    "event_datetime": "time_repaired",
    "content": "content_repaired",
    "process_status": "status_repaired",
}
IS_REPAIRED = " or ".join(REPAIR_FLAGS.values())


def normalize_text(column: str) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters, leaving other characters unchanged."""
    return F.translate(F.trim(column), string.ascii_lowercase, string.ascii_uppercase)


def normalize_code(column: str, valid_codes: Collection[str]) -> Column:
    """Return the normalized value if it is in ``valid_codes``, otherwise the original value."""
    # Most values are already normalized, and checking with upper() first is much cheaper than translate().
    needs_repair = (F.upper(F.trim(column)) != F.col(column)) & normalize_text(
        column
    ).isin(sorted(valid_codes))
    return F.when(needs_repair, normalize_text(column)).otherwise(F.col(column))


def find_id_corrections(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Map each misspelled ``process_id`` to the ``registered_id`` with the same normalized form, if it is unique."""
    unambiguous_ids = (
        registry.groupBy(normalize_text("process_id").alias("plain"))
        .agg(
            F.count_distinct("process_id").alias("spellings"),
            F.min("process_id").alias("registered_id"),
        )
        .filter("spellings = 1")
    )
    matched_ids = distinct_process_ids(log).join(
        unambiguous_ids, normalize_text("process_id") == F.col("plain")
    )
    return matched_ids.filter("process_id != registered_id").select(
        "process_id", "registered_id"
    )


def repair_rows(
    log: DataFrame, registry: DataFrame, milestones: Sequence[Milestone] = MILESTONES
) -> DataFrame:
    """Return every log row with repairs applied, plus the ``REPAIR_FLAGS`` and the original values as ``old_<column>``.

    IDs are replaced by their registered spelling, and milestone and block codes are normalized. The ingestion time
    replaces an event time that is null, a placeholder, or later than the ingestion time. Repairs are idempotent.
    Only distinct IDs are joined to the registry, so the log itself is not shuffled.
    """
    event_time = F.col("event_datetime")
    ingestion_time = F.col("insert_date")
    is_invalid_time = (
        event_time.isNull()
        | (event_time > ingestion_time)
        | (event_time == instant(PLACEHOLDER_TIME))
    )
    repaired_cols = {
        "process_id": F.coalesce("registered_id", "process_id"),
        "event_datetime": F.coalesce(
            F.when(is_invalid_time, ingestion_time), event_time
        ),
        "content": normalize_code(
            "content", {milestone.content for milestone in milestones}
        ),
        "process_status": normalize_code(
            "process_status", {BLOCKED_STATUS}.union(*[m.statuses for m in milestones])
        ),
    }
    original_cols = {f"old_{name}": F.col(name) for name in repaired_cols}
    flag_cols = [
        F.expr(f"{name} is distinct from old_{name} as {flag}")
        for name, flag in REPAIR_FLAGS.items()
    ]
    joined = Lookup(find_id_corrections(log, registry)).join(
        log.select(*EVENT_LOG_SCHEMA.names), "left"
    )
    return joined.withColumns(original_cols | repaired_cols).select(
        *EVENT_LOG_SCHEMA.names, *flag_cols, *original_cols
    )
