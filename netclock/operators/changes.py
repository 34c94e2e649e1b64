"""Merging of a change data capture (CDC) feed of inserts (I), updates (U) and deletes (D) into the event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netclock.operators.salting import Lookup
from netclock.sources.schemas import EVENT_LOG_SCHEMA

# Merge key that matches a change to its event.
EVENT_KEY = ("process_id", "event_datetime", "content")


def change_rejection_reason() -> Column:
    """Return the reason a change is rejected, or null if it is valid."""
    return F.expr(
        f"case when {' or '.join(f'{column} is null' for column in EVENT_KEY)} then 'incomplete_key'"
        " when (change_type in ('I', 'U', 'D')) is not true then 'unknown_type' end"
    )


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that have no rejection reason."""
    return changes.filter(change_rejection_reason().isNull())


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per event key, breaking ties by the highest ``change_id``."""
    latest_change = F.max(
        F.struct("changed_at", "change_id", "change_type", "process_status")
    ).alias("final")
    return (
        filter_valid_changes(changes)
        .groupBy(*EVENT_KEY)
        .agg(latest_change)
        .selectExpr(
            *EVENT_KEY,
            "final.change_type",
            "final.process_status as new_status",
            "final.changed_at",
        )
    )


def apply_changes(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the log with the changes merged in. The operation is idempotent.

    A delete removes every row with its event key. Inserts and updates are both upserts: they set the
    status and update date of the matching rows, or insert one row if none match.
    """
    latest_changes = Lookup(get_latest_changes(changes), EVENT_KEY)
    candidate_df, unchanged_df = latest_changes.split(
        log.select(*EVENT_LOG_SCHEMA.names)
    )
    updated_df = (
        latest_changes.join(candidate_df, "left")
        .filter("change_type is distinct from 'D'")
        .withColumns(
            {
                "process_status": F.expr(
                    "if(change_type is null, process_status, new_status)"
                ),
                "update_date": F.expr(
                    "if(change_type is null, update_date, changed_at)"
                ),
            }
        )
    )
    existing_keys = latest_changes.matching(candidate_df.select(*EVENT_KEY)).distinct()
    inserted_df = (
        latest_changes.table.filter("change_type != 'D'")
        .join(existing_keys, list(EVENT_KEY), "left_anti")
        .selectExpr(
            *EVENT_KEY,
            "new_status as process_status",
            "changed_at as update_date",
            "changed_at as insert_date",
        )
    )
    return unchanged_df.unionByName(
        updated_df.select(*EVENT_LOG_SCHEMA.names)
    ).unionByName(inserted_df)
