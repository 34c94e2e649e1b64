"""Collapse the full snapshots appended by each load into an SCD Type 2 history of each process's milestones and KPIs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netclock.definitions import KPI_NAMES, MILESTONE_NAMES
from netclock.functions.time import date_literal
from netclock.operators.slices import Slices
from netclock.sources.schemas import DAY, INT, TEXT, TIME, build_schema
from netclock.sources.tables import UpsertTable

_TRACKED_FIELDS = dict.fromkeys(MILESTONE_NAMES, TIME) | dict.fromkeys(KPI_NAMES, INT)
FACT_HISTORY = build_schema(
    process_id=TEXT, version_no=INT, **_TRACKED_FIELDS, valid_from=DAY, valid_to=DAY
)


def update_fact_history(fact: DataFrame, target: str) -> UpsertTable:
    """Atomically merge the ``fact`` rows newer than the last processed run date into the history at ``target``.

    A version is valid from the run date on which its values first appeared (``valid_from``) until the run date on
    which they changed (``valid_to``, null for the current version). Only new and newly closed versions are written.
    If two loads on the same date conflict, the greater values take precedence.
    """
    history = UpsertTable(
        fact.sparkSession, target, FACT_HISTORY, ["process_id", "version_no"]
    )
    if watermark := history.version():
        fact = fact.filter(
            F.col("insert_date") > date_literal(date.fromordinal(watermark))
        )
    last_run_date, row_count = fact.agg(F.max("insert_date"), F.count("*")).first()
    if last_run_date is None:
        return history

    tracked_values = F.struct(*_TRACKED_FIELDS).alias("figures")
    incoming = fact.select(
        "process_id", F.col("insert_date").alias("valid_from"), tracked_values
    )
    current_versions = (
        history.read()
        .filter("valid_to is null")
        .select("process_id", "valid_from", tracked_values, "version_no")
    )
    process_slices = Slices(("process_id",), row_count + history.row_bound())
    window = Window.partitionBy("process_id").orderBy("valid_from")
    versions = (
        # The deduplication and the window functions share one shuffle and one sort.
        process_slices.shuffle(
            current_versions.unionByName(incoming, allowMissingColumns=True)
        )
        .groupBy("process_id", "valid_from")
        .agg(F.max("figures").alias("figures"), F.max("version_no").alias("version_no"))
        .withColumn("earlier", F.lag("figures").over(window))
        .filter("figures is distinct from earlier")
        .select(
            "process_id",
            (
                F.coalesce(F.first("version_no").over(window), F.lit(1))
                + F.row_number().over(window)
                - 1
            ),
            "figures.*",
            "valid_from",
            F.lead("valid_from").over(window),
            F.isnull("version_no"),
        )
        .toDF(*FACT_HISTORY.names, "is_new")
    )
    history.upsert(
        versions.filter("is_new or valid_to is not null").drop("is_new"),
        last_run_date.toordinal(),
    )
    return history
