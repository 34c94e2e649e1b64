"""Load the text feed into a typed log table, quarantining rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netclock.session import pin
from netclock.sources.feed import VERDICT_OK, parse_csv_lines
from netclock.sources.schemas import EVENT_LOG_SCHEMA, FEED_SCHEMA, LONG, TEXT, extend
from netclock.sources.tables import AppendOnlyTable, route_and_append


class IngestTarget:
    """Output tables: ``log`` for accepted rows, and ``quarantine`` for rejected lines with their text and reason."""

    def __init__(self, spark: SparkSession, path: str):
        self.log = AppendOnlyTable(
            spark, f"{path}/log", extend(EVENT_LOG_SCHEMA, line_id=LONG)
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{path}/quarantine", extend(FEED_SCHEMA, verdict=TEXT)
        )

    def store(self, parsed_lines: DataFrame, load_id: str | int | None = None) -> None:
        """Append each parsed line to the log or quarantine table according to its ``verdict``."""
        is_accepted = F.col("verdict") == VERDICT_OK
        route_and_append(
            pin(parsed_lines),
            {self.log: is_accepted, self.quarantine: ~is_accepted},
            load_id,
        )

    def outcomes(self) -> DataFrame:
        """Return the ``line_id`` and ``verdict`` of every ingested line, plus the log columns for accepted lines."""
        accepted = self.log.read().select(
            "line_id", F.lit(VERDICT_OK).alias("verdict"), *EVENT_LOG_SCHEMA.names
        )
        return accepted.unionByName(
            self.quarantine.read().select("line_id", "verdict"),
            allowMissingColumns=True,
        )


def ingest_csv_lines(feed: DataFrame, target: str) -> IngestTarget:
    """Load the feed's ``csv`` lines, skipping those already in the target so that reruns are idempotent."""
    tables = IngestTarget(feed.sparkSession, target)
    tables.store(parse_csv_lines(feed.join(tables.outcomes(), "line_id", "left_anti")))
    return tables
