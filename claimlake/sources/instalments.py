"""Two-phase table loads: a historical load up to the cutover, then an incremental load."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.settings import Settings


class LoadIncrement(NamedTuple):
    """One phase of a load and the audit timestamp applied to its rows."""

    is_history: bool
    cutover: datetime
    stamp: datetime

    def covers(self, time_column: str) -> Column:
        return (
            F.col(time_column) < self.cutover
            if self.is_history
            else F.col(time_column) >= self.cutover
        )


def get_load_increments(settings: Settings) -> tuple[LoadIncrement, LoadIncrement]:
    """Return the historical and incremental phases, timestamped at the cutover and run time."""
    cutover = settings.cutover
    return LoadIncrement(True, cutover, cutover), LoadIncrement(
        False, cutover, settings.now()
    )


def with_audit_timestamps(df: DataFrame, timestamp: datetime) -> DataFrame:
    """Set ``created_at`` and ``updated_at`` to ``timestamp`` where they are missing or null."""
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            name: (
                F.coalesce(name, F.lit(timestamp))
                if name in existing_columns
                else F.lit(timestamp)
            )
            for name in ("created_at", "updated_at")
        }
    )


def event_audit_timestamps() -> dict[str, Column]:
    """Return the audit columns for a row appended by an event, all set to ``enqueued_at``."""
    return dict.fromkeys(
        ("created_at", "updated_at", "last_enriched_at"), F.col("enqueued_at")
    )
