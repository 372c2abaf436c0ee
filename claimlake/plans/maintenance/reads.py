"""Filtered and incremental table reads."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.reading import (
    Filter,
    get_high_watermark,
    read_after_watermark,
    read_filtered,
)
from claimlake.plans.estimates.events import EVENT_TABLE, build_backfill_rows
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import POSITION, TRANSFER_ATTEMPTS
from claimlake.sources.instalments import get_load_increments

SLOW_TRANSFERS: Sequence[Filter] = (
    ("http_status", "<", 400),
    ("byte_count", ">=", 0),
    ("duration_ms", ">", 250),
    ("source_domain", "!=", "platform"),
)
TRANSFER_COLUMNS = (
    "attempt_id",
    "finished_at",
    "media_id",
    "http_status",
    "duration_ms",
)
FILE_BEARING_KINDS = (
    "documentsReceived",
    "firstNoticeOfLossReceived",
    "estimatePackageReceived",
)


def filtered_table_read(
    spark: SparkSession,
    data_dir: str,
    filters: Sequence[Filter] = SLOW_TRANSFERS,
    columns: Sequence[str] = TRANSFER_COLUMNS,
    order: Sequence[str] = ("-duration_ms", "attempt_id"),
    limit: int | None = 1000,
) -> DataFrame:
    """Read filtered transfer attempts; by default, the 1000 slowest without an HTTP error.

    Prefix a column name in ``order`` with a minus sign to sort it in descending order.
    """
    sort_exprs = [
        F.desc(name[1:]) if name.startswith("-") else F.asc(name) for name in order
    ]
    return read_filtered(
        TRANSFER_ATTEMPTS.read(spark, data_dir), filters, columns, sort_exprs, limit
    )


def filter_new_file_events(
    events_df: DataFrame,
    watermark: datetime | None,
    today: date,
    subtypes: Sequence[str] = FILE_BEARING_KINDS,
) -> DataFrame:
    """Return events after the watermark that match the given subtypes and have attachments."""
    new_events_df = read_after_watermark(
        events_df, watermark, "ingested_at", "event_date", today
    )
    return new_events_df.filter(
        F.col("status_subtype").isin(*subtypes) & F.col("attachments").isNotNull()
    )


def incremental_event_read(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the event table in two increments and return the file events added by the second.

    The watermark is the maximum event time after the first increment. Late-arriving events with
    an earlier timestamp are missed, which is the trade-off for never rescanning old partitions.
    """
    site = Site(spark, data_dir, settings)
    table = site.table(EVENT_TABLE)
    backfill_df = build_backfill_rows(site)
    loads = [site.backfill("incremental-event-load", index) for index in range(2)]
    for load, increment in zip(loads, get_load_increments(settings)):
        table.append(backfill_df.filter(increment.covers("enqueued_at")), load)
    watermark = get_high_watermark(table.read_before(loads[1]), "ingested_at")
    events_df = filter_new_file_events(
        table.read(), watermark, settings.now().astimezone(UTC).date()
    )
    return events_df.select(
        *POSITION,
        "trace_id",
        "status_subtype",
        "assignment_id",
        "ingested_at",
        "event_date",
        "attachments",
        F.lit(watermark).cast("timestamp").alias("watermark"),
    )
