"""Normalize, store and deduplicate raw platform events."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import first_match, alias_columns
from claimlake.functions.json_text import may_contain_keywords
from claimlake.functions.text import is_blank, coalesce_text, trim_whitespace
from claimlake.functions.times import DAY, iso_time, utc_date
from claimlake.operators.frames import checkpoint, with_columns_evaluated_once
from claimlake.operators.parsing import with_json_fields
from claimlake.operators.repeats import deduplicate_within_horizon
from claimlake.plans.quarantine import (
    filter_accepted,
    quarantine_messages,
    unreadable_body_rules,
    with_rejected_message,
)
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import ARRIVAL_ORDER, PLATFORM_MESSAGES, POSITION
from claimlake.sources.tables import TableSpec
from claimlake.streaming.memory import without_recent_repeats
from claimlake.streaming.microbatch import MicroBatch
from claimlake.streaming.topics import Topic
from claimlake.streaming.workers import Worker, drain

EVENT_TABLE = TableSpec("platform/events", partition_by=("event_date",))
ENRICHMENT_TASKS = Topic(
    "platform-enrichment-pending",
    key="trace_id",
    schema="""
    partition_id bigint, msg_offset bigint, enqueued_at timestamp, trace_id string,
    event_type string, project_id string, media_id string, task_assignment_id string,
    video_collaboration_id string, master_file_name string, retry_count int
    """,
)

DEDUP_WINDOW_SECONDS = DAY
# Maps each event field to its camelCase alias.
FIELD_ALIASES = {
    "event_type": "eventType",
    "project_id": "projectId",
    "ingested_at": "ingestedAt",
    "media_id": "mediaId",
    "task_assignment_id": "taskAssignmentId",
    "video_collaboration_id": "videoCollaborationId",
    "master_file_name": "masterFileName",
}
# Maps each optional field to its prefix in the trace id hash input.
DETAIL_LABELS = {
    "media_id": "media",
    "task_assignment_id": "task",
    "video_collaboration_id": "video",
    "master_file_name": "file",
}
_EVENT_COLUMNS = (
    *POSITION,
    "enqueued_at",
    "trace_id",
    "event_type",
    "project_id",
    *DETAIL_LABELS,
)


def _present(name: str) -> Column:
    """Convert empty strings and 0 to null, since producers also use them for missing values."""
    return F.when(~F.col(name).isin("", "0"), F.col(name))


def check_messages(messages: DataFrame) -> DataFrame:
    """Extract the raw event fields and add a rejection ``reason`` to invalid messages."""
    paths = {name: name for aliases in FIELD_ALIASES.items() for name in aliases}
    fields = {
        snake: F.coalesce(_present(snake), _present(camel))
        for snake, camel in FIELD_ALIASES.items()
    }
    fields["time_text"] = fields.pop("ingested_at")
    parsed = with_json_fields(messages, "body", paths)
    events = parsed.select(*messages.columns, "is_object", *alias_columns(fields))
    reason = first_match(
        *unreadable_body_rules(),
        (is_blank("event_type"), "missing_type"),
        (is_blank("project_id"), "missing_id"),
        (F.col("ingested_at").isNull() & F.col("time_text").isNotNull(), "bad_time"),
    )
    return with_columns_evaluated_once(
        events, ingested_at=iso_time("time_text")
    ).withColumn("reason", reason)


def parse_events(messages: DataFrame) -> DataFrame:
    """Return each message's log position and event fields, preserving rejected messages in full."""
    return with_rejected_message(
        check_messages(messages), *ARRIVAL_ORDER, *FIELD_ALIASES, "time_text"
    )


def identify_valid_events(parsed: DataFrame, now: datetime) -> DataFrame:
    """Return valid events with a trace id and trimmed ``event_type`` and ``project_id``.

    Producers supply no reliable id, so the trace id is a content hash. Missing timestamps default
    to ``now``.
    """
    now = now.astimezone(UTC).replace(microsecond=0)
    time_text = coalesce_text("time_text", f"{now:%Y-%m-%dT%H:%M:%S}")
    details = (
        F.concat(F.lit(f"{label}:"), name) for name, label in DETAIL_LABELS.items()
    )
    return filter_accepted(parsed).withColumns(
        {
            "trace_id": F.sha2(
                F.concat_ws("|", "project_id", "event_type", time_text, *details), 256
            ),
            "event_type": trim_whitespace("event_type"),
            "project_id": trim_whitespace("project_id"),
            "ingested_at": F.coalesce("ingested_at", F.lit(now)),
        }
    )


def to_enrichment_tasks(events: DataFrame) -> DataFrame:
    """Convert events with trace ids to enrichment tasks with a ``retry_count`` of 0."""
    return events.select(*_EVENT_COLUMNS, F.lit(0).alias("retry_count"))


def enrichment_tasks(
    messages: DataFrame, now: datetime, *event_types: str
) -> DataFrame:
    """Build the ingester's tasks from a full log in one batch, optionally filtered by event type.

    The event type is part of the trace id, so it is safe to filter before deduplicating.
    """
    if event_types:
        messages = messages.filter(may_contain_keywords("body", event_types))
    events = identify_valid_events(parse_events(messages), now)
    if event_types:
        events = events.filter(F.col("event_type").isin(*event_types))
    return deduplicate_within_horizon(
        checkpoint(to_enrichment_tasks(events)),
        "trace_id",
        ARRIVAL_ORDER,
        DEDUP_WINDOW_SECONDS,
    )


def read_tasks(site: Site, *event_types: str) -> DataFrame:
    """Read a site's raw log and convert it to tasks with ``build_enrichment_tasks``."""
    return enrichment_tasks(
        site.read(PLATFORM_MESSAGES), site.settings.now(), *event_types
    )


def _write_events(parsed: DataFrame, batch: MicroBatch) -> None:
    parsed = batch.cache(parsed)
    quarantine_messages(batch, parsed)
    events = identify_valid_events(parsed, batch.now).select(
        *_EVENT_COLUMNS,
        "ingested_at",
        utc_date("ingested_at").alias("event_date"),
        F.lit(batch.now).alias("created_at"),
    )
    batch.emit(EVENT_TABLE, events)


def _ingest(parsed: DataFrame, batch: MicroBatch) -> None:
    parsed = batch.cache(parsed)
    quarantine_messages(batch, parsed)
    tasks = to_enrichment_tasks(identify_valid_events(parsed, batch.now))
    deduplicated = without_recent_repeats(
        batch, tasks, "trace_id", ARRIVAL_ORDER, DEDUP_WINDOW_SECONDS
    )
    ENRICHMENT_TASKS.publish(batch, deduplicated)


EVENT_WRITER = Worker(
    "platform-event-writer", PLATFORM_MESSAGES, _write_events, prepare=parse_events
)
INGESTER = Worker(
    "platform-ingester",
    PLATFORM_MESSAGES,
    _ingest,
    prepare=parse_events,
    needs_order=True,
)


def platform_event_table_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream normalized platform events into the event table and return it.

    Field names may be snake_case or camelCase and ids may be numbers or strings; neither affects
    the output row or its trace id. Duplicates are kept and invalid messages are quarantined.
    """
    site = Site(spark, data_dir, settings)
    drain(site, EVENT_WRITER)
    return site.table(EVENT_TABLE).read()


def platform_event_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream platform events into enrichment tasks, deduplicating by content within 24 hours.

    Each task costs a platform API call, so deduplication avoids redundant requests. The 24-hour
    window starts at the last retained event, and its state persists across restarts.
    """
    site = Site(spark, data_dir, settings)
    drain(site, INGESTER)
    return ENRICHMENT_TASKS.read(site)
