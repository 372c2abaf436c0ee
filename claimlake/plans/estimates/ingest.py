"""Validate, filter and deduplicate raw estimate events to produce enrichment tasks."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import first_match
from claimlake.functions.identifiers import uuid5
from claimlake.functions.text import clean
from claimlake.functions.times import DAY, iso_time
from claimlake.operators.frames import checkpoint
from claimlake.operators.repeats import deduplicate_within_horizon
from claimlake.plans.estimates.events import (
    extract_event_kind,
    non_empty_attachments,
    with_event_fields,
)
from claimlake.plans.quarantine import (
    filter_accepted,
    quarantine_messages,
    unreadable_body_rules,
    with_rejected_message,
)
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import ARRIVAL_ORDER, ESTIMATE_MESSAGES, POSITION
from claimlake.sources.tables import TableSpec
from claimlake.streaming.memory import without_recent_repeats
from claimlake.streaming.microbatch import MicroBatch
from claimlake.streaming.topics import Topic
from claimlake.streaming.workers import Worker, drain

ENRICHMENT_TASKS = Topic(
    "estimate-enrichment-pending",
    key="trace_id",
    schema="""
    partition_id bigint, msg_offset bigint, enqueued_at timestamp, trace_id string,
    event_id string, status_subtype string, assignment_id string, estimate_version string,
    attachments array<string>, original_timestamp timestamp, retry_count int
    """,
)
INGEST_COUNTS = TableSpec("estimate/ingest_counts")

DEDUP_HORIZON = DAY
EVENT_ID_NAMESPACE = uuid.UUID("b8ec3745-17c7-5a5a-afbd-9b81a1a71824")
_TASK_FIELDS = ("sent_at", "estimate_version", "attachments")


def check_messages(messages: DataFrame, *fields: str) -> DataFrame:
    """Add the trimmed type and trace id, any extra ``fields``, and a ``reason`` if invalid."""
    parsed = with_event_fields(messages, "type", "trace_id", "other_trace_id", *fields)
    cleaned_columns = {
        "type": clean("type"),
        "trace_id": clean(F.coalesce("trace_id", "other_trace_id")),
    }
    reason = first_match(
        *unreadable_body_rules(),
        (F.col("type").isNull(), "missing_type"),
        (F.col("trace_id").isNull(), "missing_id"),
    )
    return parsed.withColumns(cleaned_columns).withColumn("reason", reason)


def parse_events(
    messages: DataFrame, fields: Sequence[str] = _TASK_FIELDS
) -> DataFrame:
    """Parse the columns needed to filter and deduplicate messages, plus the given ``fields``."""
    validated = check_messages(messages, "assignment_id", *fields)
    return with_rejected_message(
        validated, *ARRIVAL_ORDER, "trace_id", "type", "assignment_id", *fields
    )


def filter_eligible_events(parsed: DataFrame) -> DataFrame:
    """Keep valid events with an assignment id. Others never enter the deduplication state."""
    return filter_accepted(parsed).filter(F.col("assignment_id") != "")


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trace id and position of every eligible raw event, including duplicates."""
    parsed = parse_events(ESTIMATE_MESSAGES.read(spark, data_dir), fields=())
    return filter_eligible_events(parsed).select(*ARRIVAL_ORDER, "trace_id")


def to_enrichment_tasks(events: DataFrame, *extra_fields: str) -> DataFrame:
    """Convert deduplicated events to enrichment tasks, deriving event ids from trace ids."""
    return events.select(
        *POSITION,
        "enqueued_at",
        "trace_id",
        uuid5(EVENT_ID_NAMESPACE, "trace_id").alias("event_id"),
        extract_event_kind("type").alias("status_subtype"),
        "assignment_id",
        "estimate_version",
        non_empty_attachments().alias("attachments"),
        iso_time("sent_at").alias("original_timestamp"),
        F.lit(0).alias("retry_count"),
        *extra_fields,
    )


def enrichment_tasks(messages: DataFrame, *extra_fields: str) -> DataFrame:
    """Build the ingester's tasks for an entire log in one batch, with any extra payload fields."""
    events = checkpoint(
        filter_eligible_events(parse_events(messages, (*_TASK_FIELDS, *extra_fields)))
    )
    return to_enrichment_tasks(
        deduplicate_within_horizon(events, "trace_id", ARRIVAL_ORDER, DEDUP_HORIZON),
        *extra_fields,
    )


def read_tasks(spark: SparkSession, data_dir: str, *extra_fields: str) -> DataFrame:
    """Apply ``build_enrichment_tasks`` to the raw log in ``data_dir``."""
    return enrichment_tasks(ESTIMATE_MESSAGES.read(spark, data_dir), *extra_fields)


def _compute_ingest_counts(parsed: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return a single row with the batch's message counts by outcome."""
    outcome = first_match(
        (F.col("reason").isNotNull(), "invalid"),
        (F.col("assignment_id") != "", "candidate"),
        default="skipped",
    )
    outcomes = parsed.select(outcome.alias("fate")).union(
        deduplicated.select(F.lit("kept"))
    )

    def count_outcome(name: str) -> Column:
        return F.count_if(F.col("fate") == name)

    return outcomes.agg(
        *(count_outcome(name).alias(name) for name in ("kept", "skipped", "invalid")),
        (count_outcome("candidate") - count_outcome("kept")).alias("repeated"),
    )


def _ingest(parsed: DataFrame, batch: MicroBatch) -> None:
    parsed = batch.cache(parsed)
    quarantine_messages(batch, parsed)
    deduplicated = without_recent_repeats(
        batch, filter_eligible_events(parsed), "trace_id", ARRIVAL_ORDER, DEDUP_HORIZON
    )
    ENRICHMENT_TASKS.publish(batch, to_enrichment_tasks(deduplicated))
    batch.emit(
        INGEST_COUNTS,
        _compute_ingest_counts(parsed, deduplicated).withColumn(
            "batch_id", F.lit(batch.id.number)
        ),
    )


INGESTER = Worker(
    "estimate-ingester",
    ESTIMATE_MESSAGES,
    _ingest,
    prepare=parse_events,
    needs_order=True,
)


def estimate_event_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream estimate events into enrichment tasks, deduplicated by trace id over 24 hours.

    Delivery is at-least-once, and every duplicate would download the same files again. The
    window starts at the last kept event, so a continuously redelivered id passes once a day.
    """
    site = Site(spark, data_dir, settings)
    drain(site, INGESTER)
    return ENRICHMENT_TASKS.read(site)
