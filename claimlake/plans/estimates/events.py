"""Read raw estimate events and flatten them into the event table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import first_match, alias_columns
from claimlake.functions.text import null_if_empty
from claimlake.functions.times import utc_date, whole_second_time
from claimlake.operators.frames import with_columns_evaluated_once
from claimlake.operators.parsing import with_json_fields
from claimlake.plans.quarantine import (
    filter_accepted,
    quarantine_messages,
    unreadable_body_rules,
    with_rejected_message,
)
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import ESTIMATE_MESSAGES, POSITION
from claimlake.sources.tables import TableSpec
from claimlake.streaming.microbatch import MicroBatch
from claimlake.streaming.workers import Worker, drain

EVENT_TABLE = TableSpec("estimate/events", partition_by=("event_date",))

PAYLOAD = "data"
# Top-level fields outside the payload. Producers use two spellings of the trace and event ids.
ENVELOPE_FIELDS = {
    "type": "type",
    "version": "version",
    "sent_at": "utcDateTime",
    "trace_id": "traceId",
    "other_trace_id": "trace_id",
    "event_id": "event_id",
    "other_event_id": "eventId",
}
# Event table columns, in table order, mapped to their JSON paths in the payload.
PAYLOAD_FIELDS = {
    "description": "description",
    "assignment_id": "assignmentId",
    "original_assignment_id": "originalAssignmentId",
    "xn_address": "xnAddress",
    "carrier_id": "carrierId",
    "estimate_version": "estimateVersion",
    "note": "note",
    "author": "author",
    "sender_reviewer_name": "senderReviewerName",
    "sender_reviewer_email": "senderReviewerEmail",
    "carrier_reviewer_name": "carrierReviewerName",
    "carrier_reviewer_email": "carrierReviewerEmail",
    "event_datetime_mdt": "dateTime",
    "attachments": "attachments[]",
    "claim_number": "adm.coverageLoss.claimNumber",
    "contact_type": "contact.type",
    "contact_name": "contact.name",
    "contact_phone_type": "contact.contactMethods.phone.type",
    "contact_phone_number": "contact.contactMethods.phone.number",
    "contact_phone_extension": "contact.contactMethods.phone.extension",
    "contact_email_address": "contact.contactMethods.email.address",
}
# Optional columns that a report can omit to avoid parsing them.
DETAILS = ("version", "event_id", *PAYLOAD_FIELDS)


def with_event_fields(messages: DataFrame, *field_names: str) -> DataFrame:
    """Add the named envelope and payload fields. Other fields are not parsed."""
    paths = {
        name: ENVELOPE_FIELDS.get(name) or f"{PAYLOAD}.{PAYLOAD_FIELDS[name]}"
        for name in field_names
    }
    return with_json_fields(messages, "body", paths, embedded=PAYLOAD)


def extract_event_kind(event_type: Column | str) -> Column:
    """Return the last segment of a dot-separated event type."""
    return F.substring_index(event_type, ".", -1)


def non_empty_attachments() -> Column:
    """Return the event's non-empty attachment URLs in order, or an empty array if it has none."""
    return F.coalesce(F.filter("attachments", lambda url: url != ""), F.array())


def _table_columns() -> dict[str, Column | str]:
    """Map the event table's columns, in order, to expressions over the parsed message fields."""
    return {
        **{name: name for name in (*POSITION, "enqueued_at", "type")},
        "status_subtype": extract_event_kind("type"),
        "version": "version",
        "ingested_at": "ingested_at",
        "event_date": utc_date("ingested_at"),
        "trace_id": "trace_id",
        "event_id": F.coalesce("event_id", "other_event_id"),
        **{name: name for name in PAYLOAD_FIELDS},
        "attachments": null_if_empty(
            F.array_join(F.array_remove("attachments", ""), ",")
        ),
        "raw_json": "body",
    }


def flatten_messages(
    messages: DataFrame, details: Sequence[str] = DETAILS
) -> DataFrame:
    """Flatten messages into event table columns, setting a ``reason`` on invalid messages.

    Of the optional ``DETAILS`` columns, only those in ``details`` are parsed and returned.
    """
    fallback_id_fields = ["other_event_id"] if "event_id" in details else []
    parsed = with_event_fields(
        messages, "type", "sent_at", "trace_id", *details, *fallback_id_fields
    )
    timestamped = with_columns_evaluated_once(
        parsed, ingested_at=whole_second_time("sent_at")
    )
    reason = first_match(
        *unreadable_body_rules(), (F.col("ingested_at").isNull(), "bad_time")
    )
    omitted_fields = set(DETAILS) - set(details)
    columns = {
        name: value
        for name, value in _table_columns().items()
        if name not in omitted_fields
    }
    return with_rejected_message(
        timestamped.withColumn("reason", reason), *alias_columns(columns)
    )


def read_events(spark: SparkSession, data_dir: str, *details: str) -> DataFrame:
    """Read event table rows directly from the raw log, with only the requested ``DETAILS``."""
    return filter_accepted(
        flatten_messages(ESTIMATE_MESSAGES.read(spark, data_dir), details)
    )


def read_stored_events(site: Site, *details: str) -> DataFrame:
    """Read the stored event table, falling back to ``read_events`` with ``details`` if absent."""
    return site.stored_or(
        EVENT_TABLE, lambda: read_events(site.spark, site.data_dir, *details)
    )


def build_backfill_rows(site: Site) -> DataFrame:
    """Build complete event table rows from the entire raw log for a batch backfill."""
    events = read_events(site.spark, site.data_dir, *DETAILS)
    return events.withColumn("created_at", F.lit(site.settings.now()))


def _write_events(flattened: DataFrame, batch: MicroBatch) -> None:
    flattened = batch.cache(flattened)
    quarantine_messages(batch, flattened)
    batch.emit(
        EVENT_TABLE,
        filter_accepted(flattened).withColumn("created_at", F.lit(batch.now)),
    )


EVENT_WRITER = Worker(
    "estimate-event-writer", ESTIMATE_MESSAGES, _write_events, prepare=flatten_messages
)


def estimate_event_table_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream raw estimate events into the flat event table and return it.

    The table is the audit trail, so duplicates are kept and values are not trimmed. A message
    with an unparseable body or timestamp is quarantined instead of failing its batch.
    """
    site = Site(spark, data_dir, settings)
    drain(site, EVENT_WRITER)
    return site.table(EVENT_TABLE).read()
