"""Retry or dead-letter event batches whose table write failed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.error_classes import (
    EVENT_BATCH_MARKERS,
    TRANSIENT,
    classify_by_markers,
)
from claimlake.functions.expressions import let
from claimlake.functions.headers import get_header, build_headers
from claimlake.functions.json_text import (
    upsert_json_fields,
    parse_json_elements,
    parse_json_members,
    parse_json_strict,
    may_contain_keywords,
)
from claimlake.functions.retries import (
    route_failure,
    normalize_retry_count,
    retry_due_at,
)
from claimlake.functions.text import as_integer, null_if_empty, shortened
from claimlake.functions.times import format_iso_timestamp, iso_time
from claimlake.operators.frames import with_columns_evaluated_once, union_by_name
from claimlake.operators.messages import build_envelopes
from claimlake.operators.parsing import with_json_fields
from claimlake.plans.recovery import scheduler
from claimlake.plans.recovery.letters import sibling_topic
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import DOMAINS, FAILURE_MESSAGES, POSITION, RETRY_TOPICS
from claimlake.sources.tables import TableSpec
from claimlake.streaming.memory import deduplicate_across_batches
from claimlake.streaming.microbatch import MicroBatch
from claimlake.streaming.workers import Worker, drain

WRITE_ROUTES = TableSpec("failed_writes/routes")
WRITE_RETRIES = TableSpec("failed_writes/retries")
WRITE_DEAD_LETTERS = TableSpec("failed_writes/dead_letters")

SAMPLE_SIZE = 3

_WORKER_TYPE = "table_writer"
_SOURCE_MESSAGE_KEY = FAILURE_MESSAGES.identity
_BATCH_FIELDS = {
    "batch_id": "batch_id",
    "count_text": "retry_count",
    "first_failure_text": "first_failure_at",
    "last_error": "last_error",
    "events": "events[]",
}


def recovered_events_table(domain: str) -> TableSpec:
    return TableSpec(f"{domain}/recovered_events")


def _trace_id(event: Column) -> Column:
    id_fields = parse_json_strict(event, "struct<traceId:string,trace_id:string>")
    return let(
        id_fields,
        lambda ids: F.coalesce(null_if_empty(ids.traceId), null_if_empty(ids.trace_id)),
    )


def _sample_trace_ids(batch_fields: Column) -> Column:
    sample_events = F.slice(parse_json_elements(batch_fields["events"]), 1, SAMPLE_SIZE)
    return F.array_compact(F.transform(sample_events, _trace_id))


def route_failed_writes(messages: DataFrame) -> DataFrame:
    """Return one row per failed batch, with its route and the full updated batch in ``body``."""
    retries = messages.filter(
        F.col("topic").isin(*RETRY_TOPICS) & may_contain_keywords("body", ["events"])
    )
    parsed = with_json_fields(retries, "body", _BATCH_FIELDS)
    batches = with_columns_evaluated_once(
        parsed.filter(F.size("events") > 0),
        members=parse_json_members("body"),
        category=classify_by_markers("last_error", EVENT_BATCH_MARKERS, TRANSIENT),
        retries=normalize_retry_count(as_integer("count_text")),
    )
    should_retry = F.col("route") == "retry"
    routed = batches.withColumn(
        "route", route_failure("category", "retries")
    ).withColumns(
        {
            "retry_count": F.col("retries") + should_retry.cast("int"),
            "retry_at": F.when(should_retry, retry_due_at("enqueued_at", "retries")),
            "first_failure_at": F.coalesce(
                iso_time("first_failure_text"), "enqueued_at"
            ),
            "event_count": F.size("events"),
            "sample_trace_ids": _sample_trace_ids(F.col("members")),
        }
    )
    summary_columns = (
        "retry_count",
        "retry_at",
        "first_failure_at",
        "event_count",
        "sample_trace_ids",
    )
    body = upsert_json_fields(
        F.col("members"),
        origin=F.struct(*_SOURCE_MESSAGE_KEY),
        last_error=shortened("last_error"),
        error_category=F.col("category"),
        **{name: F.col(name) for name in summary_columns},
    )
    return routed.select(
        *FAILURE_MESSAGES.identity,
        "batch_id",
        "category",
        "route",
        *summary_columns,
        body.alias("body"),
    )


def _emit_routes(routed: DataFrame, batch: MicroBatch) -> None:
    routed = batch.cache(routed)
    batch.emit(WRITE_ROUTES, routed.drop("body"))
    should_retry = F.col("route") == "retry"
    common_headers = {
        "retry_count": F.col("retry_count"),
        "error_category": F.col("category"),
    }
    retry_headers = build_headers(
        **common_headers,
        scheduled_retry_time=format_iso_timestamp("retry_at"),
        target_topic=sibling_topic("downloads-results"),
        worker_type=_WORKER_TYPE,
    )
    retries = build_envelopes(
        routed.filter(should_retry), F.col("topic"), "batch_id", "body", retry_headers
    )
    dlq_headers = build_headers(**common_headers, dlq_reason=F.col("route"))
    dead_letters = build_envelopes(
        routed.filter(~should_retry),
        sibling_topic("dlq"),
        "batch_id",
        "body",
        dlq_headers,
    )
    batch.emit(WRITE_RETRIES, retries)
    batch.emit(WRITE_DEAD_LETTERS, dead_letters)


def _extract_batch_events(messages: DataFrame, state: Column | str) -> DataFrame:
    """Explode routed batches into raw ``event`` rows with the original failure message's position."""
    fields = {name: f"origin.{name}" for name in _SOURCE_MESSAGE_KEY}
    fields |= {name: name for name in ("batch_id", "table_path", "retry_at")}
    batches = with_json_fields(
        messages.select("body", F.lit(state).alias("state")), "body", fields
    )
    events = F.posexplode(
        parse_json_elements(parse_json_members("body")["events"])
    ).alias("index", "event")
    exploded = batches.filter(F.col("topic").isNotNull()).select("*", events)
    return exploded.select(
        "topic",
        *(as_integer(name).alias(name) for name in POSITION),
        (F.col("index") + 1).alias("position"),
        "batch_id",
        "table_path",
        "state",
        "event",
        F.when(F.col("state") == "stored", iso_time("retry_at")).alias("stored_at"),
    )


def _retry_writes(released: DataFrame, batch: MicroBatch) -> None:
    events = _extract_batch_events(
        released.filter(get_header("worker_type") == _WORKER_TYPE), "stored"
    )
    new_events = deduplicate_across_batches(
        batch, events, ["msg_offset", "partition_id", "topic", "position"]
    )
    for domain in DOMAINS:
        batch.emit(
            recovered_events_table(domain),
            new_events.filter(F.col("topic").startswith(domain)),
        )


WRITE_ROUTER = Worker(
    "failed-write-router", FAILURE_MESSAGES, _emit_routes, route_failed_writes
)
WRITE_RECOVERY_WORKERS = (
    WRITE_ROUTER,
    scheduler.scheduler_of(WRITE_RETRIES),
    Worker("failed-write-repeater", scheduler.RELEASED, _retry_writes),
)


def failed_write_batch_routing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Route each batch whose table write failed to a delayed retry or the dead-letter queue.

    Schema errors are permanent, so those batches are dead-lettered immediately; others follow the
    retry schedule. Both routes preserve all events. Returns one row per batch with its route.
    """
    site = Site(spark, data_dir, settings)
    drain(site, WRITE_ROUTER)
    return site.table(WRITE_ROUTES).read()


def failed_write_recovery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Process failed table writes through the retry queue and report each event's current state.

    An event waits until its batch's retry is due and is then stored. It is dead-lettered if the
    error is permanent or retries are exhausted. Returns one row per event.
    """
    site = Site(spark, data_dir, settings)
    drain(site, *WRITE_RECOVERY_WORKERS)
    exhausted = site.table(scheduler.DEAD_LETTERS).read()
    unwrapped = exhausted.withColumn(
        "body", parse_json_members("body")["original_task"]
    )
    dead_letters = site.table(WRITE_DEAD_LETTERS).read().unionByName(unwrapped)
    events = union_by_name(
        [
            *(site.table(recovered_events_table(domain)).read() for domain in DOMAINS),
            _extract_batch_events(
                scheduler.read_waiting_messages(site, WRITE_RETRIES), "waiting"
            ),
            _extract_batch_events(dead_letters, get_header("dlq_reason")),
        ]
    )
    return events.select(
        *events.drop("event", "stored_at").columns,
        _trace_id(F.col("event")).alias("trace_id"),
        parse_json_strict("event", "struct<type:string>")["type"].alias("event_type"),
        "stored_at",
    )
