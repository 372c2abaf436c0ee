"""Look up dead letters and replay them as tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import first_match
from claimlake.functions.headers import build_headers
from claimlake.functions.json_text import (
    upsert_json_fields,
    map_to_pairs,
    parse_json_members,
    deduplicate_pairs,
)
from claimlake.functions.text import as_integer, is_blank
from claimlake.functions.times import iso_time
from claimlake.operators.frames import cached
from claimlake.operators.keyed import first_per_key
from claimlake.operators.messages import to_received_messages, build_envelopes
from claimlake.operators.parsing import with_json_fields
from claimlake.plans.quarantine import (
    filter_accepted,
    quarantine_messages,
    get_rejected_messages,
    unreadable_body_rules,
    with_rejected_message,
)
from claimlake.plans.recovery.letters import sibling_topic
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import (
    ARRIVAL_ORDER,
    DEAD_LETTER_TOPICS,
    FAILURE_MESSAGES,
    POSITION,
)
from claimlake.sources.tables import TableSpec
from claimlake.streaming.microbatch import MicroBatch
from claimlake.streaming.workers import Worker

REPLAYS = TableSpec("dead_letters/replays")
REPLAYED_TASKS = TableSpec("dead_letters/replayed_tasks", partition_by=("topic",))
UNREPLAYABLE = TableSpec("dead_letters/unreplayable", snapshot=True)
RESOLVED = TableSpec("dead_letters/resolved")

_TASK_FIELDS = {
    **{
        name: f"original_task.{name}"
        for name in (
            "trace_id",
            "media_id",
            "attachment_url",
            "download_url",
            "event_type",
        )
    },
    "metadata": "original_task.metadata{}",
}
_DEAD_LETTER_FIELDS = {
    "media_id": "original_task.media_id",
    **{
        name: name
        for name in (
            "trace_id",
            "error_category",
            "final_error",
            "retry_count",
            "failed_at",
        )
    },
}


def _filter_dead_letters(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("topic").isin(*DEAD_LETTER_TOPICS))


def _read_open_dead_letters(site: Site) -> DataFrame:
    """Read the dead letters that have not been replayed or resolved in this data lake."""
    dead_letters = _filter_dead_letters(site.read(FAILURE_MESSAGES))
    for closed_table in map(site.table, (REPLAYS, RESOLVED)):
        if closed_table.exists():
            dead_letters = dead_letters.join(
                closed_table.read(), list(FAILURE_MESSAGES.identity), "left_anti"
            )
    return dead_letters


def _filter_by_trace_ids(df: DataFrame, trace_ids: Sequence[str] | None) -> DataFrame:
    return (
        df if trace_ids is None else df.filter(F.col("trace_id").isin(list(trace_ids)))
    )


def _typed_detail_columns() -> list[Column | str]:
    retry_count = as_integer("retry_count").alias("retry_count")
    failed_at = iso_time("failed_at").alias("failed_at")
    return ["media_id", "error_category", "final_error", retry_count, failed_at]


def validate_dead_letters(messages: DataFrame) -> DataFrame:
    """Parse each dead letter's task fields, setting ``reason`` if it cannot be replayed."""
    reason = first_match(
        *unreadable_body_rules(), (is_blank("trace_id"), "no_task_with_trace_id")
    )
    dead_letters = with_json_fields(
        _filter_dead_letters(messages), "body", _TASK_FIELDS
    )
    columns = (*FAILURE_MESSAGES.identity, "body", *_TASK_FIELDS)
    return with_rejected_message(dead_letters.withColumn("reason", reason), *columns)


def build_replay_tasks(dead_letters: DataFrame) -> DataFrame:
    """Rebuild each full task in ``body``, resetting its retry count and adding DLQ lineage."""
    lineage = build_headers(
        replayed_from_dlq=F.lit(True),
        dlq_offset=F.col("msg_offset"),
        dlq_partition=F.col("partition_id"),
    )
    with_lineage = dead_letters.withColumn(
        "metadata",
        deduplicate_pairs(
            F.concat(F.coalesce(map_to_pairs("metadata"), F.array()), lineage)
        ),
    )
    is_event = F.col("event_type").isNotNull()
    queue = F.when(is_event, "enrichment-pending").otherwise("downloads-pending")
    task = parse_json_members(F.get_json_object("body", "$.original_task"))
    body = upsert_json_fields(
        task, retry_count=F.lit(0), metadata=F.map_from_entries("metadata")
    )
    return with_lineage.select(
        *FAILURE_MESSAGES.identity,
        sibling_topic(queue).alias("target_topic"),
        "trace_id",
        "media_id",
        F.coalesce("attachment_url", "download_url").alias("url"),
        F.lit(0).alias("retry_count"),
        "metadata",
        body.alias("body"),
    )


def _build_replay_messages(tasks: DataFrame) -> DataFrame:
    headers = build_headers(trace_id=F.col("trace_id"), replayed_from_dlq=F.lit(True))
    return build_envelopes(tasks, F.col("target_topic"), "trace_id", "body", headers)


def replayer_of(outbox: TableSpec) -> Worker:
    """Create a worker that replays each dead letter in ``outbox`` once, quarantining invalid ones."""

    def process_batch(messages: DataFrame, batch: MicroBatch) -> None:
        dead_letters = batch.cache(
            validate_dead_letters(to_received_messages(messages, batch.now))
        )
        quarantine_messages(batch, dead_letters)
        batch.emit(
            REPLAYED_TASKS,
            _build_replay_messages(build_replay_tasks(filter_accepted(dead_letters))),
        )

    return Worker(f"replayer-{outbox.name.replace('/', '-')}", outbox, process_batch)


def dead_letter_replay(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    trace_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Requeue the tasks from open dead letters and return the full replay history.

    Run this after fixing the root cause, optionally limited to ``trace_ids``. Each task restarts
    its retry schedule and records its source dead letter. Dead letters without a valid task stay
    open and are listed in the ``UNREPLAYABLE`` table.
    """
    site = Site(spark, data_dir, settings)
    with cached(validate_dead_letters(_read_open_dead_letters(site))) as dead_letters:
        site.table(UNREPLAYABLE).write(get_rejected_messages(dead_letters))
        tasks = build_replay_tasks(
            _filter_by_trace_ids(filter_accepted(dead_letters), trace_ids)
        )
        # Publish before closing the dead letter: a crash may duplicate a task but cannot lose it.
        site.table(REPLAYED_TASKS).append(_build_replay_messages(tasks))
        site.table(REPLAYS).append(tasks.drop("body"))
    return site.table(REPLAYS).read()


def open_dead_letters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    trace_ids: Sequence[str] | None = None,
) -> DataFrame:
    """List open dead letters with their error details and full body.

    A dead letter is open until it is replayed or resolved in the data lake configured in
    ``settings``. Malformed dead letters are included, with null detail columns.
    """
    dead_letters = with_json_fields(
        _read_open_dead_letters(Site(spark, data_dir, settings)),
        "body",
        _DEAD_LETTER_FIELDS,
    )
    return _filter_by_trace_ids(dead_letters, trace_ids).select(
        *FAILURE_MESSAGES.identity,
        "enqueued_at",
        "trace_id",
        *_typed_detail_columns(),
        "body",
    )


def resolve_dead_letters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    trace_ids: Sequence[str] = (),
) -> DataFrame:
    """Resolve open dead letters for ``trace_ids`` without replay and return all resolved so far."""
    site = Site(spark, data_dir, settings)
    dead_letters = open_dead_letters(spark, data_dir, settings, trace_ids)
    resolved_at = F.lit(settings.now()).alias("resolved_at")
    site.table(RESOLVED).append(
        dead_letters.select(*FAILURE_MESSAGES.identity, "trace_id", resolved_at)
    )
    return site.table(RESOLVED).read()


def dead_letter_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest dead letter and the dead letter count for each topic and trace ID.

    The earliest one shows the root cause; later ones are mostly failed replays.
    """
    dead_letters = with_json_fields(
        _filter_dead_letters(FAILURE_MESSAGES.read(spark, data_dir)),
        "body",
        _DEAD_LETTER_FIELDS,
    )
    earliest = first_per_key(
        dead_letters.filter(~is_blank("trace_id")).select(
            "topic", *ARRIVAL_ORDER, *_DEAD_LETTER_FIELDS
        ),
        ["topic", "trace_id"],
        ARRIVAL_ORDER,
        letter_count=F.count("*"),
        last_enqueued_at=F.max("enqueued_at"),
    )
    return earliest.select(
        "topic",
        "trace_id",
        "letter_count",
        *POSITION,
        *_typed_detail_columns(),
        "last_enqueued_at",
    )
