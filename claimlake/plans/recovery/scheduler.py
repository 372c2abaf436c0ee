"""Delay queue that holds retry messages until they are due and restores them after an outage."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import any_of, first_match
from claimlake.functions.headers import get_header, build_headers, append_headers
from claimlake.functions.retries import MAX_RETRIES
from claimlake.functions.text import as_integer, coalesce_text
from claimlake.functions.times import iso_time
from claimlake.operators.frames import with_columns_evaluated_once, union_by_name
from claimlake.operators.messages import to_received_messages, build_envelopes
from claimlake.operators.ordered import with_preceding_aggregates
from claimlake.plans.recovery.letters import retry_exhausted_body, sibling_topic
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import ARRIVAL_ORDER, FAILURE_MESSAGES, RETRY_TOPICS
from claimlake.sources.tables import TableSpec
from claimlake.streaming.memory import delay_until_due
from claimlake.streaming.microbatch import MicroBatch, create_per_run_batch
from claimlake.streaming.workers import Worker, drain

WAITING = TableSpec("retries/waiting")
DECISIONS = TableSpec("retries/decisions")
RELEASED = TableSpec("retries/released", partition_by=("topic",))
DEAD_LETTERS = TableSpec("retries/dead_letters", partition_by=("topic",))
PENDING_AT_STOP = TableSpec("retries/pending_at_stop", snapshot=True)
RESTORE_COUNTS = TableSpec("retries/restore_counts")

# Queues that a retry may be routed to, within its own domain.
TARGET_QUEUES = ("downloads-pending", "enrichment-pending", "downloads-results")
RESTORE_GRACE = timedelta(seconds=300)
OUTAGE = (
    datetime(2024, 1, 31, 23, 30, tzinfo=UTC),
    datetime(2024, 1, 31, 23, 45, tzinfo=UTC),
)

_DECISION_COLUMNS = (
    *FAILURE_MESSAGES.identity,
    "decision",
    "retry_count",
    "due_at",
    "target_topic",
    "released_at",
    "out_key",
)


def with_routing(messages: DataFrame) -> DataFrame:
    """Filter to retry messages, parse their routing headers and set ``defect`` on invalid ones."""
    with_headers = with_columns_evaluated_once(
        messages.filter(F.col("topic").isin(*RETRY_TOPICS)),
        count_text=get_header("retry_count"),
        due_text=get_header("scheduled_retry_time"),
        target_topic=get_header("target_topic"),
    )
    is_missing_header = any_of(
        F.col(name).isNull() for name in ("count_text", "due_text", "target_topic")
    )
    defect = first_match(
        (is_missing_header, "dlq_missing_headers"),
        (F.col("retry_count").isNull(), "dlq_bad_count"),
        (F.col("retry_count") >= MAX_RETRIES, "dlq_exhausted"),
        (F.col("due_at").isNull(), "dlq_bad_time"),
    )
    parsed = with_headers.withColumns(
        {"retry_count": as_integer("count_text"), "due_at": iso_time("due_text")}
    )
    return parsed.withColumn("defect", defect).drop("count_text", "due_text")


def with_retry_decision(messages: DataFrame, now: datetime) -> DataFrame:
    """Classify the output of ``with_routing`` as routed, waiting or dead-lettered as of ``now``."""
    is_known_target = F.col("target_topic").isin(
        [sibling_topic(target) for target in TARGET_QUEUES]
    )
    decision = first_match(
        (F.col("defect").isNotNull(), F.col("defect")),
        (F.col("due_at") > now, "waiting"),
        (~is_known_target, "dlq_unknown_target"),
        default="routed",
    )
    is_routed = F.col("decision") == "routed"
    return messages.withColumn("decision", decision).withColumns(
        {
            "released_at": F.when(is_routed, F.greatest("due_at", "enqueued_at")),
            "out_key": F.when(
                is_routed, F.coalesce(get_header("original_key"), "msg_key")
            ),
        }
    )


def _redelivery_headers() -> Column:
    return build_headers(
        redelivered_from=F.col("topic"),
        retry_count=F.col("retry_count"),
        worker_type=coalesce_text(get_header("worker_type"), "unknown"),
        error_category=get_header("error_category"),
        domain=get_header("domain"),
    )


def _schedule_retries(
    arrived: DataFrame, batch: MicroBatch, queue: TableSpec = WAITING
) -> None:
    arrived = batch.cache(arrived)
    is_valid = F.col("defect").isNull()
    ready = delay_until_due(batch, arrived.filter(is_valid), queue)
    classified = batch.cache(
        with_retry_decision(ready.unionByName(arrived.filter(~is_valid)), batch.now)
    )
    decision = F.col("decision")
    batch.emit(DECISIONS, classified.select(*_DECISION_COLUMNS))
    routed = classified.filter(decision == "routed")
    dead_letters = classified.filter(decision.startswith("dlq_"))
    batch.emit(
        RELEASED,
        build_envelopes(
            routed, F.col("target_topic"), "out_key", "body", _redelivery_headers()
        ),
    )
    dlq_headers = append_headers(
        dlq_reason=decision, original_topic=F.col("topic"), failed=F.lit(True)
    )
    body = F.when(decision == "dlq_exhausted", retry_exhausted_body()).otherwise(
        F.col("body")
    )
    batch.emit(
        DEAD_LETTERS,
        build_envelopes(
            dead_letters, sibling_topic("dlq"), "msg_key", body, dlq_headers
        ),
    )


SCHEDULER = Worker(
    "retry-scheduler",
    FAILURE_MESSAGES,
    _schedule_retries,
    prepare=with_routing,
    clocked=True,
)


def _waiting_table(outbox: TableSpec | None) -> TableSpec:
    return TableSpec(f"{outbox.name}_waiting") if outbox else WAITING


def scheduler_of(outbox: TableSpec) -> Worker:
    """Build a scheduler that reads retry messages from an outbox table, bypassing the broker."""

    def handle_batch(messages: DataFrame, batch: MicroBatch) -> None:
        _schedule_retries(
            with_routing(to_received_messages(messages, batch.now)),
            batch,
            _waiting_table(outbox),
        )

    return Worker(
        f"scheduler-{outbox.name.replace('/', '-')}", outbox, handle_batch, clocked=True
    )


def read_waiting_messages(site: Site, outbox: TableSpec | None = None) -> DataFrame:
    """Return queued messages with no decision yet, for the default or an outbox scheduler."""
    queued, decisions = (
        site.table(spec).read() for spec in (_waiting_table(outbox), DECISIONS)
    )
    return queued.join(decisions, list(FAILURE_MESSAGES.identity), "left_anti")


def retry_scheduler(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream retry messages to their target topics once due; return the decision for each message.

    Messages that are not yet due are persisted in a table, and a later run or trigger releases
    them even if no new messages have arrived.
    """
    site = Site(spark, data_dir, settings)
    drain(site, SCHEDULER)
    waiting = read_waiting_messages(site).withColumn("decision", F.lit("waiting"))
    return union_by_name([site.table(DECISIONS).read(), waiting]).select(
        *_DECISION_COLUMNS
    )


def pending_at(messages: DataFrame, stop_time: datetime) -> DataFrame:
    """Return the full rows of valid retry messages enqueued but not yet due at ``stop_time``."""
    enqueued = with_routing(messages.filter(F.col("enqueued_at") <= stop_time))
    return enqueued.filter(
        F.col("defect").isNull() & (F.col("due_at") > stop_time)
    ).drop("defect")


def restore_pending(
    pending: DataFrame, restart_time: datetime, grace_period: timedelta = RESTORE_GRACE
) -> DataFrame:
    """Compute each pending message's ``state`` at restart and its position in its topic's queue."""
    due_at = F.col("due_at")
    state = first_match(
        (due_at < restart_time - grace_period, "expired"),
        (due_at <= restart_time, "released"),
        default="waiting",
    )
    with_state = pending.select(
        *FAILURE_MESSAGES.identity,
        "target_topic",
        "retry_count",
        "due_at",
        state.alias("state"),
        "enqueued_at",
    )
    is_queued = F.col("state") != "expired"
    with_counts = with_preceding_aggregates(
        with_state,
        ["topic"],
        ["due_at", *ARRIVAL_ORDER],
        sums={"ahead": is_queued.cast("int")},
    )
    position = F.when(is_queued, F.col("ahead") + 1)
    return with_counts.withColumn("queue_position", position).drop(
        "ahead", "enqueued_at"
    )


def delay_queue_restore(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    outage: tuple[datetime, datetime] = OUTAGE,
) -> DataFrame:
    """Snapshot the retries pending when the scheduler stopped and restore them on restart.

    Retries overdue by more than the grace period are marked expired and get no queue position.
    """
    site = Site(spark, data_dir, settings)
    stop_time, restart_time = outage
    snapshot_table = site.table(PENDING_AT_STOP)
    snapshot_table.write(pending_at(FAILURE_MESSAGES.scan(spark, data_dir), stop_time))
    restored = restore_pending(snapshot_table.read(), restart_time)
    with create_per_run_batch(site, "delay-queue-restore") as batch:
        batch.tally(RESTORE_COUNTS, restored, ["topic", "state"])
    return restored
