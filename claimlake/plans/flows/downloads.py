"""Download recovery flow: routing, retry scheduling, replay and outcome reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import alias_columns
from claimlake.operators.frames import union_by_name
from claimlake.plans.quarantine import read_quarantine
from claimlake.plans.recovery import dead_letters, scheduler
from claimlake.plans.transfers import routing
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import DOMAINS
from claimlake.sources.tables import TableSpec
from claimlake.streaming.workers import drain

_RETRY_TABLES = tuple(map(routing.retries_table, DOMAINS))
# Dead-letter tables, mapped to the component that writes each.
_DEAD_LETTER_TABLES = {
    **dict.fromkeys(map(routing.dead_letters_table, DOMAINS), "router"),
    scheduler.DEAD_LETTERS: "scheduler",
}
_REPLAYERS = tuple(map(dead_letters.replayer_of, _DEAD_LETTER_TABLES))
_REPORT_COLUMNS = ("dead_lettered_by", "fate", "target_topic", "retry_count", "url")

DOWNLOAD_RECOVERY = (
    routing.ESTIMATE_ROUTER,
    routing.PLATFORM_ROUTER,
    *map(scheduler.scheduler_of, _RETRY_TABLES),
    *_REPLAYERS,
)


def _extract_body_field(*paths: str) -> Column:
    return F.coalesce(*(F.get_json_object("body", f"$.{path}") for path in paths))


def reconcile_failures(site: Site) -> DataFrame:
    """Aggregate the flow's tables into one row per failed attempt, without joins."""

    def read_routed_failures(spec: TableSpec, domain: str) -> DataFrame:
        failures = site.table(spec).read().filter(F.col("route") != "cached")
        held_outcome = F.when(F.col("route") == "held", "held").alias("fate")
        return failures.select(
            *routing.ATTEMPT_IDS, F.lit(domain).alias("domain"), held_outcome
        )

    def select_with_attempt_id(messages: DataFrame, **columns: Column) -> DataFrame:
        attempt_id = _extract_body_field("attempt_id", "original_task.attempt_id").cast(
            "bigint"
        )
        return messages.select(*alias_columns({"attempt_id": attempt_id, **columns}))

    def read_requeued_tasks(spec: TableSpec, outcome: str) -> DataFrame:
        return select_with_attempt_id(
            site.table(spec).read(),
            fate=F.lit(outcome),
            target_topic=F.col("topic"),
            retry_count=_extract_body_field("retry_count").try_cast("int"),
            url=_extract_body_field("attachment_url", "download_url"),
        )

    frames = [
        read_routed_failures(routing.ESTIMATE_ROUTES, "estimate"),
        read_routed_failures(routing.PLATFORM_ROUTES, "platform"),
        read_requeued_tasks(scheduler.RELEASED, "redelivered"),
        read_requeued_tasks(dead_letters.REPLAYED_TASKS, "replayed"),
    ]
    for spec, writer in _DEAD_LETTER_TABLES.items():
        frames.append(
            select_with_attempt_id(
                site.table(spec).read(), dead_lettered_by=F.lit(writer)
            )
        )
    for retry_table in _RETRY_TABLES:
        frames.append(
            select_with_attempt_id(
                scheduler.read_waiting_messages(site, retry_table),
                fate=F.lit("waiting"),
            )
        )
    for replayer in _REPLAYERS:
        frames.append(
            select_with_attempt_id(
                read_quarantine(site, replayer), fate=F.lit("unreplayable")
            )
        )
    aggregates = (
        F.max(name).alias(name)
        for name in ("domain", "trace_id", "media_id", *_REPORT_COLUMNS)
    )
    return (
        union_by_name(frames)
        .groupBy("attempt_id")
        .agg(*aggregates)
        .dropna(subset=["domain"])
    )


def download_recovery_end_to_end(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Route, delay and replay failed downloads within the lake, and report each outcome.

    A retry is requeued when due, and each dead letter is replayed once, even if it exhausted
    its retries. Only tasks without a trace id cannot be replayed.
    """
    site = Site(spark, data_dir, settings)
    drain(site, *DOWNLOAD_RECOVERY)
    return reconcile_failures(site)
