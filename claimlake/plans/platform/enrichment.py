"""Dispatch platform enrichment tasks to handlers by event type."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.error_classes import AUTH, PERMANENT, classify_api_status
from claimlake.functions.expressions import (
    first_match,
    is_true,
    alias_columns,
    translate,
)
from claimlake.functions.text import as_integer, coalesce_text
from claimlake.operators.frames import union_by_name
from claimlake.operators.joins import lookup, prefilter_by_keys
from claimlake.operators.keyed import top_n_per_key
from claimlake.plans.platform import kinds
from claimlake.plans.platform.api import (
    MEDIA_FIELDS,
    MEDIA_KEY,
    HTTP_NOT_FOUND,
    HTTP_OK,
    get_latest_media,
    get_latest_statuses,
)
from claimlake.plans.platform.events import ENRICHMENT_TASKS, read_tasks
from claimlake.plans.platform.media import (
    DOWNLOAD_TASKS,
    MEDIA_NOT_FOUND,
    download_tasks,
    emit_media,
    match_files,
)
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import (
    POSITION,
    PROJECT_DOCUMENTS,
    PROJECT_LISTINGS,
    TASK_DOCUMENTS,
)
from claimlake.sources.tables import TableSpec
from claimlake.streaming.microbatch import MicroBatch, create_one_time_batch

# Outcome partitions are published atomically, so a task always appears in exactly one.
OUTCOMES = TableSpec("platform/enrichment_outcomes", partition_by=("outcome",))
SKIPPED_KINDS = TableSpec("platform/skipped_kinds")

OUTCOME_NAMES = ("succeeded", "failed", "skipped")


class ApiLookups(NamedTuple):
    """API lookup tables: project responses, task responses and the latest media items."""

    project_documents: DataFrame
    task_documents: DataFrame
    media: DataFrame


@dataclass(frozen=True)
class Handler:
    """Enrichment handler for a set of event types.

    ``check`` returns its input tasks with ``error`` and ``error_category`` set on failures.
    A handler without a ``check`` needs no API lookup and always succeeds.
    """

    name: str
    kinds: tuple[str, ...]
    check: Callable[[DataFrame, ApiLookups], DataFrame] | None = None


def _apply_error_rules(
    tasks: DataFrame, *rules: tuple[Column, Column | str, Column | str]
) -> DataFrame:
    """Set the error columns from the first matching (condition, error, category) rule."""
    return tasks.withColumns(
        {
            "error": first_match(
                *((condition, error) for condition, error, _ in rules)
            ),
            "error_category": first_match(
                *((condition, category) for condition, _, category in rules)
            ),
        }
    )


def _request_failure_rule() -> tuple[Column, Column, Column]:
    status = F.coalesce("http_status", F.lit(HTTP_NOT_FOUND))
    return (
        status != HTTP_OK,
        F.concat(F.lit("http_"), status),
        classify_api_status(status),
    )


def _check_projects(tasks: DataFrame, api: ApiLookups) -> DataFrame:
    statuses = get_latest_statuses(api.project_documents, "project_id")
    return _apply_error_rules(
        lookup(tasks, statuses, ["project_id"]), _request_failure_rule()
    )


def _check_assignments(tasks: DataFrame, api: ApiLookups) -> DataFrame:
    statuses = get_latest_statuses(api.task_documents, "assignment_id")
    return _apply_error_rules(
        lookup(tasks, statuses, {"assignment_id": "task_assignment_id"}),
        (as_integer("task_assignment_id").isNull(), "bad_assignment_id", PERMANENT),
        _request_failure_rule(),
    )


def _check_files(tasks: DataFrame, api: ApiLookups) -> DataFrame:
    files = match_files(tasks, api.media.select(*MEDIA_KEY))
    return _apply_error_rules(files, (~F.col("is_listed"), MEDIA_NOT_FOUND, PERMANENT))


HANDLERS = (
    Handler("project", kinds.PROJECT_KINDS, _check_projects),
    Handler("project_update", kinds.PROJECT_UPDATE_KINDS),
    Handler("media", (kinds.FILE_ADDED,), _check_files),
    Handler("task", kinds.TASK_KINDS, _check_assignments),
    Handler("video", kinds.VIDEO_KINDS),
)


def _has_event_type(event_types: list[str]) -> Column:
    return is_true(F.col("event_type").isin(event_types))


def enrich(
    tasks: DataFrame, api: ApiLookups, handlers: Sequence[Handler] = HANDLERS
) -> DataFrame:
    """Add ``handler``, ``outcome``, ``error`` and ``error_category`` to each task.

    Each event type is routed to the last handler that lists it; unhandled types are skipped.
    ``tasks`` is read once per handler and should be cached or checkpointed.
    """
    handlers_by_kind = {kind: handler for handler in handlers for kind in handler.kinds}
    checked_kinds = [
        kind for kind, handler in handlers_by_kind.items() if handler.check
    ]
    null_error_columns = dict.fromkeys(
        ("error", "error_category"), F.lit(None).cast("string")
    )
    results = [
        tasks.filter(~_has_event_type(checked_kinds)).withColumns(null_error_columns)
    ]
    for handler in dict.fromkeys(handlers_by_kind[kind] for kind in checked_kinds):
        handler_kinds = [
            kind for kind in checked_kinds if handlers_by_kind[kind] == handler
        ]
        results.append(handler.check(tasks.filter(_has_event_type(handler_kinds)), api))

    handler_name = translate(
        "event_type", {kind: handler.name for kind, handler in handlers_by_kind.items()}
    )
    outcome = first_match(
        (handler_name.isNull(), "skipped"),
        (F.col("error").isNotNull(), "failed"),
        default="succeeded",
    )
    outcome_columns = alias_columns({"handler": handler_name, "outcome": outcome})
    return union_by_name(results).select(
        *tasks.columns, *outcome_columns, *null_error_columns
    )


def _load_api_lookups(site: Site) -> ApiLookups:
    media = get_latest_media(site.read(PROJECT_LISTINGS))
    return ApiLookups(site.read(PROJECT_DOCUMENTS), site.read(TASK_DOCUMENTS), media)


def _emit_outcomes(
    tasks: DataFrame, batch: MicroBatch, api: ApiLookups, handlers: Sequence[Handler]
) -> None:
    batch.emit(OUTCOMES, enrich(tasks, api, handlers))
    has_handler = _has_event_type(
        [kind for handler in handlers for kind in handler.kinds]
    )
    batch.tally(SKIPPED_KINDS, tasks.filter(~has_handler), ["event_type"])


def enrich_batch(tasks: DataFrame, batch: MicroBatch) -> None:
    """Emit an outcome for each task, plus a media row and download task for each added file."""
    site, tasks = batch.site, batch.cache(tasks)
    project_ids = tasks.select("project_id")
    assignment_ids = tasks.select(F.col("task_assignment_id").alias("assignment_id"))
    listings = prefilter_by_keys(site.read(PROJECT_LISTINGS), project_ids)
    api = ApiLookups(
        prefilter_by_keys(site.read(PROJECT_DOCUMENTS), project_ids),
        prefilter_by_keys(site.read(TASK_DOCUMENTS), assignment_ids),
        batch.cache(get_latest_media(listings, *MEDIA_FIELDS, "fetch_id")),
    )
    _emit_outcomes(tasks, batch, api, HANDLERS)
    files = match_files(tasks, api.media)
    emit_media(files, batch)
    DOWNLOAD_TASKS.publish(batch, download_tasks(files))


ENRICHER = ENRICHMENT_TASKS.consumer("platform-enricher", enrich_batch)


def platform_event_enrichment(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    handlers: Sequence[Handler] = HANDLERS,
) -> DataFrame:
    """Look up each platform task's API document and mark the task succeeded, failed or skipped.

    Returns one row per deduplicated event. Failures include an error category that determines
    whether they are retryable. Unhandled event types are skipped and counted.
    """
    site = Site(spark, data_dir, settings)
    with create_one_time_batch(
        site, "platform-event-enrichment", handlers=handlers
    ) as batch:
        _emit_outcomes(
            batch.cache(read_tasks(site)), batch, _load_api_lookups(site), handlers
        )
    event_columns = (*POSITION, "trace_id", "event_type", "project_id")
    outcomes = site.table(OUTCOMES).read()
    return outcomes.select(
        *event_columns, "handler", "outcome", "error", "error_category"
    )


def get_final_outcomes(site: Site) -> DataFrame:
    """Return one outcome per event: its successful attempt if any, otherwise its last attempt.

    Reads the outcomes table if it exists, and otherwise computes outcomes from the raw log.
    """
    if not (outcomes_table := site.table(OUTCOMES)).exists():
        return enrich(read_tasks(site), _load_api_lookups(site))
    order_by = [F.col("outcome") != "succeeded", F.desc("retry_count"), "error"]
    return top_n_per_key(
        outcomes_table.read(), POSITION, order_by, 1, rank="place"
    ).drop("place")


def handler_outcome_tally(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count enrichment outcomes and list errors per event type, including unhandled types.

    New platform event types appear as ``unhandled``, and handlers with failed lookups list their
    distinct errors. Retries are not counted as additional events.
    """
    site = Site(spark, data_dir, settings)
    outcomes = get_final_outcomes(site)
    succeeded, failed, skipped = (
        F.count_if(F.col("outcome") == n).alias(n) for n in OUTCOME_NAMES
    )
    return outcomes.groupBy(
        "event_type", coalesce_text("handler", "unhandled").alias("handler")
    ).agg(
        F.count("*").alias("total"),
        succeeded,
        failed,
        F.count_if(F.col("error_category").isin(PERMANENT, AUTH)).alias(
            "failed_permanent"
        ),
        skipped,
        F.count_distinct("project_id").alias("project_count"),
        F.sort_array(F.collect_set("error")).alias("errors"),
    )
