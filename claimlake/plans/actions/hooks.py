"""Hooks that request a platform task when a platform or estimate pipeline stage completes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.conditions import ConfigError
from claimlake.functions.text import clean, render_template
from claimlake.operators.frames import union_by_name
from claimlake.operators.joins import lookup
from claimlake.operators.messages import build_envelopes
from claimlake.plans.actions.follow_ups import (
    REVIEW,
    TaskRequest,
    select_project_per_claim,
)
from claimlake.plans.estimates.ingest import read_tasks
from claimlake.plans.platform.enrichment import get_final_outcomes
from claimlake.plans.transfers.inventories import INVENTORY, INVENTORY_WRITER
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import ARRIVAL_ORDER, PROJECT_DOCUMENTS
from claimlake.sources.tables import TableSpec
from claimlake.streaming.microbatch import create_one_time_batch
from claimlake.streaming.workers import drain

HOOK_FIRINGS = TableSpec("actions/hook_firings")
HOOK_REQUESTS = TableSpec("actions/hook_requests")

_REQUEST_OUTPUT_SCHEMA = """
    projectId string, usePrimaryContactAsSender boolean, senderUserName string, type string,
    data struct<customTaskId int, customTaskName string, notificationType string>
"""


def _read_enriched_events(site: Site) -> DataFrame:
    succeeded_df = get_final_outcomes(site).filter(F.col("outcome") == "succeeded")
    source_id = render_template("{partition_id}:{msg_offset}").alias("source_id")
    return succeeded_df.select(source_id, "trace_id", "project_id")


def _read_uploaded_files(site: Site) -> DataFrame:
    """Read stored estimate files, resolving each project from the first event's claim number."""
    drain(site, INVENTORY_WRITER)
    events = read_tasks(site.spark, site.data_dir, "claim_number")
    first_claim = F.min_by(clean("claim_number"), F.struct(*ARRIVAL_ORDER)).alias(
        "claim_number"
    )
    claims = events.groupBy("trace_id").agg(first_claim)
    projects = lookup(
        claims, select_project_per_claim(site.read(PROJECT_DOCUMENTS)), ["claim_number"]
    )
    files = lookup(site.table(INVENTORY).read(), projects, ["trace_id"])
    return files.select(
        render_template("{attempt_id}").alias("source_id"), "trace_id", "project_id"
    )


# Maps (domain, stage) to a reader for its completed records: source_id, trace_id and project_id.
STAGES = {
    ("platform", "enrichment"): _read_enriched_events,
    ("estimate", "upload"): _read_uploaded_files,
}


@dataclass(frozen=True)
class Hook:
    """Builds a task request for each record that completes one of the ``STAGES``."""

    name: str
    domain: str
    stage: str
    request: TaskRequest

    def __post_init__(self) -> None:
        if (self.domain, self.stage) not in STAGES:
            raise ConfigError(
                f"Hook {self.name} needs one of the stages {list(STAGES)}."
            )

    def firings(self, site: Site) -> DataFrame:
        has_project = F.col("project_id").isNotNull()
        return STAGES[self.domain, self.stage](site).select(
            F.lit(self.name).alias("rule_name"),
            "*",
            F.when(has_project, "requested").otherwise("no_project").alias("outcome"),
            F.when(has_project, self.request.body("project_id")).alias("request"),
        )


def _build_link_task_request(
    template_id: int, task_name: str, sender: str | None = None
) -> TaskRequest:
    data = {
        "customTaskId": template_id,
        "customTaskName": task_name,
        "notificationType": "COPY_EXTERNAL_LINK_URL",
    }
    return TaskRequest(REVIEW.task_type, data, sender)


_REVIEW_DATA = _build_link_task_request(456, "Review Enriched Data")
_REVIEW_ESTIMATE = _build_link_task_request(
    789, "Review Estimate", sender="Estimate System"
)
HOOKS = (
    Hook("enrichment_complete", "platform", "enrichment", _REVIEW_DATA),
    Hook("upload_complete", "estimate", "upload", _REVIEW_ESTIMATE),
)


def stage_hook_task_requests(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    hooks: Sequence[Hook] = HOOKS,
) -> DataFrame:
    """Write a task request to the outbox for each enriched event and each stored estimate file.

    Returns one row per hook firing. Firings with no matching project are recorded with no request.
    """
    site = Site(spark, data_dir, settings)
    with create_one_time_batch(site, "stage-hooks", hooks=hooks) as batch:
        firings = batch.cache(union_by_name(hook.firings(site) for hook in hooks))
        batch.emit(HOOK_FIRINGS, firings)
        requests = firings.dropna(subset=["request"])
        batch.emit(
            HOOK_REQUESTS,
            build_envelopes(requests, "task-requests", "trace_id", "request"),
        )
    stored_firings = site.table(HOOK_FIRINGS).read()
    return stored_firings.withColumn(
        "request", F.from_json("request", _REQUEST_OUTPUT_SCHEMA)
    )
