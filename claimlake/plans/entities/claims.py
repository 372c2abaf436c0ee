"""Claim-level aggregates across the estimate and platform domains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import alias_columns, coalesce_zero
from claimlake.functions.text import clean
from claimlake.operators.frames import union_by_name
from claimlake.operators.joins import lookup
from claimlake.plans.entities.catalog import TASKS
from claimlake.plans.entities.loads import load_entity
from claimlake.plans.estimates import ingest as estimates
from claimlake.plans.forms.tasks import COMPLETED
from claimlake.plans.platform import events as platform
from claimlake.plans.platform.api import get_project_claims
from claimlake.plans.transfers import inventories
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import PROJECT_DOCUMENTS
from claimlake.streaming.workers import drain

_COUNT_COLUMNS = (
    "estimate_events",
    "assignments",
    "estimate_files",
    "projects",
    "platform_events",
    "platform_files",
    "tasks",
    "tasks_completed",
)


def _aggregate_activity(events: DataFrame, key_col: str, count_alias: str) -> DataFrame:
    time_bounds = {
        "first_event_at": F.min("enqueued_at"),
        "last_event_at": F.max("enqueued_at"),
    }
    return events.groupBy(key_col).agg(
        F.count("*").alias(count_alias), *alias_columns(time_bounds)
    )


def _aggregate_estimate_activity(site: Site) -> DataFrame:
    events = estimates.read_tasks(site.spark, site.data_dir, "claim_number")
    events = events.withColumn("claim_number", clean("claim_number"))
    claims_by_trace = events.select("trace_id", "claim_number").distinct()
    inventory = site.table(inventories.INVENTORY).read().select("trace_id", "media_id")
    files = lookup(inventory, claims_by_trace, ["trace_id"], "inner")
    distinct_counts = (
        df.groupBy("claim_number").agg(F.count_distinct(id_col).alias(count_alias))
        for df, id_col, count_alias in (
            (events, "assignment_id", "assignments"),
            (files, "media_id", "estimate_files"),
        )
    )
    return union_by_name(
        [
            _aggregate_activity(events, "claim_number", "estimate_events"),
            *distinct_counts,
        ]
    )


def _aggregate_platform_activity(site: Site) -> DataFrame:
    """Aggregate by project before joining to claims, so each project joins as only a few rows."""
    projects = get_project_claims(site.read(PROJECT_DOCUMENTS))
    files = site.table(inventories.PLATFORM_ATTACHMENTS).read()
    tasks = site.stored_or(TASKS.table, lambda: load_entity(site, TASKS))
    completed_count = F.count_if(F.col("status") == COMPLETED).alias("tasks_completed")
    project_metrics = union_by_name(
        [
            _aggregate_activity(
                platform.read_tasks(site), "project_id", "platform_events"
            ),
            files.groupBy("project_id").agg(F.count("*").alias("platform_files")),
            tasks.groupBy("project_id").agg(
                F.count("*").alias("tasks"), completed_count
            ),
        ]
    )
    project_counts = projects.withColumn("projects", F.lit(1))
    return union_by_name(
        [project_counts, lookup(project_metrics, projects, ["project_id"], "inner")]
    )


def claim_overview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per claim with its event, assignment, project, task and file counts.

    A claim present in only one domain has zero counts for the other, which exposes broken
    cross-domain references.
    """
    site = Site(spark, data_dir, settings)
    drain(site, inventories.INVENTORY_WRITER, inventories.ATTACHMENT_WRITER)
    partial_aggregates = union_by_name(
        [_aggregate_estimate_activity(site), _aggregate_platform_activity(site)]
    ).dropna(subset=["claim_number"])
    return partial_aggregates.groupBy("claim_number").agg(
        *(coalesce_zero(F.sum(name)).alias(name) for name in _COUNT_COLUMNS),
        F.min("first_event_at").alias("first_event_at"),
        F.max("last_event_at").alias("last_event_at"),
    )
