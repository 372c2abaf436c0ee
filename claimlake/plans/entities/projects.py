"""Apply platform event updates to the projects table and identify missing projects."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlake.functions.expressions import is_true, alias_columns
from claimlake.functions.text import clean
from claimlake.operators.conform import conform_to_schema
from claimlake.operators.keyed import last_non_null_per_key
from claimlake.operators.merge import MergeRule
from claimlake.plans.entities.catalog import PROJECTS
from claimlake.plans.entities.loads import load_entity
from claimlake.plans.platform import kinds
from claimlake.plans.platform.api import filter_successful_responses
from claimlake.plans.platform.events import (
    ENRICHMENT_TASKS,
    identify_valid_events,
    parse_events,
    read_tasks,
)
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import (
    ARRIVAL_ORDER,
    FETCH_ORDER,
    PLATFORM_MESSAGES,
    PROJECT_DOCUMENTS,
)
from claimlake.sources.instalments import with_audit_timestamps
from claimlake.streaming.microbatch import MicroBatch, create_one_time_batch

# The projects table configured for partial updates: nulls do not overwrite stored values.
PATCHED_PROJECTS = replace(
    PROJECTS.table, merge=MergeRule(PROJECTS.keys, skip_nulls=True)
)
UPDATING_KINDS = (kinds.FILE_NAME_ADDED, *kinds.PROJECT_UPDATE_KINDS)

_OUTPUT_SCHEMA = """
    project_id string, project_number string, status string, primary_email string,
    master_file_name string, policyholder_invited_at timestamp, policyholder_joined_at timestamp,
    xa_autolink_fail boolean, xa_autolink_fail_at timestamp
"""


def _event_update_columns() -> dict[str, Column]:
    """Return the columns updated by events; each is null for event types that do not set it."""
    event_type = F.col("event_type")
    enqueued_at = F.col("enqueued_at")
    return {
        "master_file_name": F.when(
            event_type == kinds.FILE_NAME_ADDED, F.col("master_file_name")
        ),
        "policyholder_invited_at": F.when(
            event_type == kinds.POLICYHOLDER_INVITED, enqueued_at
        ),
        "policyholder_joined_at": F.when(
            event_type == kinds.POLICYHOLDER_JOINED, enqueued_at
        ),
        "xa_autolink_fail": F.when(event_type == kinds.AUTO_LINK_FAILED, True),
        "xa_autolink_fail_at": F.when(
            event_type == kinds.AUTO_LINK_FAILED, enqueued_at
        ),
    }


def build_partial_updates(tasks: DataFrame) -> DataFrame:
    """Return a partial project row for each event that updates a column."""
    events = tasks.filter(F.col("event_type").isin(*UPDATING_KINDS))
    return events.select(
        *ARRIVAL_ORDER,
        "trace_id",
        "project_id",
        *alias_columns(_event_update_columns()),
    )


def _update_projects(tasks: DataFrame, batch: MicroBatch) -> None:
    updates = last_non_null_per_key(
        build_partial_updates(tasks), PROJECTS.keys, ARRIVAL_ORDER
    )
    batch.emit(PATCHED_PROJECTS, with_audit_timestamps(updates, batch.now))


PROJECT_UPDATER = ENRICHMENT_TASKS.consumer("project-updater", _update_projects)


def project_event_updates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert partial updates from events into the projects table, preserving omitted columns.

    Policyholder invitations and joins, auto-link failures and new file names arrive only as events.
    Each column takes its value from the latest event that sets it, and new projects are inserted.
    Returns one row per project with selected stored columns and those updated by events.
    """
    site = Site(spark, data_dir, settings)
    load_entity(site, PROJECTS)
    with create_one_time_batch(site, "project-event-updates") as batch:
        _update_projects(read_tasks(site, *UPDATING_KINDS), batch)
    return conform_to_schema(
        site.table(PROJECTS.table).read(), StructType.fromDDL(_OUTPUT_SCHEMA)
    )


def projects_to_fetch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the projects referenced by events that were not yet stored at the cutover.

    Fetching from this list makes one API call per project instead of one per event. The ``found``
    column indicates whether the project has since been fetched successfully.
    """
    events = identify_valid_events(
        parse_events(PLATFORM_MESSAGES.read(spark, data_dir)), settings.now()
    )
    referenced_df = events.groupBy("project_id").agg(
        F.count("*").alias("event_count"),
        F.min("enqueued_at").alias("first_enqueued_at"),
    )
    documents = filter_successful_responses(PROJECT_DOCUMENTS.read(spark, data_dir))
    fetched_df = documents.groupBy("project_id").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max_by("project.project_number", F.struct(*FETCH_ORDER)).alias(
            "project_number"
        ),
    )
    is_stored = is_true(F.col("first_fetched_at") < settings.cutover)
    missing_df = referenced_df.join(fetched_df, "project_id", "left").filter(~is_stored)
    return missing_df.select(
        *referenced_df.columns,
        F.col("first_fetched_at").isNotNull().alias("found"),
        clean("project_number").alias("project_number"),
    )
