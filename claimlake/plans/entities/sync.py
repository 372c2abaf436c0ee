"""Event-driven entity table updates, with lineage back to each source event."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import alias_columns
from claimlake.operators.frames import union_by_name
from claimlake.operators.joins import lookup, prefilter_by_keys
from claimlake.operators.keyed import first_per_key, last_non_null_per_key, last_per_key
from claimlake.operators.merge import MergeRule
from claimlake.plans.entities import catalog, rows
from claimlake.plans.entities.catalog import Entity
from claimlake.plans.entities.projects import PATCHED_PROJECTS, build_partial_updates
from claimlake.plans.platform import enrichment, kinds
from claimlake.plans.platform.api import (
    filter_successful_listings,
    filter_successful_responses,
)
from claimlake.plans.platform.events import INGESTER
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import (
    ARRIVAL_ORDER,
    FETCH_ORDER,
    POSITION,
    PROJECT_DOCUMENTS,
    PROJECT_LISTINGS,
    TASK_DOCUMENTS,
)
from claimlake.sources.instalments import event_audit_timestamps
from claimlake.streaming.memory import deduplicate_across_batches
from claimlake.streaming.microbatch import MicroBatch
from claimlake.streaming.workers import Worker, drain


class _EventDocuments:
    """Events joined on ``key`` to the latest successfully fetched API document."""

    def __init__(
        self, batch: MicroBatch, events: DataFrame, responses: DataFrame, key: str
    ):
        relevant_responses = prefilter_by_keys(
            filter_successful_responses(responses), events.select(key)
        )
        self.documents = batch.cache(
            last_per_key(relevant_responses, [key], FETCH_ORDER)
        )
        matched_events = lookup(
            events, self.documents.select(key, "fetch_id"), [key], "inner"
        )
        self._events = matched_events.select(*ARRIVAL_ORDER, "trace_id", "fetch_id")

    def writes(self, document_rows: DataFrame) -> DataFrame:
        """Return each document row once per event that references its document."""
        return lookup(self._events, document_rows, ["fetch_id"], "inner")


def _timestamp_aggregates() -> dict[str, Column]:
    return {"created_at": F.min("enqueued_at"), "updated_at": F.max("enqueued_at")}


def _upsert(batch: MicroBatch, entity: Entity, updates: DataFrame) -> None:
    latest = last_per_key(
        entity.keyed(updates), entity.keys, ARRIVAL_ORDER, **_timestamp_aggregates()
    )
    batch.emit(
        replace(entity.table, merge=MergeRule(entity.keys)), entity.conformed(latest)
    )


def _patch_projects(batch: MicroBatch, fetched: DataFrame, updates: DataFrame) -> None:
    """Patch projects, applying each event's fetched document before its partial update."""
    steps = (
        df.withColumn("step", F.lit(step)) for step, df in enumerate([fetched, updates])
    )
    latest = last_non_null_per_key(
        union_by_name(steps),
        catalog.PROJECTS.keys,
        (*ARRIVAL_ORDER, "step"),
        **_timestamp_aggregates()
    )
    update_columns = updates.drop(*ARRIVAL_ORDER).columns
    batch.emit(PATCHED_PROJECTS, catalog.PROJECTS.conformed(latest, *update_columns))


def _sync_entities(outcomes: DataFrame, batch: MicroBatch) -> None:
    site, event_type = batch.site, F.col("event_type")
    events = batch.cache(outcomes.filter(F.col("outcome") == "succeeded"))

    first_events = first_per_key(events, ["project_id"], ARRIVAL_ORDER)
    new_project_events = deduplicate_across_batches(batch, first_events, ["project_id"])
    projects = _EventDocuments(
        batch, new_project_events, site.read(PROJECT_DOCUMENTS), "project_id"
    )
    fetched = projects.writes(
        rows.document_rows(projects.documents, rows.project_columns())
    )
    _patch_projects(batch, fetched, build_partial_updates(events))

    renamed_events = events.withColumnRenamed("task_assignment_id", "assignment_id")
    task_events = renamed_events.filter(event_type.isin(*kinds.TASK_KINDS))
    tasks = _EventDocuments(
        batch, task_events, site.read(TASK_DOCUMENTS), "assignment_id"
    )
    for entity, columns in catalog.task_document_shapes().items():
        _upsert(
            batch, entity, tasks.writes(rows.document_rows(tasks.documents, columns))
        )

    video_listings = filter_successful_listings(site.read(PROJECT_LISTINGS), "video")
    videos = _EventDocuments(
        batch,
        events.filter(event_type.isin(*kinds.VIDEO_KINDS)),
        video_listings,
        "project_id",
    )
    _upsert(
        batch, catalog.VIDEO_SESSIONS, videos.writes(rows.video_rows(videos.documents))
    )

    for event_documents, extract_contacts in (
        (projects, rows.project_contacts),
        (tasks, rows.link_contacts),
    ):
        contacts = catalog.CONTACTS.keyed(
            event_documents.writes(extract_contacts(event_documents.documents))
        )
        timestamped = contacts.withColumns(event_audit_timestamps())
        batch.emit(
            catalog.CONTACTS.table, catalog.CONTACTS.conformed(timestamped, *POSITION)
        )


# The enricher appends the media rows itself.
ENTITY_SYNC = (
    INGESTER,
    enrichment.ENRICHER,
    Worker("entity-syncer", enrichment.OUTCOMES, _sync_entities),
)


def build_audit_trail(site: Site) -> DataFrame:
    """Return one audit row per stored entity, deduplicating append-only tables by key."""

    def read_audit_rows(entity: Entity) -> DataFrame:
        stored = site.table(entity.table).read()
        if entity.append_only:
            is_from_task = (
                F.col("origin") == "link"
                if entity is catalog.CONTACTS
                else F.lit(False)
            )
            stored = last_per_key(
                stored.withColumn("from_task", is_from_task).drop("created_at"),
                entity.keys,
                ("updated_at", *POSITION, "from_task"),
                created_at=F.min("updated_at"),
            )
        entity_id = F.concat_ws(
            "|", *(F.col(name).cast("string") for name in entity.keys)
        )
        id_columns = alias_columns(
            {"table_name": F.lit(entity.name), "entity_id": entity_id}
        )
        return stored.select(
            *id_columns, "trace_id", "fetch_id", *event_audit_timestamps()
        )

    return union_by_name(map(read_audit_rows, catalog.ENTITIES))


def event_driven_entity_sync(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sync the seven entity tables from platform events and return the audit trail.

    Only entities referenced by an event are written, and a project's document is written only
    for its first event. Every row records its source event and API response, so an incorrect
    value can be traced.
    """
    site = Site(spark, data_dir, settings)
    drain(site, *ENTITY_SYNC)
    return build_audit_trail(site)
