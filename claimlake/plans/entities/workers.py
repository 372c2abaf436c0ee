"""Streaming workers that update the entity tables from API responses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from claimlake.plans.entities import catalog, rows
from claimlake.plans.entities.catalog import Entity
from claimlake.sources.inputs import PROJECT_DOCUMENTS, PROJECT_LISTINGS, TASK_DOCUMENTS
from claimlake.streaming.microbatch import MicroBatch
from claimlake.streaming.workers import Worker


def _emit_entities(
    batch: MicroBatch, rows_by_entity: Mapping[Entity, DataFrame]
) -> None:
    for entity, entity_rows in rows_by_entity.items():
        batch.emit(entity.table, entity.as_batch(entity.keyed(entity_rows), batch.now))


def _write_projects(documents: DataFrame, batch: MicroBatch) -> None:
    rows_by_entity = {
        catalog.PROJECTS: rows.document_rows(documents, rows.project_columns()),
        catalog.CONTACTS: rows.project_contacts(documents),
    }
    _emit_entities(batch, rows_by_entity)


def _write_tasks(documents: DataFrame, batch: MicroBatch) -> None:
    rows_by_entity = {
        catalog.TASKS: rows.document_rows(documents, rows.task_columns()),
        catalog.TASK_TEMPLATES: rows.document_rows(documents, rows.template_columns()),
        catalog.EXTERNAL_LINKS: rows.document_rows(documents, rows.link_columns()),
        catalog.CONTACTS: rows.link_contacts(documents),
    }
    _emit_entities(batch, rows_by_entity)


def _write_videos(listings: DataFrame, batch: MicroBatch) -> None:
    _emit_entities(batch, {catalog.VIDEO_SESSIONS: rows.video_rows(listings)})


ENTITY_WRITERS = (
    Worker(
        "project-entity-writer", PROJECT_DOCUMENTS, _write_projects, needs_order=True
    ),
    Worker("task-entity-writer", TASK_DOCUMENTS, _write_tasks, needs_order=True),
    Worker("video-entity-writer", PROJECT_LISTINGS, _write_videos, needs_order=True),
)
