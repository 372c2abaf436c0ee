"""Load the entity tables from recorded API documents, individually or all at once."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import alias_columns
from claimlake.functions.json_text import to_json
from claimlake.functions.text import clean
from claimlake.operators.conform import dropped_columns
from claimlake.operators.frames import checkpoint, create_literal_df, union_by_name
from claimlake.plans.entities import catalog, rows
from claimlake.plans.entities.catalog import ENTITIES, Entity
from claimlake.plans.platform.api import filter_successful_responses
from claimlake.session import run_in_parallel
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import TASK_DOCUMENTS
from claimlake.sources.instalments import get_load_increments
from claimlake.sources.tables import BatchId, TableSpec

LOAD_REPORT = TableSpec("entities/load_report", snapshot=True)

_REPORT_SCHEMA = "table_name string, dropped_fields array<string>, error string"


@dataclass(frozen=True)
class LoadResult:
    """Result of loading one table: its input rows on success, or the error on failure."""

    entity: Entity
    received: DataFrame | None = None
    error: Exception | None = None

    @property
    def dropped_fields(self) -> list[str]:
        """Input columns that are not in the table schema, excluding ordering columns."""
        if self.received is None:
            return []
        return dropped_columns(
            self.received.drop(*self.entity.order), self.entity.schema
        )


def _batch_id(site: Site, entity: Entity, increment_index: int) -> BatchId:
    return site.backfill(f"{entity.name}-load", increment_index)


def _write_entity(site: Site, entity: Entity, source_df: DataFrame) -> None:
    for index, increment in enumerate(get_load_increments(site.settings)):
        batch_df = entity.as_batch(
            source_df.filter(increment.covers(entity.order[0])), increment.stamp
        )
        site.table(entity.table).write(batch_df, _batch_id(site, entity, index))


def load_entity(site: Site, entity: Entity) -> DataFrame:
    """Run the historical load, then the incremental one; return the table without audit columns."""
    _write_entity(site, entity, entity.keyed(entity.collect(site)))
    return site.table(entity.table).read().select(*entity.declared.names)


def load_entities(
    site: Site, entities: Sequence[Entity] = ENTITIES
) -> list[LoadResult]:
    """Load tables in parallel and write a report. A failed load does not stop the others."""

    def try_load(entity: Entity) -> LoadResult:
        try:
            source_df = checkpoint(entity.keyed(entity.collect(site)))
            _write_entity(site, entity, source_df)
        except Exception as error:
            return LoadResult(entity, error=error)
        return LoadResult(entity, source_df)

    results = run_in_parallel(site.spark, try_load, entities)
    report_rows = [
        (x.entity.name, x.dropped_fields, x.error and str(x.error)) for x in results
    ]
    site.table(LOAD_REPORT).write(
        create_literal_df(site.spark, report_rows, _REPORT_SCHEMA)
    )
    return results


def _collect_row_counts(site: Site, results: Sequence[LoadResult]) -> DataFrame:
    """Count each table's input rows and the rows on disk after each of the two load increments."""
    stage_dfs = [
        create_literal_df(
            site.spark,
            [(result.entity.name,) for result in results],
            "table_name string",
        )
    ]
    for result in results:
        table = site.table(result.entity.table)
        table_name = F.lit(result.entity.name).alias("table_name")
        key = F.array(
            *(F.col(key_col).cast("string") for key_col in result.entity.keys)
        )
        stage_dfs += [
            result.received.select(table_name, F.lit(True).alias("received")),
            table.read_before(_batch_id(site, result.entity, 1)).select(
                table_name, F.lit(True).alias("first")
            ),
            table.read().select(table_name, key.alias("key")),
        ]
    return (
        union_by_name(stage_dfs)
        .groupBy("table_name")
        .agg(
            F.count("received").alias("rows_received"),
            F.count("first").alias("rows_after_first"),
            F.count("key").alias("rows_stored"),
            F.count_distinct("key").alias("distinct_keys"),
        )
    )


def platform_entity_writer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load all seven entity tables (five upserted, two appended) and report their row counts.

    Returns one row per table with its input row count and its row count after each load increment,
    read back from disk. If a table fails, the others complete before the error is raised.
    """
    site = Site(spark, data_dir, settings)
    results = load_entities(site)
    if errors := [result.error for result in results if result.error]:
        raise ExceptionGroup(
            "Some entity tables were not written; all others were.", errors
        )
    return _collect_row_counts(site, results)


def project_table_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert fetched project documents into the projects table and return it.

    Returns one row per project, with the customer and address fields flattened. The historical
    batch is loaded first, then the incremental batch is merged in. Within a batch, each column
    takes its last non-null value; the merge overwrites matched rows except for ``created_at``.
    """
    return load_entity(Site(spark, data_dir, settings), catalog.PROJECTS)


def contact_table_append(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append policyholders, claim representatives and link recipients to the contacts table.

    Every successful response appends its contacts without deduplication, which keeps writes cheap;
    ``contact_table_dedup`` deduplicates them later. Contacts without an email address are dropped.
    """
    contacts = load_entity(Site(spark, data_dir, settings), catalog.CONTACTS)
    return contacts.select(*rows.CONTACT_COLUMNS)


def task_table_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cast and upsert fetched task assignments into the tasks table and return it.

    Returns one row per assignment with an integer ID. The historical batch is loaded first, then
    the incremental batch is merged in. Within a batch, each column takes its last non-null value;
    the merge overwrites matched rows except for ``created_at``.
    """
    return load_entity(Site(spark, data_dir, settings), catalog.TASKS)


def task_template_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert task templates, updating a stored row only if its modified date is null or differs.

    Every task document repeats its template, so without this condition each load would update every
    template and make ``updated_at`` meaningless. Returns one row per template.
    """
    return load_entity(Site(spark, data_dir, settings), catalog.TASK_TEMPLATES)


def external_link_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the links sent to policyholders into the external links table and return it.

    Returns one row per link, with its task and delivery method. The historical batch is loaded
    first, then the incremental batch is merged in. Within a batch, each column takes its last
    non-null value; the merge overwrites matched rows except for ``created_at``.
    """
    return load_entity(Site(spark, data_dir, settings), catalog.EXTERNAL_LINKS)


def video_session_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert each project's video session into the video table and return it.

    A report may include other projects' sessions, so a session matching the project takes priority
    over the first one listed. Returns one row per session. The historical batch is loaded first,
    then the incremental batch is merged in. Within a batch, each column takes its last non-null
    value; the merge overwrites matched rows except for ``created_at``.
    """
    return load_entity(Site(spark, data_dir, settings), catalog.VIDEO_SESSIONS)


def entity_retry_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each task document's entity rows as JSON retry records with a common schema.

    A task document yields rows for three tables. As (type, id, JSON) records they can share one
    retry queue, so a failed write can be retried without another API call.
    """
    columns_by_entity = catalog.task_document_shapes()
    documents = filter_successful_responses(TASK_DOCUMENTS.read(spark, data_dir))

    def build_retry_records(entity: Entity) -> DataFrame:
        entity_type = F.lit(entity.name).alias("entity_type")
        columns = columns_by_entity[entity]
        return documents.select(
            "fetch_id",
            entity_type,
            columns[entity.keys[0]].alias("entity_id"),
            clean("task.project_id").alias("project_id"),
            to_json(F.struct(entity_type, "fetched_at", *alias_columns(columns))).alias(
                "record"
            ),
        )

    return union_by_name(map(build_retry_records, columns_by_entity)).dropna(
        subset=["entity_id"]
    )
