"""Schemas, keys and sources of the seven entity tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlake.operators.conform import conform_to_schema, merge_schemas
from claimlake.operators.keyed import last_non_null_per_key
from claimlake.operators.merge import MergeRule
from claimlake.plans.entities import rows
from claimlake.plans.platform.api import MEDIA_FIELDS
from claimlake.plans.platform.media import read_files
from claimlake.site import Site
from claimlake.sources.inputs import (
    ARRIVAL_ORDER,
    FETCH_ORDER,
    PROJECT_DOCUMENTS,
    PROJECT_LISTINGS,
    TASK_DOCUMENTS,
)
from claimlake.sources.instalments import with_audit_timestamps
from claimlake.sources.tables import TableSpec

# The event and the response that last wrote a row, and when it was last enriched from the API.
_AUDIT_COLUMNS = "trace_id string, fetch_id bigint, last_enriched_at timestamp"


@dataclass(frozen=True)
class Entity:
    """Definition of an entity table.

    Attributes:
        columns: The declared columns as DDL; timestamp and audit columns are appended to them.
        collect: Returns the table's source rows, including the ``order`` columns.
        order: Ordering columns, starting with the row's timestamp.
        is_enriched: Whether every write also sets ``last_enriched_at``.
        append_only: Whether to append rows without deduplicating on the declared key.
        only_if: Condition on the stored and incoming rows that must hold for an update to apply.
    """

    name: str
    keys: tuple[str, ...]
    columns: str
    collect: Callable[[Site], DataFrame]
    order: tuple[str, ...] = FETCH_ORDER
    is_enriched: bool = True
    append_only: bool = False
    only_if: Callable[[Column, Column], Column] | None = None

    @property
    def declared(self) -> StructType:
        return StructType.fromDDL(
            f"{self.columns}, created_at timestamp, updated_at timestamp"
        )

    @property
    def schema(self) -> StructType:
        return merge_schemas(self.declared, StructType.fromDDL(_AUDIT_COLUMNS))

    @property
    def table(self) -> TableSpec:
        merge_rule = (
            None if self.append_only else MergeRule(self.keys, only_if=self.only_if)
        )
        return TableSpec(f"entities/{self.name}", merge=merge_rule)

    def keyed(self, df: DataFrame) -> DataFrame:
        """Drop rows with a null in any key column."""
        return df.dropna(subset=list(self.keys))

    def as_batch(self, df: DataFrame, load_timestamp: datetime) -> DataFrame:
        """Deduplicate by key unless append-only, add timestamps and conform to the schema."""
        if not self.append_only:
            latest_fetch_id = F.max_by("fetch_id", F.struct(*self.order))
            df = last_non_null_per_key(
                df, self.keys, self.order, fetch_id=latest_fetch_id
            )
        return self.conformed(with_audit_timestamps(df, load_timestamp))

    def conformed(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Conform timestamped rows to the table schema, keeping ``extra_cols`` at the end."""
        if self.is_enriched:
            df = df.withColumn("last_enriched_at", F.col("updated_at"))
        return conform_to_schema(
            df, merge_schemas(self.schema, df.select(*extra_cols).schema)
        )


def _template_changed(stored: Column, incoming: Column) -> Column:
    """Detect changes by ``modified_date``, since every task document repeats its template."""
    return stored["modified_date"].isNull() | (
        stored["modified_date"] != incoming["modified_date"]
    )


def _read_listed_files(site: Site) -> DataFrame:
    return (
        read_files(site, *MEDIA_FIELDS, "fetch_id")
        .filter("is_listed")
        .drop("is_listed")
    )


PROJECTS = Entity(
    "projects",
    ("project_id",),
    """
    project_id string, project_number string, master_file_name string, secondary_number string,
    status string, created_date string, date_of_loss string, type_of_loss string,
    cause_of_loss string, loss_description string, customer_first_name string,
    customer_last_name string, street1 string, city string, state_province string,
    zip_postcode string, primary_email string, primary_phone string
    """,
    lambda site: rows.document_rows(
        site.read(PROJECT_DOCUMENTS), rows.project_columns()
    ),
    is_enriched=False,
)
CONTACTS = Entity(
    "contacts",
    ("project_id", "contact_email", "contact_type"),
    """
    origin string, fetch_id bigint, position int, fetched_at timestamp, project_id string,
    contact_email string, contact_type string, first_name string, last_name string,
    phone_number string, phone_country_code bigint, is_primary_contact boolean,
    master_file_name string, task_assignment_id string
    """,
    lambda site: rows.contact_rows(
        site.read(PROJECT_DOCUMENTS), site.read(TASK_DOCUMENTS)
    ),
    append_only=True,
)
MEDIA = Entity(
    "media",
    ("media_id",),
    "partition_id bigint, msg_offset bigint, trace_id string, project_id string, media_id string, "
    + ", ".join(f"{name} string" for name in MEDIA_FIELDS),
    _read_listed_files,
    order=ARRIVAL_ORDER,
    append_only=True,
)
TASKS = Entity(
    "tasks",
    ("assignment_id",),
    """
    assignment_id bigint, task_id bigint, task_name string, project_id string, form_id string,
    form_response_id string, status string, assignee_id bigint, assignor_id bigint,
    assignor_email string, date_assigned string, date_completed string, stp_enabled boolean,
    mfn string
    """,
    lambda site: rows.document_rows(site.read(TASK_DOCUMENTS), rows.task_columns()),
)
TASK_TEMPLATES = Entity(
    "task_templates",
    ("task_id",),
    """
    task_id bigint, comp_id bigint, name string, description string, form_id string,
    form_name string, enabled boolean, allow_resubmit boolean, modified_by string,
    modified_date string
    """,
    lambda site: rows.document_rows(site.read(TASK_DOCUMENTS), rows.template_columns()),
    only_if=_template_changed,
)
EXTERNAL_LINKS = Entity(
    "external_links",
    ("link_id",),
    """
    link_id bigint, assignment_id bigint, project_id string, link_code string, url string,
    notification_access_method string, country_id bigint, state_id bigint, accessed_count int
    """,
    lambda site: rows.document_rows(site.read(TASK_DOCUMENTS), rows.link_columns()),
    is_enriched=False,
)
VIDEO_SESSIONS = Entity(
    "video_collab",
    ("video_collaboration_id",),
    """
    video_collaboration_id bigint, claim_id bigint, claim_number string,
    claim_rep_first_name string, claim_rep_last_name string, claim_rep_full_name string,
    number_of_videos bigint, number_of_photos bigint, session_count bigint,
    total_time_seconds string, created_date string
    """,
    lambda site: rows.video_rows(site.read(PROJECT_LISTINGS)),
)

ENTITIES = (
    PROJECTS,
    CONTACTS,
    MEDIA,
    TASKS,
    TASK_TEMPLATES,
    EXTERNAL_LINKS,
    VIDEO_SESSIONS,
)


def task_document_shapes() -> dict[Entity, rows.Columns]:
    """Map each entity upserted from task documents to its column expressions."""
    return {
        TASKS: rows.task_columns(),
        TASK_TEMPLATES: rows.template_columns(),
        EXTERNAL_LINKS: rows.link_columns(),
    }
