"""Track cabinet tasks from assignment to form completion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.text import clean
from claimlake.functions.times import iso_time
from claimlake.operators.frames import split_rejected
from claimlake.operators.joins import lookup, prefilter_by_keys
from claimlake.operators.keyed import last_per_key
from claimlake.operators.merge import latest_wins_rule
from claimlake.operators.messages import to_messages
from claimlake.plans.forms.cabinets import (
    FORM_COLUMNS,
    PHOTOS,
    extract_form_photos,
    with_form_columns,
)
from claimlake.plans.forms.tasks import (
    CABINET_TEMPLATES,
    COMPLETED,
    STATUSES,
    task_rejection_reason,
)
from claimlake.plans.platform.api import get_latest_documents
from claimlake.plans.quarantine import quarantine
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import PROJECT_LISTINGS, TASK_DOCUMENTS, TASK_EVENTS
from claimlake.sources.tables import TableSpec
from claimlake.streaming.memory import deduplicate_across_batches
from claimlake.streaming.microbatch import MicroBatch
from claimlake.streaming.workers import Worker, drain

SUBMISSIONS = TableSpec(
    "cabinets/submissions",
    merge=latest_wins_rule(["assignment_id"], ["updated_at", "message_id"]),
)
COMPLETIONS = TableSpec("cabinets/completions")

_EVENT_COLUMNS = (
    "assignment_id",
    "event_id",
    "project_id",
    "task_id",
    "task_name",
    "task_status",
)


def _get_current_forms(documents: DataFrame) -> DataFrame:
    columns = {
        "project_id": clean("task.project_id"),
        "form_groups": "form_groups",
        **{
            name: f"task.{name}"
            for name in ("form_id", "form_response_id", "assignor_email")
        },
        **{
            name: iso_time(f"task.{name}")
            for name in ("date_assigned", "date_completed")
        },
        **{
            f"customer_{name}": f"external_link.{name}"
            for name in ("first_name", "last_name", "email", "phone")
        },
    }
    return get_latest_documents(documents, "assignment_id", columns)


def _check_events(events: DataFrame) -> DataFrame:
    cabinet_events = events.filter(F.col("task_id").isin(*CABINET_TEMPLATES))
    return cabinet_events.withColumn(
        "reason", task_rejection_reason(CABINET_TEMPLATES, STATUSES)
    )


def _is_valid_completion() -> Column:
    return F.col("reason").isNull() & (F.col("task_status") == COMPLETED)


def _with_forms(events: DataFrame, forms: DataFrame) -> DataFrame:
    """Add a ``form`` struct to each valid completion, or a rejection ``reason`` if it has none."""
    pivoted_forms = with_form_columns(forms.drop("project_id"))
    form = F.struct(*pivoted_forms.drop("assignment_id").columns).alias("form")
    join_key = {"assignment_id": F.when(_is_valid_completion(), F.col("assignment_id"))}
    joined = lookup(events, pivoted_forms.select("assignment_id", form), join_key)
    missing_form_reason = F.when(
        _is_valid_completion() & F.col("form").isNull(), "no_document"
    )
    return joined.withColumn("reason", F.coalesce(missing_form_reason, "reason"))


def _build_submissions(events: DataFrame) -> DataFrame:
    latest_events = last_per_key(
        events.select(*_EVENT_COLUMNS, "form", *TASK_EVENTS.order),
        ["assignment_id"],
        TASK_EVENTS.order,
        created_at=F.min("enqueued_at"),
        updated_at=F.max("enqueued_at"),
    )
    return latest_events.select(
        *_EVENT_COLUMNS, "form.*", "created_at", "updated_at", "message_id"
    )


def _track_submissions(checked: DataFrame, batch: MicroBatch) -> None:
    events = deduplicate_across_batches(batch, checked, TASK_EVENTS.identity)
    completed_ids = events.filter(_is_valid_completion()).select("assignment_id")
    documents = prefilter_by_keys(batch.site.read(TASK_DOCUMENTS), completed_ids)
    forms = batch.cache(
        _get_current_forms(documents).join(completed_ids.distinct(), "assignment_id")
    )
    listings = prefilter_by_keys(
        batch.site.read(PROJECT_LISTINGS), forms.select("project_id")
    )
    batch.emit(PHOTOS, extract_form_photos(forms, listings))

    valid_events, rejected_events = split_rejected(
        batch.cache(_with_forms(events, forms))
    )
    quarantine(batch, rejected_events.drop("form"))
    completions = valid_events.filter(F.col("form").isNotNull()).select(
        *_EVENT_COLUMNS, "form.*"
    )
    batch.emit(
        COMPLETIONS, to_messages(completions, "cabinet-completed", "assignment_id")
    )
    batch.emit(SUBMISSIONS, _build_submissions(valid_events))


CABINET_TRACKER = Worker(
    "cabinet-tracker", TASK_EVENTS, _track_submissions, prepare=_check_events
)


def cabinet_task_tracking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream cabinet task events into a table with each task's latest state, and return it.

    For completion events, also store the form's answers and photos and emit a message for the
    vendor export. The returned DataFrame excludes the 36 answer columns.
    """
    site = Site(spark, data_dir, settings)
    drain(site, CABINET_TRACKER)
    return (
        site.table(SUBMISSIONS)
        .read()
        .drop("message_id", *(column.name for column in FORM_COLUMNS))
    )
