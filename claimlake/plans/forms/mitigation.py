"""Publish one denormalized submission for each completed water or fire mitigation task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import build_struct
from claimlake.operators.frames import split_rejected
from claimlake.operators.joins import lookup, prefilter_by_keys
from claimlake.plans.forms.answers import map_answers
from claimlake.plans.forms.tasks import (
    COMPLETED,
    MITIGATION_TEMPLATES,
    task_rejection_reason,
)
from claimlake.plans.platform.api import (
    MEDIA_KEY,
    get_latest_documents,
    get_latest_media,
)
from claimlake.plans.quarantine import quarantine
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import (
    PROJECT_DOCUMENTS,
    PROJECT_LISTINGS,
    TASK_DOCUMENTS,
    TASK_EVENTS,
)
from claimlake.streaming.memory import deduplicate_across_batches
from claimlake.streaming.microbatch import MicroBatch
from claimlake.streaming.topics import Topic
from claimlake.streaming.workers import Worker, drain

SUBMISSIONS = Topic(
    "mitigation-submissions",
    key="event_id",
    schema="""
    message_id bigint, event_id string, assignment_id string, project_id string, task_id string,
    task_name string, date_assigned string, date_completed string, master_filename string,
    type_of_loss string, claim_number string, policy_number string,
    media array<struct<media_id string, name string, description string, url string>>
    """,
)

# Media with these descriptions are attached to every submission for their project.
ASSIGNMENT_SHEETS = ("Water Mitigation Assignment", "Fire/Smoke Mitigation Assignment")
PROJECT_COLUMNS = {
    "master_filename": "project.mfn",
    "type_of_loss": "project.type_of_loss",
    "claim_number": "project.project_number",
    "policy_number": "project.secondary_number",
}
_ITEM_FIELDS = {
    "name": "file_name",
    "description": "media_description",
    "url": "full_download_link",
}
_EVENT_COLUMNS = (
    "message_id",
    "event_id",
    "assignment_id",
    "project_id",
    "task_id",
    "task_name",
)


def check_events(events: DataFrame) -> DataFrame:
    """Add a rejection ``reason``, which is null only for valid mitigation task completions."""
    return events.withColumn(
        "reason", task_rejection_reason(MITIGATION_TEMPLATES, [COMPLETED])
    )


def with_forms(completions: DataFrame, task_documents: DataFrame) -> DataFrame:
    """Add task dates and photo IDs as ``form``, or a rejection ``reason`` if no document exists."""
    referenced_ids = F.flatten(
        F.array_compact(map_answers(lambda _, answer: answer["media_ids"]))
    )
    media_ids = F.array_distinct(referenced_ids).cast("array<string>")
    form = build_struct(
        "task.date_assigned", "task.date_completed", media_ids=media_ids
    )
    forms = get_latest_documents(task_documents, "assignment_id", {"form": form})
    reason = F.when(F.col("form").isNull(), "no_document")
    return lookup(completions, forms, ["assignment_id"]).withColumn("reason", reason)


def build_submissions(
    completions: DataFrame, project_documents: DataFrame, media: DataFrame
) -> DataFrame:
    """Enrich completions with project details, form photos and the project's assignment sheets.

    Photos and sheets use separate equi-joins to avoid joining each completion to every file in
    its project.
    """
    media_items = F.collect_list(build_struct("media_id", **_ITEM_FIELDS))
    media_refs = completions.withColumn("media_id", F.explode("form.media_ids"))
    form_media = lookup(media_refs, media, MEDIA_KEY, "inner")
    photos = form_media.groupBy("message_id").agg(media_items.alias("photos"))
    sheet_media = media.filter(F.col("media_description").isin(*ASSIGNMENT_SHEETS))
    sheets = sheet_media.groupBy("project_id").agg(media_items.alias("sheets"))

    projects = get_latest_documents(project_documents, "project_id", PROJECT_COLUMNS)
    project_details = projects.join(sheets, "project_id", "full")
    joined = lookup(
        completions.join(photos, "message_id", "left"), project_details, ["project_id"]
    )
    attachments = F.array_union(
        F.coalesce("photos", F.array()), F.coalesce("sheets", F.array())
    )
    return joined.select(
        *_EVENT_COLUMNS,
        "form.date_assigned",
        "form.date_completed",
        *PROJECT_COLUMNS,
        F.sort_array(attachments).alias("media"),
    )


def _track_submissions(checked: DataFrame, batch: MicroBatch) -> None:
    valid_events, rejected_events = split_rejected(
        deduplicate_across_batches(batch, checked, TASK_EVENTS.identity)
    )
    task_documents = prefilter_by_keys(
        batch.site.read(TASK_DOCUMENTS), valid_events.select("assignment_id")
    )
    completions, unmatched_events = split_rejected(
        batch.cache(with_forms(valid_events, task_documents))
    )
    quarantine(batch, rejected_events.unionByName(unmatched_events.drop("form")))

    project_documents, listings = (
        prefilter_by_keys(batch.site.read(source), completions.select("project_id"))
        for source in (PROJECT_DOCUMENTS, PROJECT_LISTINGS)
    )
    media = batch.cache(get_latest_media(listings, *_ITEM_FIELDS.values()))
    SUBMISSIONS.publish(batch, build_submissions(completions, project_documents, media))


MITIGATION_TRACKER = Worker(
    "mitigation-tracker", TASK_EVENTS, _track_submissions, prepare=check_events
)


def mitigation_task_tracking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream completed mitigation tasks into enriched submissions, and return them.

    Each submission contains everything the contractor needs in one message: claim identifiers,
    form photos and the project's assignment sheets. Events that produce no submission are
    quarantined with a rejection reason.
    """
    site = Site(spark, data_dir, settings)
    drain(site, MITIGATION_TRACKER)
    return SUBMISSIONS.read(site)
