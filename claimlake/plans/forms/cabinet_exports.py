"""Nested JSON exports of cabinet forms: human-readable reports and repair vendor requests."""

from datetime import UTC

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import (
    first_match,
    group_items_by_key,
    build_struct,
    translate,
)
from claimlake.functions.text import as_flag, null_if_empty, trim_whitespace
from claimlake.functions.times import iso_time
from claimlake.operators.frames import with_columns_evaluated_once
from claimlake.operators.joins import lookup, prefilter_by_keys
from claimlake.operators.messages import from_messages
from claimlake.plans.forms.answers import (
    map_answers,
    image_answer,
    typed_answer_columns,
)
from claimlake.plans.forms.cabinet_tracking import COMPLETIONS
from claimlake.plans.forms.cabinets import (
    SECTIONS,
    get_completed_cabinet_forms,
    extract_form_photos,
    with_form_columns,
    with_links,
)
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import PROJECT_LISTINGS, TASK_DOCUMENTS
from claimlake.sources.tables import TableSpec
from claimlake.streaming.microbatch import MicroBatch, create_one_time_batch
from claimlake.streaming.workers import Worker

EXPORT_PARTITION_COLUMNS = ("outcome", "year", "month", "day")
READABLE_REPORTS = TableSpec("cabinets/readable_reports", format="json")
VENDOR_REQUESTS = TableSpec(
    "cabinets/vendor_requests", partition_by=EXPORT_PARTITION_COLUMNS, format="json"
)

SERVICE_LEVEL = "one_hour"
# Vendor codes for cabinet sections and their photo views.
SECTION_CODES = {"lower": "low", "upper": "upp", "full_height": "fh", "island": "isl"}
VIEW_CODES = {
    "cabinet_box": "overview",
    "face_frames_doors_drawers": "face",
    "cabinet_end_panels": "end",
}
IMAGE_TYPES = {"overview_photos": "overview"} | {
    f"{section}_{view}": f"{section_code}_{view_code}"
    for section, section_code in SECTION_CODES.items()
    for view, view_code in VIEW_CODES.items()
}
_REPORT_FIELDS = (
    "question_text",
    "control_id",
    "answer_type",
    "bool_value",
    "text_value",
    "number_value",
)


def _collect_photo_links(forms: DataFrame, listings: DataFrame) -> DataFrame:
    """Return a ``links`` map of media ID to URL for each form that has photos."""
    media_ids = F.flatten(
        F.array_compact(map_answers(lambda _, answer: image_answer(answer)))
    )
    media_id = F.explode(F.array_compact(F.array_distinct(media_ids))).alias("media_id")
    photos = with_links(forms.select("assignment_id", "project_id", media_id), listings)
    links = F.map_from_entries(F.collect_list(F.struct("media_id", "url")))
    return photos.groupBy("assignment_id").agg(links.alias("links"))


def build_readable_reports(forms: DataFrame, listings: DataFrame) -> DataFrame:
    """Replace ``form_groups`` with ``topics``: answers grouped by topic, with photo URLs."""

    def build_image(media_id: Column) -> Column:
        return build_struct(media_id=media_id, url=F.try_element_at("links", media_id))

    def build_topic_entry(group_name: Column, answer: Column) -> Column:
        typed_columns = typed_answer_columns(group_name, answer)
        images = F.transform(F.array_compact(typed_columns["media_ids"]), build_image)
        details = build_struct(
            **{name: typed_columns[name] for name in _REPORT_FIELDS}, images=images
        )
        return build_struct(key=typed_columns["topic"], value=details)

    forms_with_links = forms.join(
        _collect_photo_links(forms, listings), "assignment_id", "left"
    )
    forms_with_entries = with_columns_evaluated_once(
        forms_with_links, entries=F.coalesce(map_answers(build_topic_entry), F.array())
    )
    topics = F.transform(
        group_items_by_key(F.col("entries")),
        lambda topic: build_struct(topic=topic["key"], answers=topic["values"]),
    )
    return forms_with_entries.select(
        *forms.drop("form_groups").columns, topics.alias("topics")
    )


def cabinet_readable_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write one JSON report per completed cabinet form; return one row per form and topic.

    The report is intended for adjusters. It lists every answer in form order, grouped by kitchen
    section, and resolves photo IDs to URLs.
    """
    site = Site(spark, data_dir, settings)
    extra_columns = {"date_completed": iso_time("task.date_completed")}
    with create_one_time_batch(site, "cabinet-readable-report") as batch:
        forms = batch.cache(
            get_completed_cabinet_forms(site.read(TASK_DOCUMENTS), extra_columns)
        )
        batch.emit(
            READABLE_REPORTS, build_readable_reports(forms, site.read(PROJECT_LISTINGS))
        )
    topics = site.table(READABLE_REPORTS).read().select("*", F.inline("topics"))
    return topics.select(
        "assignment_id",
        "topic",
        "project_id",
        "date_completed",
        F.size("answers").alias("answer_count"),
        "answers",
    )


def get_vendor_forms(documents: DataFrame) -> DataFrame:
    """Return completed cabinet forms with the claim details the vendor requires."""
    name_parts = (
        null_if_empty(f"external_link.{part}_name") for part in ("first", "last")
    )
    extra_columns = {
        "loss_date": iso_time("task.date_assigned"),
        "adjuster_email": "task.assignor_email",
        "insured_name": F.concat_ws(" ", *name_parts),
    }
    return get_completed_cabinet_forms(documents, extra_columns)


def _section_struct(name: str) -> Column:
    is_available = as_flag(
        trim_whitespace(f"{name}_face_frames_doors_drawers_available")
    )
    return build_struct(
        name=F.lit(name),
        damaged=f"{name}_cabinets_damaged",
        damaged_count=f"num_damaged_{name}_boxes",
        detached=f"{name}_cabinets_detached",
        linear_ft=f"{name}_cabinets_lf",
        fronts_available=first_match(
            (is_available, "yes"), (~is_available, "no"), default="No"
        ),
    )


def build_vendor_requests(forms: DataFrame, listings: DataFrame) -> DataFrame:
    """Build a nested vendor request for each form returned by ``get_vendor_forms``."""
    image_type = translate("question_key", IMAGE_TYPES)
    photos = extract_form_photos(forms, listings).withColumn("image_type", image_type)
    image = build_struct("media_id", image=F.struct("image_type", "url"))
    images = (
        photos.dropna(subset=["image_type", "url"])
        .groupBy("assignment_id")
        .agg(F.sort_array(F.collect_list(image))["image"].alias("images"))
    )
    return (
        with_form_columns(forms)
        .join(images, "assignment_id", "left")
        .select(
            "assignment_id",
            F.col("project_id").alias("claim_number"),
            "loss_date",
            "adjuster_email",
            "insured_name",
            F.lit(SERVICE_LEVEL).alias("service_level"),
            "damage_description",
            "countertops_lf",
            F.coalesce("images", F.array()).alias("images"),
            F.array(*map(_section_struct, SECTIONS)).alias("sections"),
        )
    )


def _with_partition_columns(requests: DataFrame, batch: MicroBatch) -> DataFrame:
    run_time = batch.now.astimezone(UTC)
    outcome = F.when(F.col("claim_number").isNull(), "incomplete").otherwise("ready")
    date_columns = {
        "year": F.lit(run_time.year),
        "month": F.lit(run_time.month),
        "day": F.lit(run_time.day),
    }
    return requests.withColumns({"outcome": outcome, **date_columns})


def _export_completions(messages: DataFrame, batch: MicroBatch) -> None:
    completions = batch.cache(
        from_messages(messages, "assignment_id string, event_id string")
    )
    documents = prefilter_by_keys(
        batch.site.read(TASK_DOCUMENTS), completions.select("assignment_id")
    )
    forms = batch.cache(get_vendor_forms(documents))
    listings = prefilter_by_keys(
        batch.site.read(PROJECT_LISTINGS), forms.select("project_id")
    )
    requests = lookup(
        completions, build_vendor_requests(forms, listings), ["assignment_id"], "inner"
    )
    batch.emit(VENDOR_REQUESTS, _with_partition_columns(requests, batch))


VENDOR_EXPORTER = Worker("vendor-exporter", COMPLETIONS, _export_completions)


def cabinet_vendor_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write repair vendor requests as JSON, partitioned by outcome and run date, and return them.

    Requests without a claim number go to the ``incomplete`` partition instead of ``ready``.
    """
    site = Site(spark, data_dir, settings)
    with create_one_time_batch(site, "cabinet-vendor-export") as batch:
        forms = batch.cache(get_vendor_forms(site.read(TASK_DOCUMENTS)))
        requests = build_vendor_requests(forms, site.read(PROJECT_LISTINGS))
        batch.emit(VENDOR_REQUESTS, _with_partition_columns(requests, batch))
    return (
        site.table(VENDOR_REQUESTS).read().drop("event_id", *EXPORT_PARTITION_COLUMNS)
    )
