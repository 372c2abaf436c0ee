"""Pivot completed cabinet forms into typed columns and extract their photos."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import is_true, alias_columns, build_struct
from claimlake.functions.text import clean, trim_whitespace
from claimlake.operators.frames import with_columns_evaluated_once
from claimlake.operators.joins import lookup
from claimlake.operators.keyed import last_per_key
from claimlake.operators.merge import MergeRule
from claimlake.plans.forms.answers import (
    map_answers,
    image_answer,
    number_answer,
    classify_topic,
    text_answer,
    parse_yes_no,
)
from claimlake.plans.forms.tasks import CABINET_TEMPLATES, COMPLETED
from claimlake.plans.platform.api import get_latest_documents, get_latest_links
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import PROJECT_LISTINGS, TASK_DOCUMENTS
from claimlake.sources.tables import TableSpec

PHOTO_KEY = ("assignment_id", "media_id")
PHOTOS = TableSpec("cabinets/photos", merge=MergeRule(PHOTO_KEY))

# Kitchen section -> form group name.
SECTIONS = {
    "lower": "Lower Cabinets",
    "upper": "Upper Cabinets",
    "full_height": "Full Height Cabinets",
    "island": "Island Cabinets",
}
# "General" group question -> (column name, value type).
GENERAL_QUESTIONS = {
    "Countertop Linear Feet": ("countertops_lf", "count"),
    "Damage Description": ("damage_description", "text"),
    "Other Details": ("additional_notes", "text"),
}
# Section question -> (column name template, value type, applicable sections).
SECTION_QUESTIONS = {
    "Damaged?": ("{}_cabinets_damaged", "flag", SECTIONS),
    "Linear Feet": ("{}_cabinets_lf", "count", SECTIONS),
    "Damaged Boxes": ("num_damaged_{}_boxes", "count", SECTIONS),
    "Detached?": ("{}_cabinets_detached", "flag", SECTIONS),
    "Fronts Available?": ("{}_face_frames_doors_drawers_available", "text", SECTIONS),
    "Fronts Damaged?": ("{}_face_frames_doors_drawers_damaged", "flag", SECTIONS),
    "Finish Damaged?": ("{}_finished_end_panels_damaged", "flag", SECTIONS),
    "Panel Damage?": (
        "{}_end_panel_damage_present",
        "flag",
        ("lower", "upper", "island"),
    ),
    "Counter Type": ("{}_counter_type", "text", ("lower", "island")),
}


class FormColumn(NamedTuple):
    """A pivoted form column and its source question."""

    name: str
    kind: str
    group: str
    question: str


FORM_COLUMNS = (
    *(
        FormColumn(*column, "General", question)
        for question, column in GENERAL_QUESTIONS.items()
    ),
    *(
        FormColumn(name_template.format(section), kind, group, question)
        for section, group in SECTIONS.items()
        for question, (
            name_template,
            kind,
            applicable_sections,
        ) in SECTION_QUESTIONS.items()
        if section in applicable_sections
    ),
)


def get_completed_cabinet_forms(
    documents: DataFrame, extra_columns: Mapping[str, Column | str] | None = None
) -> DataFrame:
    """Return the form, project ID and ``extra_columns`` of currently completed cabinet tasks."""
    is_completed_cabinet = F.col("task.task_id").isin(*CABINET_TEMPLATES) & (
        F.col("task.status") == COMPLETED
    )
    columns = {
        "project_id": clean("task.project_id"),
        "form_groups": "form_groups",
        **(extra_columns or {}),
    }
    return get_latest_documents(
        documents, "assignment_id", columns, only_if=is_completed_cabinet
    )


def with_form_columns(forms: DataFrame) -> DataFrame:
    """Replace ``form_groups`` with one typed column per known question, using its last answer.

    Each form is a single row, so the pivot runs within the row and needs no shuffle.
    """

    def parse_answer(group_name: Column, answer: Column) -> Column:
        text = text_answer(answer)
        return build_struct(
            asked=F.concat(
                trim_whitespace(group_name),
                F.lit("\n"),
                trim_whitespace(answer["question_text"]),
            ),
            text=text,
            flag=F.when(text.isNotNull(), is_true(parse_yes_no(text))),
            count=number_answer(answer).try_cast("int"),
        )

    def get_last_answer(question: Column) -> Column:
        return F.get(
            "answers", (F.array_position("answers.asked", question) - 1).cast("int")
        )

    parsed_forms = with_columns_evaluated_once(
        forms, answers=F.reverse(map_answers(parse_answer))
    ).drop("form_groups")
    questions = F.lit([f"{column.group}\n{column.question}" for column in FORM_COLUMNS])
    last_answers = with_columns_evaluated_once(
        parsed_forms, chosen=F.transform(questions, get_last_answer)
    )
    answer_columns = {
        c.name: F.get("chosen", index)[c.kind] for index, c in enumerate(FORM_COLUMNS)
    }
    return last_answers.select(
        *forms.drop("form_groups").columns, *alias_columns(answer_columns)
    )


def extract_form_photos(forms: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one row per form and photo, using its last reference and latest download URL."""

    def parse_photo_answer(group_name: Column, answer: Column) -> Column:
        return build_struct(
            group_name=trim_whitespace(group_name),
            question_text=trim_whitespace(answer["question_text"]),
            control_id=answer["control_id"],
            media_ids=image_answer(answer),
        )

    answers = forms.select(
        "assignment_id",
        "project_id",
        F.posexplode(map_answers(parse_photo_answer)).alias("place", "answer"),
    )
    photo_refs = answers.select(
        "assignment_id",
        "project_id",
        "place",
        "answer.*",
        F.posexplode("answer.media_ids").alias("index", "media_id"),
    )
    photos = last_per_key(
        photo_refs.drop("media_ids").dropna(subset=["media_id"]),
        PHOTO_KEY,
        ("place", "index"),
    )
    return with_links(photos, listings).select(
        *PHOTO_KEY,
        "project_id",
        "control_id",
        "question_text",
        F.translate(F.lower("question_text"), " /?", "__").alias("question_key"),
        classify_topic(F.col("group_name"), F.col("question_text")).alias(
            "topic_category"
        ),
        (F.col("index") + 1).alias("display_order"),
        "url",
    )


def with_links(photos: DataFrame, listings: DataFrame) -> DataFrame:
    """Add each photo's ``url``, looked up by project and numeric media ID; null if unmatched."""
    join_key = {
        "project_id": "project_id",
        "media_id": F.col("media_id").cast("string"),
    }
    return lookup(photos, get_latest_links(listings, "url"), join_key)


def cabinet_form_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the answers of each completed cabinet form into 36 typed columns.

    Returns one row per form. If a question is answered more than once, the last answer is used.
    Answers of the wrong type become null.
    """
    return with_form_columns(
        get_completed_cabinet_forms(TASK_DOCUMENTS.read(spark, data_dir)).drop(
            "project_id"
        )
    )


def cabinet_form_attachments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert photos from completed cabinet forms with their question and URL; return the table.

    The table has one row per form and photo. Forms contain only photo IDs, so URLs are looked up
    in the project listings. Unmatched photos are kept with a null URL.
    """
    site = Site(spark, data_dir, settings)
    table = site.table(PHOTOS)
    table.write(
        extract_form_photos(
            get_completed_cabinet_forms(site.read(TASK_DOCUMENTS)),
            site.read(PROJECT_LISTINGS),
        )
    )
    return table.read()
