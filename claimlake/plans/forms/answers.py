"""Parse task form answers into typed columns and classify them by topic."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import (
    first_match,
    group_items_by_key,
    let,
    alias_columns,
    build_struct,
)
from claimlake.functions.json_text import to_json
from claimlake.functions.text import contains_any, coalesce_text, trim_whitespace
from claimlake.operators.frames import with_columns_evaluated_once
from claimlake.plans.platform.api import get_latest_documents
from claimlake.sources.inputs import TASK_DOCUMENTS

# Keywords per topic, in priority order. They are matched against the group name and question.
TOPIC_KEYWORDS = {
    "Island Cabinets": ("island",),
    "Lower Cabinets": ("lower",),
    "Upper Cabinets": ("upper",),
    "Full Height / Pantry": ("full height", "pantry"),
    "Countertops": ("countertop",),
}
DEFAULT_TOPIC = "General"


def classify_topic(group_name: Column, question: Column) -> Column:
    """Classify a question by kitchen area using keywords in its group name and text."""

    def match_topic(text: Column) -> Column:
        rules = (
            (contains_any(text, keywords), topic)
            for topic, keywords in TOPIC_KEYWORDS.items()
        )
        return first_match(*rules, default=DEFAULT_TOPIC)

    return let(F.lower(F.concat_ws(" ", group_name, question)), match_topic)


def text_answer(answer: Column) -> Column:
    """Return the text of a text or option answer, ignoring fields of other answer types."""
    answer_type = answer["answer_type"]
    return first_match(
        (answer_type == "text", answer["text_answer"]),
        (answer_type == "option", answer["option_answer"]),
    )


def number_answer(answer: Column) -> Column:
    return F.when(answer["answer_type"] == "number", answer["number_answer"])


def image_answer(answer: Column) -> Column:
    """Return an image answer's media ids (possibly empty), or null for other answer types."""
    return F.when(
        answer["answer_type"] == "image", F.coalesce(answer["media_ids"], F.array())
    )


def parse_yes_no(text: Column) -> Column:
    """Parse a yes/no answer as a boolean, returning null if it is neither."""
    return let(
        F.lower(trim_whitespace(text)),
        lambda normalized: first_match(
            ((normalized == "yes") | normalized.startswith("yes,"), True),
            ((normalized == "no") | normalized.startswith("there is no"), False),
        ),
    )


def typed_answer_columns(group_name: Column, answer: Column) -> dict[str, Column]:
    """Return the typed columns for one answer. At most one of the four values is non-null."""
    group_name = trim_whitespace(group_name)
    question = trim_whitespace(answer["question_text"])
    bool_value = parse_yes_no(text_answer(answer))
    return {
        "group_name": group_name,
        "question_text": question,
        "control_id": answer["control_id"],
        "answer_type": answer["answer_type"],
        "topic": classify_topic(group_name, question),
        "bool_value": bool_value,
        "text_value": F.when(bool_value.isNull(), text_answer(answer)),
        "number_value": number_answer(answer),
        "media_ids": image_answer(answer),
    }


def map_answers(mapper: Callable[[Column, Column], Column]) -> Column:
    """Return an array of ``mapper(group_name, answer)`` for each answer, in form order."""

    def map_group(group: Column) -> Column:
        return F.transform(
            group["answers"], lambda answer: mapper(group["name"], answer)
        )

    return F.flatten(F.array_compact(F.transform("form_groups", map_group)))


def explode_answers(forms: DataFrame) -> DataFrame:
    """Explode each form into one typed row per answer, with its position."""
    groups = forms.select(
        "assignment_id", F.posexplode("form_groups").alias("group_index", "group")
    )
    answers = groups.select(
        "assignment_id",
        "group_index",
        "group.name",
        F.posexplode("group.answers").alias("index", "answer"),
    )
    return answers.select(
        "assignment_id",
        (F.col("group_index") + 1).alias("group_no"),
        (F.col("index") + 1).alias("answer_no"),
        *alias_columns(typed_answer_columns(F.col("name"), F.col("answer"))),
    )


def _read_current_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = TASK_DOCUMENTS.read(spark, data_dir)
    return get_latest_documents(
        documents, "assignment_id", {"form_groups": "form_groups"}
    )


def form_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest the current form of every task into one typed row per answer.

    Yes/no answers become booleans, and each answer is assigned a topic from keywords in its
    group or question, so that forms from all templates can be analysed together.
    """
    return explode_answers(_read_current_forms(spark, data_dir))


def group_answers(forms: DataFrame) -> DataFrame:
    """Return the answer count and a JSON object of answers by group for each non-empty form."""

    def build_entry(group_name: Column, answer: Column) -> Column:
        columns = typed_answer_columns(group_name, answer)
        value_fields = {
            name: columns[name]
            for name in columns
            if name not in ("group_name", "topic")
        }
        return build_struct(
            key=coalesce_text(columns["group_name"], ""),
            value=build_struct(**value_fields),
        )

    answered_forms = with_columns_evaluated_once(
        forms, answers=map_answers(build_entry)
    ).filter(F.size("answers") > 0)
    answers_by_group = F.map_from_entries(group_items_by_key(F.col("answers")))
    return answered_forms.select(
        "assignment_id",
        F.size("answers").alias("answer_count"),
        to_json(answers_by_group).alias("answers_json"),
    )


def form_answers_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize all answers of each task's current form as one JSON document, keyed by group.

    Templates change faster than table schemas, so JSON is used to preserve every answer.
    Groups with the same name are merged, keeping their answers in form order.
    """
    return group_answers(_read_current_forms(spark, data_dir))
