"""Test cases for each job, with sample input rows and manually computed expected output.

All names, addresses, tokens and malformed payloads in these cases are synthetic.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from claimlake.sources.inputs import Source
from tests.building import START, after_start, message, make_api_response

Row = dict[str, Any]

# A timestamp that falls in the second batch of an incremental load.
LATER = after_start(days=10)
DOWNLOAD_URL = "https://exports.estimate.example/a.pdf"


@dataclass(frozen=True)
class JobCase:
    """Input rows and expected output for a job.

    Attributes:
        shown: Semicolon-separated SQL expressions to select from the job's result.
        stored: SQL expressions and expected rows for each additional table the job must write.
    """

    job: str
    inputs: Mapping[Source, Sequence[Row]]
    shown: str
    expected: Sequence[tuple]
    stored: Mapping[str, tuple[str, Sequence[tuple]]] = field(default_factory=dict)


def make_platform_message(
    kind: str, project: Any = 7, at: datetime = START, **fields: Any
) -> Row:
    return message({"eventType": kind, "projectId": project, **fields}, at)


def make_project_document(
    project_id: str = "7", at: datetime = START, **fields: Any
) -> Row:
    return make_api_response(at, project_id=project_id, project=fields)


def make_project_listing(listing_kind: str, payload: Any, at: datetime = START) -> Row:
    return make_api_response(
        at, project_id="7", listing_kind=listing_kind, body=json.dumps(payload)
    )


def make_task_event(
    event_number: int, status: str | None, at: datetime = START, **overrides: Any
) -> Row:
    """Build a complete event for cabinet task 5 in project 7."""
    return {
        "message_id": event_number,
        "enqueued_at": at,
        "event_id": f"e{event_number}",
        "event_type": "CUSTOM_TASK_COMPLETED",
        "event_timestamp": at.isoformat(),
        "task_id": "27019",
        "assignment_id": "5",
        "project_id": "7",
        "task_name": "Visit",
        "task_status": status,
        **overrides,
    }


def make_task_document(template_id: str = "27019", **groups: Sequence[Row]) -> Row:
    """Build the document for completed task 5 in project 7.

    Underscores in group names are replaced with spaces.
    """
    task = {
        "task_id": template_id,
        "project_id": "7",
        "status": "COMPLETED",
        "task_name": "Visit",
    }
    form_groups = [
        {"name": name.replace("_", " "), "answers": answers}
        for name, answers in groups.items()
    ]
    return make_api_response(
        assignment_id="5", task=task | {"form_id": "F1"}, form_groups=form_groups
    )


def make_answer(question: str, answer_type: str, value: Any) -> Row:
    value_field = "media_ids" if answer_type == "image" else f"{answer_type}_answer"
    return {"question_text": question, "answer_type": answer_type, value_field: value}
