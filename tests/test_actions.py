"""Test outbound request and message payloads. All people and addresses are fictional."""

import json

import pytest

from claimlake.functions.conditions import ConfigError
from claimlake.plans.actions import chain, triggers
from claimlake.plans.actions.follow_ups import TaskRequest, follow_up_task_requests
from claimlake.sources.inputs import (
    ESTIMATE_MESSAGES,
    PLATFORM_MESSAGES,
    PROJECT_DOCUMENTS,
    TASK_DOCUMENTS,
    TASK_EVENTS,
)
from tests.building import (
    after_start,
    make_estimate_message,
    write_input_rows,
    message,
    make_api_response,
    run,
)
from tests.comparing import decode_messages, to_sorted_tuples


def test_task_request_is_configurable(site):
    claim = {"coverageLoss": {"claimNumber": " C1 "}}
    write_input_rows(
        site,
        ESTIMATE_MESSAGES,
        [make_estimate_message("a", kind="estimatePackageReceived", adm=claim)],
    )
    write_input_rows(
        site,
        PROJECT_DOCUMENTS,
        [make_api_response(project_id="7", project={"project_number": "C1"})],
    )
    request = TaskRequest("CALL_BACK", {"ids": [1, 2], "urgent": True}, "sam", False)
    ((body,),) = to_sorted_tuples(
        run(site, follow_up_task_requests, request=request), "request"
    )
    assert json.loads(body) == {
        "projectId": "7",
        "usePrimaryContactAsSender": False,
        "type": "CALL_BACK",
        "data": {"ids": [1, 2], "urgent": True},
        "senderUserName": "sam",
    }
    with pytest.raises(ConfigError):
        TaskRequest("CALL_BACK", {})


def test_published_task_includes_project_when_available(site):
    event = {"eventType": "CUSTOM_TASK_COMPLETED", "taskAssignmentId": 5}
    write_input_rows(
        site,
        PLATFORM_MESSAGES,
        [message(event | {"projectId": project_id}) for project_id in (7, 8)],
    )
    write_input_rows(
        site,
        TASK_DOCUMENTS,
        [make_api_response(assignment_id="5", task={"task_id": "27019"})],
    )
    write_input_rows(
        site,
        PROJECT_DOCUMENTS,
        [make_api_response(project_id="7", project={"project_number": "C1"})],
    )
    run(site, triggers.task_trigger_actions)
    bodies = [
        row["body"] for row in decode_messages(site.table(triggers.TASK_OUTBOX).read())
    ]
    assert {body["project_id"]: body.get("project") for body in bodies} == {
        "7": {"project_id": "7", "project_number": "C1"},
        "8": None,
    }


def test_batch_step_groups_filtered_events(site):
    arrivals = {
        1: (0, "7"),
        2: (0, None),
        3: (1, "7"),
        4: (1, "7"),
        5: (2, "7"),
        6: (9, "7"),
    }
    events = [
        {
            "message_id": message_id,
            "enqueued_at": after_start(seconds=offset_seconds),
            "project_id": project_id,
        }
        for message_id, (offset_seconds, project_id) in (
            arrivals | {7: (9, "7")}
        ).items()
    ]
    write_input_rows(site, TASK_EVENTS, events)
    steps = [
        {"step": "require", "column": "project_id"},
        {"step": "batch", "fields": ["message_id"], "size": 3},
    ]
    run(site, chain.action_worker_chain, chain=steps)
    requests = decode_messages(site.table(chain.CHAIN_REQUESTS).read())
    batches = [
        [item["message_id"] for item in row["body"]["items"]] for row in requests
    ]
    assert batches == [[1, 3, 4], [5, 6], [7]]
