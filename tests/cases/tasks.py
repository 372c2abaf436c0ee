"""Test cases for the task form, task tracking, rule and action chain jobs."""

from claimlake.sources.inputs import (
    ESTIMATE_MESSAGES,
    PLATFORM_MESSAGES,
    PROJECT_DOCUMENTS,
    PROJECT_LISTINGS,
    TASK_DOCUMENTS,
    TASK_EVENTS,
    TRANSFER_ATTEMPTS,
)
from tests.building import (
    START,
    after_start,
    make_transfer_attempt,
    make_estimate_message,
)
from tests.cases import (
    LATER,
    JobCase,
    make_answer,
    make_task_document,
    make_project_listing,
    make_platform_message,
    make_project_document,
    make_task_event,
)

_MEDIA_LISTING = make_project_listing(
    "media",
    [
        {"mediaID": 2, "fullDownloadLink": " u2"},
        {"mediaID": 10, "mediaDescription": "Water Mitigation Assignment"},
        {"mediaID": 11},
    ],
)
_PHOTO_ANSWER = make_answer(" Overview Photos?", "image", [2, None, 1, 2])
_CABINET_INPUTS = {
    TASK_DOCUMENTS: [
        make_task_document(
            Lower_Cabinets=[
                make_answer("Damaged?", "option", "no"),
                make_answer("Damaged? ", "text", "Yes, badly"),
                make_answer("Linear Feet", "number", 7.9),
                make_answer("Fronts Available?", "option", "maybe"),
            ],
            General=[_PHOTO_ANSWER],
        )
    ],
    PROJECT_LISTINGS: [_MEDIA_LISTING],
}
_TRIGGERED_TASK_INPUTS = _CABINET_INPUTS | {
    PLATFORM_MESSAGES: [
        make_platform_message("CUSTOM_TASK_ASSIGNED", taskAssignmentId=assignment_id)
        for assignment_id in (5, 6)
    ],
    PROJECT_DOCUMENTS: [make_project_document(mfn=" M")],
}
_PACKAGE_MESSAGES = [
    make_estimate_message(
        trace_id,
        kind="estimatePackageReceived",
        adm={"coverageLoss": {"claimNumber": claim_number}},
    )
    for trace_id, claim_number in (("t1", "C"), ("t2", "c"), ("t3", " "))
]
_CLAIM_PROJECTS = [
    make_project_document(project_id, project_number="C") for project_id in ("9", "10")
]

CASES = (
    JobCase(
        "form_answers",
        _CABINET_INPUTS,
        "group_no; answer_no; topic; bool_value; text_value; number_value; media_ids",
        [
            (1, 1, "Lower Cabinets", False, None, None, None),
            (1, 2, "Lower Cabinets", True, None, None, None),
            (1, 3, "Lower Cabinets", None, None, 7.9, None),
            (1, 4, "Lower Cabinets", None, "maybe", None, None),
            (2, 1, "General", None, None, None, [2, None, 1, 2]),
        ],
    ),
    JobCase(
        "form_answers_by_group",
        _CABINET_INPUTS,
        "json_object_keys(answers_json)",
        [(["Lower Cabinets", "General"],)],
    ),
    JobCase(
        "cabinet_form_columns",
        _CABINET_INPUTS,
        "lower_cabinets_damaged; lower_cabinets_lf; upper_cabinets_damaged",
        [(True, 7, None)],
    ),
    JobCase(
        "cabinet_form_attachments",
        _CABINET_INPUTS,
        "media_id; question_key; display_order; url",
        [(1, "overview_photos", 3, None), (2, "overview_photos", 4, "u2")],
    ),
    JobCase(
        "cabinet_readable_report",
        _CABINET_INPUTS,
        "topic; answer_count; answers[0].images.url",
        [("Lower Cabinets", 4, None), ("General", 1, ["u2", None, "u2"])],
    ),
    JobCase(
        "cabinet_vendor_export",
        _CABINET_INPUTS,
        "insured_name; images; sections.fronts_available",
        [("", [{"image_type": "overview", "url": "u2"}], ["no", "No", "No", "No"])],
    ),
    JobCase(
        "cabinet_task_tracking",
        _CABINET_INPUTS
        | {
            TASK_EVENTS: [
                make_task_event(2, "COMPLETED", LATER),
                make_task_event(1, "ASSIGNED"),
                make_task_event(3, "completed", after_start(days=11)),
                make_task_event(4, "COMPLETED", assignment_id="6"),
            ]
        },
        "event_id; form_id; created_at; updated_at",
        [("e2", "F1", START, LATER)],
        {
            "quarantine/cabinet-tracker": (
                "reason",
                [("status_not_tracked",), ("no_document",)],
            ),
            "cabinets/submissions": ("lower_cabinets_lf", [(7,)]),
            "cabinets/photos": ("media_id", [(1,), (2,)]),
            "cabinets/completions": ("msg_key", [("5",)]),
        },
    ),
    JobCase(
        "mitigation_task_tracking",
        {
            TASK_EVENTS: [
                make_task_event(1, "COMPLETED", task_id="25367"),
                make_task_event(2, "COMPLETED"),
            ],
            TASK_DOCUMENTS: [make_task_document("25367", General=[_PHOTO_ANSWER])],
            PROJECT_DOCUMENTS: [make_project_document(secondary_number=" P")],
            PROJECT_LISTINGS: [_MEDIA_LISTING],
        },
        "policy_number; media.media_id; media.url",
        [(" P", ["10", "2"], [None, " u2"])],
        {
            "quarantine/mitigation-tracker": (
                "message_id; reason",
                [(2, "other_template")],
            )
        },
    ),
    JobCase(
        "task_status_history",
        {
            TASK_EVENTS: [
                make_task_event(1, "COMPLETED"),
                make_task_event(2, "COMPLETED", after_start(seconds=9)),
                make_task_event(
                    3, "ASSIGNED", LATER, event_timestamp="2024-01-10T00:00:04.5Z"
                ),
                *[make_task_event(4, "COMPLETED", after_start(seconds=20))] * 2,
            ]
        },
        "period_no; task_status; event_count; seconds_in_status; reopened",
        [
            (1, "COMPLETED", 1, 4.5, False),
            (2, "ASSIGNED", 1, 4.5, True),
            (3, "COMPLETED", 2, None, False),
        ],
    ),
    JobCase(
        "task_trigger_actions",
        _TRIGGERED_TASK_INPUTS,
        "action_type; target; task_id",
        [("publish_to_topic", "cabinet-pending", 27019), ("log", "info", 27019)],
    ),
    JobCase(
        "tracked_task_flow_end_to_end",
        _TRIGGERED_TASK_INPUTS,
        "topic; project.master_file_name; outcome; media_count",
        [("cabinet-pending", "M", "exported", 1)],
        {"cabinets/submissions": ("assignment_id; lower_cabinets_lf", [("5", 7)])},
    ),
    JobCase(
        "status_trigger_actions",
        {
            ESTIMATE_MESSAGES: [
                make_estimate_message("a", attachments=["u", ""]),
                make_estimate_message("a"),
                *_PACKAGE_MESSAGES,
            ]
        },
        "target; message; attachment_count",
        [("https://hooks.example/documents", None, 1), ("info", "Documents for A1", 1)],
    ),
    JobCase(
        "follow_up_task_requests",
        {ESTIMATE_MESSAGES: _PACKAGE_MESSAGES, PROJECT_DOCUMENTS: _CLAIM_PROJECTS},
        "outcome; project_id; get_json_object(request, '$.data.customTaskId')",
        [
            ("requested", "10", "789"),
            ("project_not_found", None, None),
            ("no_claim_number", None, None),
        ],
    ),
    JobCase(
        "stage_hook_task_requests",
        {
            ESTIMATE_MESSAGES: _PACKAGE_MESSAGES,
            PROJECT_DOCUMENTS: _CLAIM_PROJECTS,
            TRANSFER_ATTEMPTS: [
                make_transfer_attempt("m"),
                make_transfer_attempt("n", trace_id="t2"),
            ],
            PLATFORM_MESSAGES: [
                make_platform_message("PROJECT_CREATED", project_id)
                for project_id in (8, 9)
            ],
        },
        "rule_name; outcome; request.projectId; request.senderUserName; request.data.customTaskId",
        [
            ("enrichment_complete", "requested", "9", None, 456),
            ("upload_complete", "requested", "10", "Estimate System", 789),
            ("upload_complete", "no_project", None, None, None),
        ],
        {
            "actions/hook_requests": (
                "contains(body, 'senderUserName')",
                [(False,), (True,)],
            )
        },
    ),
    JobCase(
        "prioritized_rule_actions",
        {TASK_EVENTS: [make_task_event(1, None), make_task_event(2, "ASSIGNED")]},
        "message_id; action_no; rule_name; terminated",
        [
            (1, 1, "drop_invalid", True),
            (2, 1, "track_cabinet", False),
            (2, 2, "hold_open", True),
        ],
    ),
    JobCase(
        "action_worker_chain",
        {
            TASK_EVENTS: [
                make_task_event(1, None, task_name=None),
                make_task_event(2, "CANCELLED", project_id=None),
                make_task_event(3, "ASSIGNED", task={"assigned_to_user_id": 0}),
                make_task_event(4, "ASSIGNED", project_id="8"),
            ],
            PROJECT_DOCUMENTS: [make_project_document(project_number=" C")],
        },
        "label; status; reason; claim_number",
        [
            ("unnamed", "ok", None, " C"),
            ("Visit", "skipped", "cancelled", None),
            ("Visit", "failed", "below_minimum", None),
            ("Visit", "failed", "lookup_failed", None),
        ],
    ),
    JobCase(
        "batched_chain_table_refresh",
        {
            TASK_EVENTS: [
                *(make_task_event(message_id, "ASSIGNED") for message_id in range(11)),
                make_task_event(11, "CANCELLED"),
                *(
                    make_task_event(message_id, "ASSIGNED", LATER)
                    for message_id in (12, 13, 13)
                ),
            ],
            PROJECT_DOCUMENTS: [make_project_document()],
        },
        "batch_no; closed_by; items.message_id; day",
        [
            (1, "size", list(range(10)), 10),
            (2, "timeout", [10, 12], 20),
            (3, "end", [13], 20),
        ],
    ),
    JobCase(
        "mapped_partitioned_sink",
        {
            TASK_EVENTS: [
                make_task_event(1, "A", event_timestamp="2024-03-04T23:00:00-05:00"),
                make_task_event(2, "B", event_timestamp="today"),
            ]
        },
        "status; channel; month; day",
        [("A", None, 3, 4), ("B", None, None, None)],
    ),
    JobCase(
        "keyed_merge_modes",
        {TASK_EVENTS: [make_task_event(1, "A"), make_task_event(2, None, LATER)]},
        "when_matched; effect; task_status; created_at",
        [("update", "updated", None, START), ("do_nothing", "kept", "A", START)] * 2,
    ),
)
