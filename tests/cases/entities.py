"""Test cases for the platform stream and entity table jobs."""

import hashlib

from claimlake.settings import CUTOVER, RUN_TIME
from claimlake.sources.inputs import (
    ESTIMATE_MESSAGES,
    PLATFORM_MESSAGES,
    PROJECT_DOCUMENTS,
    PROJECT_LISTINGS,
    TASK_DOCUMENTS,
    TRANSFER_ATTEMPTS,
)
from tests.building import (
    START,
    after_start,
    make_transfer_attempt,
    make_estimate_message,
    message,
    make_api_response,
)
from tests.cases import (
    LATER,
    JobCase,
    make_project_listing,
    make_platform_message,
    make_project_document,
)

_EMAILS = [
    {"email_address": "first@x.test"},
    {"email_address": " ", "is_primary": True},
]
_CONTACT_INPUTS = {
    PROJECT_DOCUMENTS: [
        make_project_document(customer={"first_name": "Kim", "emails": _EMAILS})
        | {
            "team_members": [
                {"user_name": " "},
                {"user_name": "rep", "primary_contact": "YES"},
            ]
        }
    ],
    TASK_DOCUMENTS: [
        make_api_response(
            LATER,
            assignment_id="5",
            task={"project_id": " 7"},
            external_link={"email": "first@x.test", "last_name": "Lee"},
        )
    ],
}
_FILE_INPUTS = {
    PLATFORM_MESSAGES: [
        make_platform_message("PROJECT_FILE_ADDED", mediaId=media_id)
        for media_id in (1, 2, 3)
    ],
    PROJECT_LISTINGS: [
        make_project_listing(
            "media",
            [{"mediaID": 1, "mediaName": "old"}, {"mediaID": 2, "mediaName": " b "}],
        ),
        make_project_listing(
            "media", {"data": {"mediaID": "1", "fullDownloadLink": "u"}}, LATER
        ),
    ],
}
_LOOKUP_INPUTS = {
    PLATFORM_MESSAGES: [
        make_platform_message("PROJECT_CREATED"),
        make_platform_message("PROJECT_CREATED", 8),
        make_platform_message("CUSTOM_TASK_ASSIGNED", taskAssignmentId="x"),
        make_platform_message("NEW_KIND"),
    ],
    PROJECT_DOCUMENTS: [
        make_api_response(project_id="7", http_status=503),
        make_api_response(after_start(minutes=6), project_id="7"),
        make_api_response(project_id="8", http_status=401),
    ],
}


def _make_template_response(
    number: int, name: str, modified_date: str | None, at=START
) -> dict:
    fields = {"task_id": str(number), "name": name, "modified_date": modified_date}
    return make_api_response(at, assignment_id="5", custom_task=fields)


CASES = (
    JobCase(
        "platform_event_table_load",
        {
            PLATFORM_MESSAGES: [
                make_platform_message("K ", mediaId=0, masterFileName="M"),
                message(
                    {"event_type": "K ", "project_id": "7", "master_file_name": "M"}
                ),
                make_platform_message("K", ingestedAt="soon"),
            ]
        },
        "trace_id; event_type; media_id; ingested_at",
        [
            (
                hashlib.sha256(b"7|K |2024-02-01T00:00:00|file:M").hexdigest(),
                "K",
                None,
                RUN_TIME,
            )
        ]
        * 2,
        {"quarantine/platform-event-writer": ("reason", [("bad_time",)])},
    ),
    JobCase(
        "platform_event_ingest",
        {
            PLATFORM_MESSAGES: [
                make_platform_message("K", at=after_start(hours=hour))
                for hour in (0, 23, 24, 47)
            ]
        },
        "enqueued_at; retry_count",
        [(START, 0), (after_start(hours=24), 0)],
    ),
    JobCase(
        "platform_event_enrichment",
        _LOOKUP_INPUTS,
        "handler; outcome; error; error_category",
        [
            ("project", "succeeded", None, None),
            ("project", "failed", "http_401", "auth"),
            ("task", "failed", "bad_assignment_id", "permanent"),
            (None, "skipped", None, None),
        ],
        {"platform/skipped_kinds": ("event_type; row_count", [("NEW_KIND", 1)])},
    ),
    JobCase(
        "handler_outcome_tally",
        _LOOKUP_INPUTS,
        "handler; total; failed_permanent; skipped; project_count; errors",
        [
            ("project", 2, 1, 0, 2, ["http_401"]),
            ("task", 1, 1, 0, 1, ["bad_assignment_id"]),
            ("unhandled", 1, 0, 1, 1, []),
        ],
    ),
    JobCase(
        "platform_enrichment_retries",
        _LOOKUP_INPUTS,
        "outcome; retry_count; due_at; http_status",
        [
            ("succeeded", 1, after_start(minutes=5), 200),
            ("waiting", 1, after_start(minutes=5), None),
            ("waiting", 0, START, None),
        ],
    ),
    JobCase(
        "api_error_report",
        _LOOKUP_INPUTS,
        "resource; label; retryable; failures; recovered",
        [
            ("project", "Server error", True, 1, 1),
            ("project", "Unauthorized", False, 1, 0),
        ],
    ),
    JobCase(
        "media_table_append",
        _FILE_INPUTS,
        "media_id; file_name; full_download_link",
        [("1", None, "u"), ("2", "b", None)],
        {
            "platform/missing_media": (
                "media_id; error_category",
                [("3", "permanent")],
            ),
            "entities/media": (
                "media_id; last_enriched_at",
                [("1", START), ("2", START)],
            ),
        },
    ),
    JobCase(
        "platform_download_tasks",
        _FILE_INPUTS,
        "download_url; blob_path",
        [("u", "7/media/media_1")],
    ),
    JobCase(
        "project_table_upsert",
        {
            PROJECT_DOCUMENTS: [
                make_project_document(status="open", mfn="M"),
                make_project_document(
                    at=LATER, status=" closed", created_date="2024-01-02T03:04:05Z"
                ),
                make_project_document(
                    at=LATER, status=" ", customer={"emails": _EMAILS}
                )
                | {"fetch_id": 10**9},
                make_project_document("8", status="new") | {"fetch_id": 0},
                make_project_document("8", LATER, status="failed")
                | {"http_status": 500},
            ]
        },
        "status; master_file_name; created_date; primary_email; created_at; updated_at",
        [
            (
                "closed",
                None,
                "2024-01-02T03:04:05+00:00",
                "first@x.test",
                CUTOVER,
                RUN_TIME,
            ),
            ("new", None, None, None, CUTOVER, CUTOVER),
        ],
        {"entities/projects": ("project_id; fetch_id", [("7", 10**9), ("8", 0)])},
    ),
    JobCase(
        "task_table_upsert",
        {
            TASK_DOCUMENTS: [
                make_api_response(
                    assignment_id="05", task={"assignee_id": "3", "stp_enabled": "Yes"}
                ),
                make_api_response(
                    assignment_id=" 5",
                    task={"assignee_id": "three", "stp_enabled": "on"},
                ),
                make_api_response(assignment_id="five", task={"assignee_id": "4"}),
            ]
        },
        "assignment_id; assignee_id; stp_enabled",
        [(5, 3, False)],
        {"entities/tasks": ("last_enriched_at", [(CUTOVER,)])},
    ),
    JobCase(
        "task_template_upsert",
        {
            TASK_DOCUMENTS: [
                *(
                    _make_template_response(1, "old", "d1"),
                    _make_template_response(1, "new", "d1", LATER),
                ),
                *(
                    _make_template_response(2, "old", "d1"),
                    _make_template_response(2, "new", "d2", LATER),
                ),
                *(
                    _make_template_response(3, "old", "d1"),
                    _make_template_response(3, "new", None, LATER),
                ),
                *(
                    _make_template_response(4, "old", None),
                    _make_template_response(4, "new", None, LATER),
                ),
            ]
        },
        "task_id; name; updated_at",
        [
            (1, "old", CUTOVER),
            (2, "new", RUN_TIME),
            (3, "old", CUTOVER),
            (4, "new", RUN_TIME),
        ],
    ),
    JobCase(
        "external_link_upsert",
        {
            TASK_DOCUMENTS: [
                make_api_response(
                    assignment_id="5", external_link={"link_id": "9", "url": "u"}
                ),
                make_api_response(
                    LATER,
                    assignment_id="x",
                    external_link={"link_id": "9", "state_id": "2"},
                ),
                make_api_response(assignment_id="6", external_link={"link_id": "9.0"}),
            ]
        },
        "link_id; assignment_id; url; state_id; accessed_count; created_at",
        [(9, None, None, 2, 0, CUTOVER)],
    ),
    JobCase(
        "video_session_upsert",
        {
            PROJECT_LISTINGS: [
                make_project_listing(
                    "video",
                    [{"id": 1}, {"id": 2, "claimId": 7, "claimRepLastName": "Lee"}],
                ),
                make_project_listing(
                    "video", {"collaborations": [{"id": 3, "totalTimeSeconds": "long"}]}
                ),
            ]
        },
        "video_collaboration_id; claim_rep_full_name; total_time_seconds",
        [(2, "Lee", None), (3, None, None)],
    ),
    JobCase(
        "contact_table_append",
        _CONTACT_INPUTS,
        "origin; position; project_id; contact_email; is_primary_contact",
        [
            ("customer", 0, "7", "first@x.test", True),
            ("team", 2, "7", "rep", True),
            ("link", 0, "7", "first@x.test", False),
        ],
    ),
    JobCase(
        "contact_table_dedup",
        _CONTACT_INPUTS,
        "first_name; last_name; is_primary_contact; row_count; last_seen_at",
        [("Kim", "Lee", False, 2, LATER), (None, None, True, 1, START)],
    ),
    JobCase(
        "platform_entity_writer",
        _CONTACT_INPUTS | _FILE_INPUTS,
        "table_name; rows_received; rows_after_first; rows_stored; distinct_keys",
        [
            ("projects", 1, 1, 1, 1),
            ("contacts", 3, 2, 3, 2),
            ("media", 2, 2, 2, 2),
            ("tasks", 1, 0, 1, 1),
            *(
                (name, 0, 0, 0, 0)
                for name in ("task_templates", "external_links", "video_collab")
            ),
        ],
    ),
    JobCase(
        "entity_retry_records",
        {TASK_DOCUMENTS: [_make_template_response(1, " Visit", None)]},
        "entity_type; entity_id; get_json_object(record, '$.name')",
        [("tasks", 5, None), ("task_templates", 1, "Visit")],
    ),
    JobCase(
        "project_event_updates",
        {
            PROJECT_DOCUMENTS: [make_project_document(status="open", mfn="M")],
            PLATFORM_MESSAGES: [
                make_platform_message("PROJECT_MFN_ADDED"),
                make_platform_message("POLICYHOLDER_JOINED", at=LATER),
                make_platform_message("PROJECT_MFN_ADDED", 8, masterFileName="N"),
                make_platform_message("PROJECT_CREATED", 9),
            ],
        },
        "project_id; status; master_file_name; policyholder_joined_at",
        [("7", "open", "M", LATER), ("8", None, "N", None)],
    ),
    JobCase(
        "projects_to_fetch",
        {
            PROJECT_DOCUMENTS: [
                make_project_document(),
                make_project_document("8", LATER, project_number=" C8"),
            ],
            PLATFORM_MESSAGES: [
                make_platform_message("K", project_id) for project_id in (7, 8, 8, 9)
            ],
        },
        "project_id; event_count; found; project_number",
        [("8", 2, True, "C8"), ("9", 1, False, None)],
    ),
    JobCase(
        "event_driven_entity_sync",
        {
            PROJECT_DOCUMENTS: [make_project_document(status="open") | {"fetch_id": 1}],
            TASK_DOCUMENTS: [make_api_response(assignment_id="5", fetch_id=2)],
            PLATFORM_MESSAGES: [
                make_platform_message("CUSTOM_TASK_ASSIGNED", taskAssignmentId=5),
                make_platform_message("POLICYHOLDER_JOINED", at=LATER),
            ],
        },
        "table_name; entity_id; fetch_id; created_at; updated_at; last_enriched_at",
        [
            ("projects", "7", 1, START, LATER, None),
            ("tasks", "5", 2, START, START, START),
        ],
        {"entities/projects": ("status; policyholder_joined_at", [("open", LATER)])},
    ),
    JobCase(
        "claim_overview",
        {
            ESTIMATE_MESSAGES: [
                make_estimate_message(
                    "t1", at, adm={"coverageLoss": {"claimNumber": "C "}}
                )
                for at in (START, LATER)
            ],
            TRANSFER_ATTEMPTS: [make_transfer_attempt("m"), make_transfer_attempt("m")],
            PROJECT_DOCUMENTS: [
                make_project_document(project_id, project_number=claim_number)
                for project_id, claim_number in ("7C", "8C", "9c")
            ],
            PLATFORM_MESSAGES: [make_platform_message("K", at=after_start(days=12))],
        },
        "claim_number; estimate_events; assignments; estimate_files; projects; last_event_at",
        [("C", 2, 1, 1, 2, after_start(days=12)), ("c", 0, 0, 0, 1, None)],
    ),
    JobCase(
        "platform_flow_end_to_end",
        _FILE_INPUTS
        | {
            TRANSFER_ATTEMPTS: [
                make_transfer_attempt(
                    "1", at, source_domain="platform", owner_id="7", byte_count=size
                )
                for at, size in ((START, 5), (LATER, 8))
            ]
        },
        "project_id; events_kept; enriched; failed; media_rows; download_tasks; bytes_stored",
        [("7", 3, 2, 1, 2, 1, 8)],
    ),
)
