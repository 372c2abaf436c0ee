"""Test cases for the estimate stream, event table and reporting jobs."""

import json
import uuid

from claimlake.sources.inputs import (
    ESTIMATE_MESSAGES,
    PLATFORM_MESSAGES,
    PROJECT_DOCUMENTS,
    TRANSFER_ATTEMPTS,
)
from tests.building import (
    START,
    after_start,
    make_transfer_attempt,
    make_estimate_message,
    message,
)
from tests.cases import (
    LATER,
    DOWNLOAD_URL,
    JobCase,
    make_platform_message,
    make_project_document,
)

_EVENT_NAMESPACE = uuid.UUID("b8ec3745-17c7-5a5a-afbd-9b81a1a71824")
_MEDIA_NAMESPACE = uuid.UUID("63b5635e-4ed0-53e3-9381-ab45f5a83235")
_DUPLICATE_INPUTS = {
    ESTIMATE_MESSAGES: [
        make_estimate_message(
            "a", attachments=["", "http://other.example/b", DOWNLOAD_URL]
        ),
        make_estimate_message("a", after_start(seconds=30)),
        make_estimate_message("a", after_start(hours=2), kind="estimateCreated"),
        make_estimate_message("b", LATER, attachments=[DOWNLOAD_URL]),
    ]
}
_DELAYED_MESSAGES = [
    make_estimate_message("a") | {"enqueued_at": after_start(seconds=delay)}
    for delay in (3600, 3601)
]
_FIELD_VARIANTS = {
    "branchId": 1,
    "branch_id": " 2",
    "estimateVersion": 2.5,
    "XMLExportFlag": "YES",
    "attachments": ["u", None, ["nested"]],
    "adm": '{"coverageLoss":{}}',
    "contact": {"name": {}, "contactMethods": {"phone": {"number": "[1]"}}},
    "siteVisit": {},
}

CASES = (
    JobCase(
        "estimate_event_table_load",
        {
            ESTIMATE_MESSAGES: [
                make_estimate_message(
                    " a", attachments=["u", "", "v"], contact={"name": "Kim"}
                )
            ]
        },
        "trace_id; status_subtype; attachments; contact_name; event_date",
        [(" a", "documentsReceived", "u,v", "Kim", START.date())],
    ),
    JobCase(
        "estimate_event_ingest",
        _DUPLICATE_INPUTS,
        "event_id; size(attachments); original_timestamp",
        [
            (str(uuid.uuid5(_EVENT_NAMESPACE, "a")), 2, START),
            (str(uuid.uuid5(_EVENT_NAMESPACE, "b")), 1, LATER),
        ],
        {"estimate/ingest_counts": ("sum(kept); sum(repeated)", [(2, 2)])},
    ),
    JobCase(
        "estimate_download_tasks",
        _DUPLICATE_INPUTS,
        "position; media_id; blob_path; file_type",
        [
            (
                2,
                str(uuid.uuid5(_MEDIA_NAMESPACE, f"a:{DOWNLOAD_URL}")),
                "documentsReceived/A1/a/A1_a.pdf",
                "PDF",
            ),
            (
                1,
                str(uuid.uuid5(_MEDIA_NAMESPACE, f"b:{DOWNLOAD_URL}")),
                "documentsReceived/A1/b/A1_a.pdf",
                "PDF",
            ),
        ],
    ),
    JobCase(
        "estimate_flow_end_to_end",
        _DUPLICATE_INPUTS
        | {
            TRANSFER_ATTEMPTS: [
                make_transfer_attempt("m", downloaded=False),
                make_transfer_attempt("m"),
                make_transfer_attempt("m", LATER),
                make_transfer_attempt(
                    "n", LATER, downloaded=False, error_category="permanent"
                ),
            ]
        },
        "output_name; row_count; distinct_ids",
        [
            ("event_table", 4, 2),
            ("enrichment_tasks", 2, 2),
            ("download_tasks", 2, 2),
            ("retries", 1, 1),
            ("dead_letters", 1, 1),
            ("inventory", 2, 1),
            ("failed_attachments", 1, 1),
        ],
    ),
    JobCase(
        "nested_payload_decode",
        {
            ESTIMATE_MESSAGES: [
                message(json.dumps({"data": _FIELD_VARIANTS}).replace("2.5", "2.50")),
                message({"data": json.dumps(_FIELD_VARIANTS).replace("2.5", "2.50")}),
                message({"data": {}}),
                message({"data": [{}]}),
                message('{"data": {}'),
            ]
        },
        "branch_id; estimate_version; xml_export_flag; attachments; adm; contact.name;"
        "contact.contact_methods.phone.number; site_visit IS NULL",
        [
            *[(2, "2.50", True, ["u", None, None], None, None, "[1]", False)] * 2,
            (*[None] * 7, True),
        ],
    ),
    JobCase(
        "payload_field_report",
        {
            ESTIMATE_MESSAGES: [
                make_estimate_message("a", siteVisit={"XMLFlag": None, "none": {}})
            ]
        },
        "path; snake_path; null_count; dropped",
        [
            ("assignmentId", "assignment_id", 0, False),
            ("siteVisit.XMLFlag", "site_visit.xml_flag", 1, True),
        ],
    ),
    JobCase(
        "malformed_message_quarantine",
        {
            ESTIMATE_MESSAGES: [
                make_estimate_message(" "),
                make_estimate_message("a", assignmentId=None),
                message("[]"),
            ],
            PLATFORM_MESSAGES: [make_platform_message("K", 0), message(None)],
        },
        "source; reason; dlq_topic",
        [
            ("estimate", "missing_id", "events.dlq"),
            ("estimate", "not_an_object", "events.dlq"),
            ("platform", "missing_id", "events.dlq"),
            ("platform", "empty_body", "events.dlq"),
        ],
    ),
    JobCase(
        "attachment_url_audit",
        _DUPLICATE_INPUTS,
        "position; verdict",
        [(1, "empty"), (2, "not_https"), (3, "ok"), (1, "ok")],
    ),
    JobCase(
        "event_quality_report",
        _DUPLICATE_INPUTS,
        "duplicate_rows; duplicate_percentage; band; max_copies; max_span_seconds;"
        "with_attachments",
        [(2, 50.0, "high", 3, 7200, 2)],
    ),
    JobCase(
        "duplicate_trace_report",
        _DUPLICATE_INPUTS,
        "trace_id; copies; worst_rank",
        [("a", 3, 1)],
    ),
    JobCase(
        "seen_store_dedup_report",
        _DUPLICATE_INPUTS,
        "caught_by; dropped; sample_trace_ids",
        [("batch", 1, ["a"]), ("memory", 1, ["a"])],
    ),
    JobCase(
        "seen_store_cleanup",
        {
            ESTIMATE_MESSAGES: [
                make_estimate_message("old", after_start(days=5)),
                *(
                    make_estimate_message("young", after_start(days=days))
                    for days in (5.5, 6.25)
                ),
            ]
        },
        "month(cleaned_at); trace_id; seen_at; removed",
        [
            (1, "old", after_start(days=5), True),
            (1, "young", after_start(days=5.5), False),
            (2, "young", after_start(days=5.5), True),
        ],
        {"by_worker/estimate-ingester/kept": ("trace_id", [])},
    ),
    JobCase(
        "top_event_kinds",
        _DUPLICATE_INPUTS,
        "kind_rank; status_subtype; event_count; with_attachments",
        [(1, "documentsReceived", 3, 2), (2, "estimateCreated", 1, 0)],
    ),
    JobCase(
        "hourly_event_counts",
        _DUPLICATE_INPUTS,
        "hour_start; total_rows; unique_events",
        [(START, 2, 1), (after_start(hours=2), 1, 1), (LATER, 1, 1)],
    ),
    JobCase(
        "approx_daily_distinct_traces",
        _DUPLICATE_INPUTS,
        "period; total_rows; approx_traces",
        [("2024-01-10", 3, 1), ("2024-01-20", 1, 1), ("all", 4, 2)],
    ),
    JobCase(
        "ingest_delay_modes",
        {ESTIMATE_MESSAGES: _DELAYED_MESSAGES},
        "message_count; backfill_count; max_age_seconds; mode; batch_size",
        [(2, 1, 3601.0, "backfill", 2000)],
    ),
    JobCase(
        "event_table_daily_dedup",
        _DUPLICATE_INPUTS,
        "trace_id; ingested_at; copies_removed",
        [("a", START, 2), ("b", LATER, 0)],
    ),
    JobCase(
        "incremental_event_read",
        _DUPLICATE_INPUTS,
        "trace_id; watermark",
        [("b", after_start(hours=2))],
    ),
    JobCase(
        "messages_from_time",
        _DUPLICATE_INPUTS,
        "arrival_rank; enqueued_at",
        [(1, LATER)],
    ),
    JobCase(
        "message_batching",
        _DUPLICATE_INPUTS,
        "batch_no; batch_size; closed_by",
        [(1, 4, "timeout")],
    ),
    JobCase(
        "offsets_at_time",
        _DUPLICATE_INPUTS,
        "enqueued_at; at_end; messages_to_replay",
        [(START, False, 4)] * 10 + [(LATER, False, 1)] * 10 + [(LATER, True, 0)] * 12,
    ),
    JobCase(
        "newest_partition_messages",
        {
            PLATFORM_MESSAGES: [
                message(body) for body in ("gone", "ab", "abc", "a", "é", None)
            ]
        },
        "newest_rank; body_bytes",
        [(1, 0), (2, 2), (3, 1), (4, 3), (5, 2)],
    ),
    JobCase(
        "schema_evolving_append",
        {
            PROJECT_DOCUMENTS: [
                make_project_document(at=at, status="open", year_built=year)
                | {"company_name": "Co"}
                for at, year in ((START, "old"), (LATER, " 1999"))
            ]
        },
        "status; year_built; coverages; company_name",
        [("open", None, None, None), (None, 1999, None, "Co")],
    ),
)
