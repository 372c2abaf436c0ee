"""Test cases for download attempts, failure routing and recovery."""

from datetime import timedelta

from claimlake.settings import CUTOVER, RUN_TIME
from claimlake.sources.inputs import (
    ESTIMATE_MESSAGES,
    FAILURE_MESSAGES,
    PROJECT_LISTINGS,
    TRANSFER_ATTEMPTS,
)
from tests.building import (
    START,
    after_start,
    make_transfer_attempt,
    make_estimate_message,
    message,
)
from tests.cases import LATER, DOWNLOAD_URL, JobCase, Row, make_project_listing


def _make_failed_attempt(media_id: str, at=START, **overrides) -> Row:
    return make_transfer_attempt(media_id, at, downloaded=False, **overrides)


def _retry(
    minutes_ago: float, count: str = "1", target: str = "downloads-pending"
) -> Row:
    return message(
        "{",
        topic="estimate-retry",
        retry_count=count,
        scheduled_retry_time=(RUN_TIME - timedelta(minutes=minutes_ago)).isoformat(),
        target_topic=f"estimate-{target}",
    )


_SIGNED_URL_PREFIX = f"{DOWNLOAD_URL}?X-Amz-Date=20240131T235900Z&X-Amz-Expires="
_PLATFORM_FIELDS = {"source_domain": "Platform", "owner_id": " 7"}
_FAILED_TRANSFER_INPUTS = {
    TRANSFER_ATTEMPTS: [
        _make_failed_attempt("a", retry_count=1),
        _make_failed_attempt("b", retry_count=3),
        _make_failed_attempt("c", error_category="permanent", trace_id=" "),
        _make_failed_attempt("d", error_category="circuit_open"),
        _make_failed_attempt("e", RUN_TIME),
        *(
            _make_failed_attempt(
                media_id, error_message="Link EXPIRED", **_PLATFORM_FIELDS
            )
            for media_id in "12"
        ),
    ],
    PROJECT_LISTINGS: [
        make_project_listing("media", {"mediaID": 1, "fullDownloadLink": "new/1.pdf"})
    ],
}
_STORED_FILE_INPUTS = {
    TRANSFER_ATTEMPTS: [
        *[make_transfer_attempt(" a", byte_count=5)] * 2,
        make_transfer_attempt("b", byte_count=-1),
        make_transfer_attempt("c", upload_error=""),
    ]
}
_END_TO_END_INPUTS = {
    ESTIMATE_MESSAGES: [
        make_estimate_message(
            "t1", attachments=[DOWNLOAD_URL, DOWNLOAD_URL, f"{DOWNLOAD_URL}?v=2"]
        )
    ],
    TRANSFER_ATTEMPTS: [
        _make_failed_attempt("a"),
        make_transfer_attempt("a", after_start(seconds=299), byte_count=5),
    ],
}
_DOWNLOAD_TASK = {
    "trace_id": "t",
    "download_url": "u",
    "metadata": {"z": 1, "dlq_partition": "old"},
}
_DEAD_LETTER_INPUTS = {
    FAILURE_MESSAGES: [
        message({"trace_id": "t", "final_error": "first"}, topic="platform-dlq"),
        message(
            {"trace_id": "t", "original_task": _DOWNLOAD_TASK}, LATER, "platform-dlq"
        )
        | {"msg_offset": 0},
    ]
}
_FAILED_WRITE_INPUTS = {
    FAILURE_MESSAGES: [
        message({"events": [{"trace_id": "t"}], **fields}, at, "estimate-retry")
        for at, fields in (
            (START, {"last_error": "401 Schema"}),
            (START, {"last_error": "403", "retry_count": 3}),
            (START, {"retry_count": -2}),
            (RUN_TIME, {"retry_count": "1"}),
        )
    ]
}

CASES = (
    JobCase(
        "estimate_download_routing",
        _FAILED_TRANSFER_INPUTS,
        "media_id; route; next_retry_count; retry_at; result_status",
        [
            ("a", "retry", 2, after_start(seconds=600), "failed"),
            ("b", "retry", 4, after_start(seconds=2400), "failed"),
            ("c", "dlq_permanent", None, None, "failed_permanent"),
            ("d", "held", None, None, None),
            ("e", "retry", 1, RUN_TIME + timedelta(seconds=300), "failed"),
        ],
    ),
    JobCase(
        "platform_download_routing",
        _FAILED_TRANSFER_INPUTS,
        "route; left(download_url, 3); next_retry_count",
        [("retry_refreshed", "new", 1), ("dlq_refresh_failed", "htt", None)],
    ),
    JobCase(
        "download_recovery_end_to_end",
        _FAILED_TRANSFER_INPUTS,
        "media_id; dead_lettered_by; fate; retry_count; left(url, 3)",
        [
            ("a", None, "redelivered", 2, "htt"),
            ("b", "scheduler", "replayed", 0, "htt"),
            ("c", "router", "unreplayable", None, None),
            ("d", None, "held", None, None),
            ("e", None, "waiting", None, None),
            ("1", None, "redelivered", 1, "new"),
            ("2", "router", "replayed", 0, "htt"),
        ],
    ),
    JobCase(
        "upload_results",
        _STORED_FILE_INPUTS,
        "status; location; bytes_uploaded; error_message",
        [
            ("completed", "lake/estimate/inbox/ a.pdf", 5, None),
            ("invalid", None, 0, None),
            ("failed_permanent", "lake/estimate/inbox/c.pdf", 0, ""),
        ],
    ),
    JobCase(
        "estimate_attachment_inventory",
        _STORED_FILE_INPUTS,
        "media_id; bytes_downloaded; event_date",
        [("a", 5, START.date())],
        {
            "quarantine/estimate-inventory-writer": (
                "reason",
                [("negative_byte_count",)],
            )
        },
    ),
    JobCase(
        "estimate_failed_attachments",
        _STORED_FILE_INPUTS,
        "media_id; error_message; retry_count; created_at",
        [("c", "Unknown error", 0, CUTOVER)],
    ),
    JobCase(
        "platform_attachment_upsert",
        {
            TRANSFER_ATTEMPTS: [
                make_transfer_attempt("1", LATER, **_PLATFORM_FIELDS),
                make_transfer_attempt(
                    "1", byte_count=5, file_name="old", **_PLATFORM_FIELDS
                ),
            ]
        },
        "project_id; file_name; bytes; created_at; updated_at",
        [("7", "", 0, START, LATER)],
    ),
    JobCase(
        "retry_chain_outcomes",
        _END_TO_END_INPUTS,
        "chain_no; final_state; attempt_count; early_retries",
        [(1, "downloaded", 2, 1)],
    ),
    JobCase(
        "attachment_reconciliation",
        _END_TO_END_INPUTS,
        "planned; stored; untried; stored_bytes",
        [(2, 1, 1, 5)],
    ),
    JobCase(
        "attachment_file_transfer",
        _END_TO_END_INPUTS,
        "location; outcome; stored_bytes",
        [("lake/estimate/inbox/a.pdf", "pending", None)],
    ),
    JobCase(
        "action_delivery",
        _END_TO_END_INPUTS,
        "channel; outcome; attempts",
        [("webhook", "pending", 0)],
    ),
    JobCase(
        "worker_cycle_stats",
        _STORED_FILE_INPUTS,
        "processed; deduplicated; per_second; total_processed",
        [(3, 1, 0.1, 3)],
    ),
    JobCase(
        "closed_worker_cycles",
        _FAILED_TRANSFER_INPUTS,
        "cycle_start; failed; skipped",
        [(START, 5, 1)],
    ),
    JobCase(
        "approx_transfer_percentiles",
        {
            TRANSFER_ATTEMPTS: [
                make_transfer_attempt("a", duration_ms=ms) for ms in (-1, None, 1, 2, 9)
            ]
        },
        "attempt_count; p50_ms; p99_ms; max_ms",
        [(3, 2, 9, 9)],
    ),
    JobCase(
        "expiring_media_links",
        {
            PROJECT_LISTINGS: [
                make_project_listing(
                    "media", {"mediaID": media_id, "fullDownloadLink": link}
                )
                for media_id, link in enumerate(
                    [
                        " ",
                        DOWNLOAD_URL,
                        f"{_SIGNED_URL_PREFIX}60",
                        f"{_SIGNED_URL_PREFIX}61",
                    ]
                )
            ]
        },
        "media_id; state",
        [("0", "no_link"), ("1", "unknown"), ("2", "expired"), ("3", "expiring")],
    ),
    JobCase(
        "trace_timeline",
        _END_TO_END_INPUTS,
        "attempts; files_stored; seconds_to_stored",
        [(2, 1, 299.0)],
    ),
    JobCase(
        "filtered_table_read",
        {
            TRANSFER_ATTEMPTS: [
                make_transfer_attempt("a", duration_ms=251),
                make_transfer_attempt("b", duration_ms=250),
                make_transfer_attempt("c", duration_ms=900, source_domain=None),
            ]
        },
        "media_id; http_status",
        [("a", None)],
    ),
    JobCase(
        "file_type_audit",
        {
            TRANSFER_ATTEMPTS: [
                make_transfer_attempt("a", content_type="Image/PNG; q=1"),
                make_transfer_attempt(
                    "b", url="https://h/get?file=b.CSV", content_type="text/plain"
                ),
            ]
        },
        "extension; mime; verdict",
        [("pdf", "image/png", "mismatch"), ("csv", "text/plain", "ok")],
    ),
    JobCase(
        "signed_url_expiry",
        {
            TRANSFER_ATTEMPTS: [
                make_transfer_attempt(
                    "a",
                    url=f"{DOWNLOAD_URL}?x-amz-date=20240109T235900Z&X-Amz-Expires=60",
                ),
                make_transfer_attempt(
                    "b", url="https://media.platform.example/b?systemDate=1"
                ),
            ]
        },
        "url_type; expires_at; expired; parse_error",
        [("s3", START, True, None), ("platform", None, False, "missing_expires")],
    ),
    JobCase(
        "url_redaction",
        {
            TRANSFER_ATTEMPTS: [
                make_transfer_attempt("a", url="u?SIG=x&keys=y&token=#pwd=z")
            ]
        },
        "safe_url; redacted_count",
        [("u?SIG=[REDACTED]&keys=y&token=[REDACTED]#pwd=z", 2)],
    ),
    JobCase(
        "error_text_redaction",
        {
            TRANSFER_ATTEMPTS: [
                make_transfer_attempt("a", upload_error="Bearer a.b, Password=x y")
            ]
        },
        "safe_text; truncated",
        [("bearer [REDACTED], password=[REDACTED] y", False)],
    ),
    JobCase(
        "retry_scheduler",
        {
            FAILURE_MESSAGES: [
                _retry(0),
                _retry(-1),
                _retry(0, "x"),
                _retry(0, target="other"),
            ]
        },
        "decision; released_at; out_key",
        [
            ("routed", RUN_TIME, "key"),
            *(
                (decision, None, None)
                for decision in ("waiting", "dlq_bad_count", "dlq_unknown_target")
            ),
        ],
    ),
    JobCase(
        "delay_queue_restore",
        {FAILURE_MESSAGES: [_retry(minutes) for minutes in (14, 20, 21, 30)]},
        "state; queue_position",
        [("waiting", 2), ("released", 1), ("expired", None)],
    ),
    JobCase(
        "failed_write_batch_routing",
        _FAILED_WRITE_INPUTS,
        "category; route; retry_count",
        [
            ("permanent", "dlq_permanent", 0),
            ("auth", "retry", 4),
            ("transient", "retry", 1),
            ("transient", "retry", 2),
        ],
    ),
    JobCase(
        "failed_write_recovery",
        _FAILED_WRITE_INPUTS,
        "state; trace_id; stored_at",
        [
            ("stored", "t", after_start(seconds=300)),
            *(
                (state, "t", None)
                for state in ("dlq_permanent", "dlq_exhausted", "waiting")
            ),
        ],
    ),
    JobCase(
        "dead_letter_lookup",
        _DEAD_LETTER_INPUTS,
        "letter_count; final_error; last_enqueued_at",
        [(2, "first", LATER)],
    ),
    JobCase(
        "dead_letter_replay",
        _DEAD_LETTER_INPUTS,
        "target_topic; url; metadata.content",
        [("platform-downloads-pending", "u", ["0", "0", "true", "1"])],
        {"dead_letters/unreplayable": ("reason", [("no_task_with_trace_id",)])},
    ),
    JobCase(
        "open_dead_letters",
        _DEAD_LETTER_INPUTS,
        "trace_id; final_error",
        [("t", "first"), ("t", None)],
    ),
)
