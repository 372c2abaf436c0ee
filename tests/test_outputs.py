"""What jobs store beside their result. All secrets and broken bodies are made up for the tests."""

import json
import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimlake.catalog import JOBS
from claimlake.functions.conditions import ConfigError
from claimlake.plans.actions import chain, rules
from claimlake.plans.entities import catalog as entities
from claimlake.plans.entities.loads import (
    LOAD_REPORT,
    load_entities,
    video_session_upsert,
)
from claimlake.plans.estimates import downloads, events
from claimlake.plans.forms.cabinet_exports import cabinet_vendor_export
from claimlake.plans.forms.cabinets import SECTIONS
from claimlake.plans.maintenance.appends import TYPE_DIFFERENCES, schema_evolving_append
from claimlake.plans.maintenance.cleanups import remove_duplicate_events
from claimlake.plans.platform import enrichment
from claimlake.plans.platform.api import get_latest_media
from claimlake.plans.quality.duplicates import event_quality_report
from claimlake.plans.quarantine import read_quarantine
from claimlake.plans.recovery import dead_letters, failed_writes, scheduler
from claimlake.plans.transfers import routing
from claimlake.site import Site
from claimlake.sources.inputs import (
    ESTIMATE_MESSAGES,
    FAILURE_MESSAGES,
    PLATFORM_MESSAGES,
    PROJECT_DOCUMENTS,
    PROJECT_LISTINGS,
    TASK_DOCUMENTS,
    TASK_EVENTS,
    TRANSFER_ATTEMPTS,
)
from claimlake.sources.tables import TableSpec
from tests.building import (
    START,
    after_start,
    make_transfer_attempt,
    make_estimate_message,
    make_df,
    write_input_rows,
    message,
    received,
    make_api_response,
    run,
)
from tests.comparing import (
    assert_same_rows,
    decode_messages,
    get_query_plan,
    collect_rows,
    to_sorted_tuples,
)


def test_the_event_table_is_laid_out_by_date_and_bad_times_are_set_aside(site):
    fractional = message({"utcDateTime": "2024-01-10T00:00:00.5Z"}, source="edge")
    write_input_rows(
        site,
        ESTIMATE_MESSAGES,
        [
            make_estimate_message("a"),
            make_estimate_message("b", after_start(days=1)),
            fractional,
            message(" "),
        ],
    )
    table = run(site, events.estimate_event_table_load)
    assert {Path(file).parent.name for file in table.inputFiles()} == {
        "event_date=2024-01-10",
        "event_date=2024-01-11",
    }
    assert to_sorted_tuples(
        read_quarantine(site, events.EVENT_WRITER), "reason", "body", "headers"
    ) == [
        ("bad_time", fractional["body"], fractional["headers"]),
        ("empty_body", " ", []),
    ]


def test_refused_links_are_recorded_without_their_secrets(site):
    links = [
        "https://user:pw@elsewhere.example/a.pdf?sig=abc&page=2",
        "https://exports.estimate.example/B.PDF",
    ]
    write_input_rows(
        site,
        ESTIMATE_MESSAGES,
        [
            make_estimate_message(
                "a", kind="firstNoticeOfLossReceived", attachments=links
            )
        ],
    )
    tasks = run(site, downloads.estimate_download_tasks)
    assert to_sorted_tuples(tasks, "position", "blob_path") == [
        (2, "firstNoticeOfLossReceived/A1/a/A1_FNOL_B.pdf")
    ]
    refused = to_sorted_tuples(
        site.table(downloads.REJECTED_URLS).read(), "safe_url", "reason"
    )
    assert refused == [
        ("https://elsewhere.example/a.pdf?sig=[REDACTED]&page=2", "not_allowed")
    ]


def test_routed_failures_can_be_scheduled_and_replayed(site):
    failure = {"downloaded": False, "error_message": "boom"}
    attempts = [
        make_transfer_attempt("stored"),
        make_transfer_attempt(
            "later", **failure, error_category="transient", retry_count=1
        ),
        make_transfer_attempt(
            "never", **failure, error_category="permanent", retry_count=2
        ),
        make_transfer_attempt("held", **failure, error_category="circuit_open"),
    ]
    write_input_rows(site, TRANSFER_ATTEMPTS, attempts)
    run(site, routing.estimate_download_routing)

    def files_in(spec: TableSpec) -> set[str]:
        return {
            row["body"]["media_id"] for row in decode_messages(site.table(spec).read())
        }

    assert files_in(routing.CACHED_FILES) == {"stored"}
    assert files_in(routing.DOWNLOAD_RESULTS) == {"later", "never"}

    for spec in (
        routing.retries_table("estimate"),
        routing.dead_letters_table("estimate"),
    ):
        write_input_rows(site, FAILURE_MESSAGES, received(site.table(spec).read()))
    decisions = to_sorted_tuples(
        run(site, scheduler.retry_scheduler),
        "decision",
        "retry_count",
        "due_at",
        "target_topic",
    )
    assert decisions == [
        ("routed", 2, after_start(seconds=600), "estimate-downloads-pending")
    ]

    run(site, dead_letters.dead_letter_replay)
    (task,) = decode_messages(site.table(dead_letters.REPLAYED_TASKS).read())
    assert task["headers"] == {"trace_id": "t1", "replayed_from_dlq": "true"}
    assert (
        task["body"].items()
        >= {
            "media_id": "never",
            "blob_path": "inbox/never.pdf",
            "retry_count": 0,
        }.items()
    )


def test_dead_letters_stay_open_until_replayed_or_resolved(site):
    letters = [
        {"trace_id": trace, "original_task": {"trace_id": trace}} for trace in "abc"
    ]
    write_input_rows(
        site,
        FAILURE_MESSAGES,
        [message(body, topic="platform-dlq") for body in [*letters, "{"]],
    )
    assert to_sorted_tuples(
        run(site, dead_letters.dead_letter_replay, trace_ids=["a"]), "trace_id"
    ) == [("a",)]
    run(site, dead_letters.resolve_dead_letters, trace_ids=["b"])
    assert to_sorted_tuples(run(site, dead_letters.open_dead_letters), "trace_id") == [
        (None,),
        ("c",),
    ]

    run(site, dead_letters.dead_letter_replay)
    assert to_sorted_tuples(
        site.table(dead_letters.REPLAYED_TASKS).read(), "msg_key"
    ) == [("a",), ("c",)]
    assert to_sorted_tuples(site.table(dead_letters.UNREPLAYABLE).read(), "reason") == [
        ("not_an_object",)
    ]


def test_a_backfill_refuses_input_that_has_changed_since_its_first_run(site):
    run(site, video_session_upsert)
    write_input_rows(
        site,
        PROJECT_LISTINGS,
        [make_api_response(project_id="7", listing_kind="video", body="{}")],
    )
    with pytest.raises(ConfigError, match="other input"):
        run(site, video_session_upsert)


def test_reports_read_the_stored_event_table_by_date(site):
    write_input_rows(
        site,
        ESTIMATE_MESSAGES,
        [
            make_estimate_message("a", after_start(hours=hour))
            for hour in (0, 24, 25, 26, 27)
        ],
    )
    site.table(events.EVENT_TABLE).append(events.build_backfill_rows(site))
    report = run(
        site,
        event_quality_report,
        since=after_start(hours=25),
        until=after_start(hours=26),
    )
    assert re.search(r"PartitionFilters: .*>= 2024-01-11", get_query_plan(report))
    assert to_sorted_tuples(report, "total_rows", "max_span_seconds") == [(2, 3600)]


def test_failed_batches_keep_their_events_and_shorten_their_error(site):
    batch = {
        "batch_id": "b",
        "events": [{"traceId": "a", "amount": 1.5, "tags": [None]}, 7],
    }
    errors = ("timeout " * 100, "Schema differs")
    write_input_rows(
        site,
        FAILURE_MESSAGES,
        [
            message(batch | {"last_error": error}, topic="platform-retry")
            for error in errors
        ],
    )
    run(site, failed_writes.failed_write_batch_routing)
    (retry,) = decode_messages(site.table(failed_writes.WRITE_RETRIES).read())
    (letter,) = decode_messages(site.table(failed_writes.WRITE_DEAD_LETTERS).read())
    assert retry["body"]["events"] == letter["body"]["events"] == batch["events"]
    assert (len(retry["body"]["last_error"]), retry["body"]["retry_count"]) == (500, 1)
    assert (letter["topic"], letter["body"]["sample_trace_ids"]) == (
        "platform-dlq",
        ["a"],
    )


def test_pending_retries_are_stored_whole_and_expired_ones_counted(site):
    headers = {"retry_count": "0", "target_topic": "anywhere"}
    waiting = [
        message(
            "task",
            START,
            "estimate-retry",
            scheduled_retry_time=after_start(seconds=due).isoformat(),
            **headers,
        )
        for due in (0, 599, 600, 901)
    ]
    write_input_rows(site, FAILURE_MESSAGES, waiting)
    restored = run(
        site, scheduler.delay_queue_restore, outage=(START, after_start(seconds=900))
    )
    assert to_sorted_tuples(restored, "queue_position", "state") == [
        (None, "expired"),
        (1, "released"),
        (2, "waiting"),
    ]
    assert (
        to_sorted_tuples(
            site.table(scheduler.PENDING_AT_STOP).read(), "body", F.size("headers")
        )
        == [("task", 3)] * 3
    )
    assert ("expired", 1) in to_sorted_tuples(
        site.table(scheduler.RESTORE_COUNTS).read(), "state", "row_count"
    )


def test_one_failing_entity_does_not_stop_the_others(site):
    write_input_rows(site, PROJECT_DOCUMENTS, [make_api_response(project_id="7")])
    broken = replace(
        entities.TASKS, collect=lambda site: site.read(TASK_DOCUMENTS).select("absent")
    )
    load_entities(site, [broken, entities.PROJECTS])
    assert to_sorted_tuples(
        site.table(entities.PROJECTS.table).read(), "project_id"
    ) == [("7",)]
    report = to_sorted_tuples(
        site.table(LOAD_REPORT).read(),
        "table_name",
        "dropped_fields",
        F.isnull("error"),
    )
    undeclared = ["company_name", "country", "year_built", "square_footage"]
    assert report == [("projects", undeclared, True), ("tasks", [], False)]


@pytest.mark.parametrize(
    "job",
    [
        "task_template_upsert",
        "cabinet_form_attachments",
        "contact_table_dedup",
        "lag_trends",
        "schema_evolving_append",
    ],
)
def test_a_second_run_on_the_same_lake_changes_nothing(spark, small_dir, settings, job):
    first, second = (
        collect_rows(JOBS[job](spark, str(small_dir), settings)) for _ in range(2)
    )
    assert first
    assert_same_rows(second, first)


def test_the_daily_clean_up_leaves_clean_dates_alone(site):
    write_input_rows(
        site,
        ESTIMATE_MESSAGES,
        [
            make_estimate_message("a"),
            make_estimate_message("a", after_start(days=3)),
            make_estimate_message(" ", after_start(days=3)),
            make_estimate_message(" "),
        ],
    )
    table = site.table(events.EVENT_TABLE)
    table.append(events.build_backfill_rows(site))
    before = table.read()
    assert to_sorted_tuples(
        remove_duplicate_events(table), "trace_id", "copies_removed"
    ) == [
        (" ", 0),
        (" ", 0),
        ("a", 1),
    ]
    assert table.read().schema == before.schema
    (untouched,) = set(before.inputFiles()) & set(table.read().inputFiles())
    assert "2024-01-10" in untouched
    assert (
        to_sorted_tuples(remove_duplicate_events(table), "copies_removed") == [(0,)] * 3
    )


def test_vendor_requests_are_json_files_by_outcome_and_date(spark, small_dir, settings):
    requests = cabinet_vendor_export(spark, str(small_dir), settings)
    files = Path(settings.lake_dir).glob("**/outcome=*/year=2024/month=2/day=1/*.json")
    written = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert len(written) == requests.count() > 0
    assert all(
        [part["name"] for part in request["sections"]] == list(SECTIONS)
        for request in written
    )


@pytest.mark.parametrize(
    ("job", "added"),
    [("schema_evolving_append", "company_name"), ("contact_table_dedup", "row_count")],
)
def test_a_result_has_all_its_columns_even_without_input(site, job, added):
    assert added in run(site, JOBS[job]).columns


def test_converted_columns_are_reported(spark, small_dir, settings):
    site = Site(spark, str(small_dir), settings)
    run(site, schema_evolving_append)
    assert to_sorted_tuples(
        site.table(TYPE_DIFFERENCES).read(), "column_name", "stored_type"
    ) == [
        ("date_of_loss", "timestamp"),
        ("square_footage", "double"),
        ("year_built", "bigint"),
    ]


def refuse_long_names(limit: int) -> chain.Step:
    return lambda rows, _: chain.stop_where(
        rows, F.length("task_name") > limit, "long_name"
    )


def test_a_chain_takes_custom_steps_and_stops_a_row_at_its_first_failure(site):
    names = {1: "ok", 2: "far too long", 3: None}
    write_input_rows(
        site,
        TASK_EVENTS,
        [
            {"message_id": number, "enqueued_at": START, "task_name": name}
            for number, name in names.items()
        ],
    )
    steps = [
        {"step": f"{__name__}:refuse_long_names", "limit": 5},
        {"step": "skip_if", "column": "message_id", "equals": 2, "reason": "second"},
        {"step": "require", "column": "task_name"},
    ]
    run(site, chain.action_worker_chain, chain=steps)
    assert [
        row["msg_key"]
        for row in decode_messages(site.table(chain.CHAIN_REQUESTS).read())
    ] == ["1"]
    failed = to_sorted_tuples(
        read_quarantine(site, chain.build_action_worker()), "task_name", "reason"
    )
    assert failed == [(None, "missing_task_name"), ("far too long", "long_name")]


@pytest.mark.parametrize(
    "step", [{}, {"step": "guess"}, {"step": "require"}, {"step": "nowhere:step"}]
)
def test_unusable_steps_are_refused(step):
    with pytest.raises(ConfigError):
        chain.build_action_worker([step])


def test_a_rule_on_an_unknown_field_is_refused_before_reading(site):
    rule = rules.Rule("typo", 1, {"field": "task.status", "equals": "x"}, "log")
    with pytest.raises(ConfigError, match="task.status"):
        rules.prioritized_rule_actions(site.spark, site.data_dir, [rule])


def test_a_later_handler_takes_a_kind_over_and_skipped_kinds_are_counted(site):
    kinds = ("PROJECT_CREATED", "PROJECT_MFN_ADDED", "NEW_KIND")
    write_input_rows(
        site,
        PLATFORM_MESSAGES,
        [message({"eventType": kind, "projectId": 7}) for kind in kinds],
    )
    handlers = [
        *enrichment.HANDLERS,
        enrichment.Handler("lenient", ("PROJECT_CREATED",)),
    ]
    outcomes = run(site, enrichment.platform_event_enrichment, handlers=handlers)
    assert to_sorted_tuples(outcomes, "handler", "outcome", "error") == [
        (None, "skipped", None),
        ("lenient", "succeeded", None),
        ("project", "failed", "http_404"),
    ]
    assert to_sorted_tuples(
        site.table(enrichment.SKIPPED_KINDS).read(), "event_type", "row_count"
    ) == [("NEW_KIND", 1)]


def test_a_returned_task_without_a_kind_is_skipped_and_not_lost(site):
    columns = "event_type string, project_id string, media_id string, task_assignment_id string"
    tasks = make_df(site.spark, columns, [(None, "7", None, None)])
    media = get_latest_media(site.read(PROJECT_LISTINGS))
    api = enrichment.ApiLookups(
        site.read(PROJECT_DOCUMENTS), site.read(TASK_DOCUMENTS), media
    )
    assert to_sorted_tuples(enrichment.enrich(tasks, api), "outcome") == [("skipped",)]
