"""Tests that reruns on the same lake and out-of-order input cause no silent data loss."""

from dataclasses import replace
from pathlib import Path

import pytest

from claimlake.functions.conditions import ConfigError
from claimlake.plans.actions.triggers import STATUS_TRIGGERS, status_trigger_actions
from claimlake.plans.entities.loads import project_table_upsert
from claimlake.plans.estimates.ingest import estimate_event_ingest
from claimlake.plans.maintenance.appends import mapped_partitioned_sink
from claimlake.plans.maintenance.merge_modes import keyed_merge_modes
from claimlake.site import Site
from claimlake.sources.inputs import ESTIMATE_MESSAGES, PROJECT_DOCUMENTS, TASK_EVENTS
from claimlake.sources.tables import TableSpec
from tests.building import (
    START,
    after_start,
    make_estimate_message,
    write_input_rows,
    make_api_response,
    run,
)
from tests.comparing import to_sorted_tuples


def test_rerun_rejects_changed_input_with_same_file_size(site):
    input_dir = Path(PROJECT_DOCUMENTS.path(site.data_dir))
    (empty_file,) = input_dir.iterdir()
    write_input_rows(
        site, PROJECT_DOCUMENTS, [make_api_response(project_id="A", fetch_id=1)]
    )
    for _ in range(2):
        assert to_sorted_tuples(run(site, project_table_upsert), "project_id") == [
            ("A",)
        ]

    (original_file,) = set(input_dir.iterdir()) - {empty_file}
    write_input_rows(
        site, PROJECT_DOCUMENTS, [make_api_response(project_id="B", fetch_id=1)]
    )
    (replacement_file,) = set(input_dir.iterdir()) - {empty_file, original_file}
    assert original_file.stat().st_size == replacement_file.stat().st_size
    replacement_file.replace(original_file)
    with pytest.raises(ConfigError, match="other input"):
        run(site, project_table_upsert)


def test_rerun_rejects_changed_triggers_when_outbox_is_populated(site):
    write_input_rows(site, ESTIMATE_MESSAGES, [make_estimate_message("a")])
    for _ in range(2):
        assert run(site, status_trigger_actions).count() == 2
    with pytest.raises(ConfigError, match="other parameters"):
        run(site, status_trigger_actions, triggers=STATUS_TRIGGERS[:1])


def test_rerun_applies_changed_merge_modes(site):
    event = {
        "assignment_id": "1",
        "message_id": 1,
        "enqueued_at": START,
        "task_status": "ASSIGNED",
    }
    later_event = event | {
        "message_id": 2,
        "enqueued_at": after_start(days=9),
        "task_status": "COMPLETED",
    }
    write_input_rows(site, TASK_EVENTS, [event, later_event])
    expected_by_mode = {"update": [("updated", "COMPLETED")], "delete": []}
    for mode, expected in expected_by_mode.items():
        merged_df = run(site, keyed_merge_modes, modes=[(mode, "insert")])
        assert to_sorted_tuples(merged_df, "effect", "task_status") == expected


def test_named_table_can_be_overwritten_with_different_column_mapping(site):
    write_input_rows(
        site,
        TASK_EVENTS,
        [{"message_id": 1, "event_timestamp": "2024-03-04T23:00:00-05:00"}],
    )
    for target_column in ("first", "second"):
        options = {
            "mapping": {target_column: "message_id"},
            "table": "exports/tasks",
            "mode": "overwrite",
        }
        run(site, mapped_partitioned_sink, **options)
    exported_df = site.table(TableSpec("exports/tasks")).read()
    assert (exported_df.columns[0], to_sorted_tuples(exported_df)) == (
        "second",
        [(1, 2024, 3, 4)],
    )


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_late_arriving_event_is_retained(site, files_per_batch):
    for day in (5, 0):
        write_input_rows(
            site, ESTIMATE_MESSAGES, [make_estimate_message("a", after_start(days=day))]
        )
    site = Site(
        site.spark,
        site.data_dir,
        replace(site.settings, files_per_batch=files_per_batch),
    )
    assert to_sorted_tuples(run(site, estimate_event_ingest), "enqueued_at") == [
        (START,),
        (after_start(days=5),),
    ]


def test_deduplicates_only_within_24h_after_retained_event_and_reports_out_of_order_events(
    site,
):
    write_input_rows(
        site, ESTIMATE_MESSAGES, [make_estimate_message("a", after_start(hours=60))]
    )
    run(site, estimate_event_ingest)
    write_input_rows(
        site,
        ESTIMATE_MESSAGES,
        [
            make_estimate_message("a", after_start(hours=hour))
            for hour in (59, 60, 71, 83.9, 84)
        ],
    )
    deduplicated = to_sorted_tuples(run(site, estimate_event_ingest), "enqueued_at")
    assert deduplicated == [(after_start(hours=hour),) for hour in (59, 60, 84)]
    out_of_order_df = site.table(
        TableSpec("by_worker/estimate-ingester/out_of_order")
    ).read()
    assert to_sorted_tuples(out_of_order_df, "enqueued_at", "overtaken_at") == [
        (after_start(hours=59), after_start(hours=60))
    ]
