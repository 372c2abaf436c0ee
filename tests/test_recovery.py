"""Tests for failure recovery: write retries, tasks with exhausted retries and the delay queue."""

import json
from dataclasses import replace
from pathlib import Path

from claimlake.plans.recovery import dead_letters, failed_writes, scheduler
from claimlake.site import Site
from claimlake.sources.inputs import FAILURE_MESSAGES
from claimlake.streaming.workers import drain
from tests.building import (
    START,
    after_start,
    with_clock,
    write_input_rows,
    message,
    received,
    run,
)
from tests.comparing import decode_messages, to_sorted_tuples


def make_retry_message(trace_id: str, delay_minutes: int, count: int = 1) -> dict:
    return message(
        {"trace_id": trace_id, "media_id": "m", "retry_count": count},
        topic="estimate-retry",
        retry_count=str(count),
        scheduled_retry_time=after_start(minutes=delay_minutes).isoformat(),
        target_topic="estimate-downloads-pending",
        original_key=trace_id,
    )


def test_failed_batch_is_written_exactly_once_when_retry_is_due(site):
    batch = {"batch_id": "b", "events": [{"traceId": "a", "amount": [1]}, None]}
    write_input_rows(site, FAILURE_MESSAGES, [message(batch, topic="platform-retry")])
    for minutes, state in ((4, "waiting"), (5, "stored"), (6, "stored")):
        events_df = run(
            with_clock(site, after_start(minutes=minutes)),
            failed_writes.failed_write_recovery,
        )
        assert to_sorted_tuples(events_df, "trace_id", "state") == [
            (None, state),
            ("a", state),
        ]
        released_table = site.table(scheduler.RELEASED)
        released_table.append(released_table.read())
    recovered_df = site.table(failed_writes.recovered_events_table("platform")).read()
    assert [
        json.loads(event_json)
        for _, event_json in to_sorted_tuples(recovered_df, "position", "event")
    ] == batch["events"]


def test_batch_is_preserved_when_event_has_duplicate_json_key(site):
    body = '{"batch_id":"b","events":[{"traceId":"t1","x":1,"x":2},"t0",{"trace_id":"t2"}]}'
    write_input_rows(site, FAILURE_MESSAGES, [message(body, topic="estimate-retry")])
    routed_df = run(site, failed_writes.failed_write_batch_routing)
    assert to_sorted_tuples(routed_df, "event_count", "sample_trace_ids") == [
        (3, ["t1", "t2"])
    ]
    (retry,) = decode_messages(site.table(failed_writes.WRITE_RETRIES).read())
    assert retry["body"]["events"] == json.loads(body)["events"]


def test_task_with_exhausted_retries_can_be_replayed(site):
    write_input_rows(site, FAILURE_MESSAGES, [make_retry_message("t1", 0, count=4)])
    run(site, scheduler.retry_scheduler)
    write_input_rows(
        site, FAILURE_MESSAGES, received(site.table(scheduler.DEAD_LETTERS).read())
    )
    dead_letters_df = run(site, dead_letters.dead_letter_lookup)
    assert to_sorted_tuples(
        dead_letters_df, "trace_id", "retry_count", "failed_at"
    ) == [("t1", 4, START)]
    replayed_df = run(site, dead_letters.dead_letter_replay)
    assert to_sorted_tuples(
        replayed_df, "target_topic", "trace_id", "media_id", "retry_count"
    ) == [("estimate-downloads-pending", "t1", "m", 0)]


def test_scheduler_does_not_rewrite_queue_files_until_compaction(site):
    site = Site(site.spark, site.data_dir, replace(site.settings, compact_every=4))
    write_input_rows(
        site,
        FAILURE_MESSAGES,
        [make_retry_message("soon", 2), make_retry_message("later", 9)],
    )
    queue = site.table(scheduler.WAITING)
    file_snapshots = []
    released_keys = []
    for minutes in (0, 1, 2, 1, 9):
        drain(with_clock(site, after_start(minutes=minutes)), scheduler.SCHEDULER)
        file_snapshots.append(set(Path(queue.path).rglob("*.parquet")))
        released_keys.append(
            to_sorted_tuples(site.table(scheduler.RELEASED).read(), "msg_key")
        )
    assert (
        file_snapshots[0]
        == file_snapshots[1]
        == file_snapshots[2]
        != file_snapshots[3]
        == file_snapshots[4]
    )
    assert released_keys == [[], [], [("soon",)], [("soon",)], [("later",), ("soon",)]]
    assert queue.read().count() == 1
