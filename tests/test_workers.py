"""Tests for the worker runtime: exactly-once writes, batch clocks, chained workers and brokers."""

import json
import threading
import time
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.catalog import select_workers
from claimlake.functions.times import DAY
from claimlake.plans.actions.triggers import (
    STATUS_ACTIONS,
    STATUS_WEBHOOKS,
    TASK_ACTIONS,
    TASK_OUTBOX,
)
from claimlake.plans.entities import catalog as entities
from claimlake.plans.entities.rows import CONTACT_COLUMNS
from claimlake.plans.entities.workers import ENTITY_WRITERS
from claimlake.plans.estimates import downloads, ingest
from claimlake.plans.maintenance.appends import TASK_HISTORY, build_history_writer
from claimlake.plans.platform import api_retries, enrichment
from claimlake.plans.quarantine import read_quarantine
from claimlake.plans.recovery import scheduler
from claimlake.plans.transfers.cycles import closed_worker_cycles
from claimlake.settings import CUTOVER
from claimlake.site import Site
from claimlake.sources.inputs import (
    ESTIMATE_MESSAGES,
    FAILURE_MESSAGES,
    PLATFORM_MESSAGES,
    PROJECT_DOCUMENTS,
    TASK_EVENTS,
    TRANSFER_ATTEMPTS,
)
from claimlake.sources.kafka import Broker
from claimlake.sources.tables import BatchId, Table, TableSpec, WriteResult
from claimlake.streaming.drill import drain_with_restart
from claimlake.streaming.microbatch import MicroBatch, read_write_journal
from claimlake.streaming.topics import relay
from claimlake.streaming.workers import Worker, drain, run_continuously
from tests.building import (
    START,
    after_start,
    with_clock,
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
    collect_rows,
    run_reference_sql,
    to_sorted_tuples,
)

DOWNLOAD_URL = "https://exports.estimate.example/a.pdf"


def make_retry_message(retry_time: datetime, **headers: str) -> dict:
    default_headers = {
        "retry_count": "1",
        "scheduled_retry_time": retry_time.isoformat(),
        "target_topic": "estimate-downloads-pending",
    }
    return message(
        {"trace_id": "t1"}, START, "estimate-retry", **(default_headers | headers)
    )


def test_partially_failed_batch_recovers_without_duplicates(site, monkeypatch):
    write_input_rows(
        site,
        ESTIMATE_MESSAGES,
        [
            make_estimate_message("a"),
            make_estimate_message("a"),
            make_estimate_message("b", assignmentId=""),
            message("{"),
        ],
    )
    original_write = Table.write

    def fail_task_writes(table: Table, *args) -> WriteResult:
        if table.spec == ingest.ENRICHMENT_TASKS.table:
            raise OSError("storage is away")
        return original_write(table, *args)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "write", fail_task_writes)
        drain(site, ingest.INGESTER)
    drain(site, ingest.INGESTER)

    assert to_sorted_tuples(ingest.ENRICHMENT_TASKS.read(site), "trace_id") == [("a",)]
    assert to_sorted_tuples(
        read_quarantine(site, ingest.INGESTER), "body", "reason"
    ) == [("{", "not_an_object")]
    counts_df = site.table(ingest.INGEST_COUNTS).read()
    assert to_sorted_tuples(counts_df, "kept", "repeated", "skipped", "invalid") == [
        (1, 1, 1, 1)
    ]
    write_attempts_df = read_write_journal(site).filter(
        F.col("table_name") == ingest.ENRICHMENT_TASKS.table.name
    )
    assert to_sorted_tuples(write_attempts_df, "success", "inserted", "error") == [
        (False, None, "storage is away"),
        (True, 1, None),
    ]


def test_replayed_batch_reuses_first_attempt_timestamp(site):
    first_time, replay_time = (
        MicroBatch(with_clock(site, now), BatchId("w", 3)).now for now in (START, None)
    )
    assert first_time == replay_time == START


def test_drain_with_restart_splits_input_at_cutover(site):
    sent_times = {
        "early": CUTOVER - timedelta(hours=1),
        "late": CUTOVER + timedelta(hours=1),
    }
    rows = [
        make_estimate_message(trace_id, sent_at, attachments=[DOWNLOAD_URL])
        for trace_id, sent_at in sent_times.items()
    ]
    write_input_rows(
        site,
        ESTIMATE_MESSAGES,
        [*rows, make_estimate_message("early", CUTOVER, attachments=[DOWNLOAD_URL])],
    )
    drain_with_restart(site, [ingest.INGESTER, downloads.ENRICHER])

    writes_df = read_write_journal(site).filter(
        F.col("table_name") == downloads.DOWNLOAD_TASKS.table.name
    )
    assert to_sorted_tuples(writes_df, "batch_id", "inserted") == [(0, 1), (1, 1)]
    assert to_sorted_tuples(downloads.DOWNLOAD_TASKS.read(site), "trace_id") == [
        ("early",),
        ("late",),
    ]


def test_files_per_batch_limits_batch_size(site):
    for trace_id in "ab":
        write_input_rows(site, ESTIMATE_MESSAGES, [make_estimate_message(trace_id)])
    batch_sizes = []
    limited_site = Site(
        site.spark, site.data_dir, replace(site.settings, files_per_batch=1)
    )
    drain(
        limited_site,
        Worker(
            "counter", ESTIMATE_MESSAGES, lambda df, _: batch_sizes.append(df.count())
        ),
    )
    assert sorted(batch_sizes) == [0, 1, 1]


def test_compaction_does_not_block_or_fail_batches(site, monkeypatch, caplog):
    copies_spec = TableSpec("copies")
    last_batch_written = threading.Event()
    wait_results = []

    def copy_batch(df: DataFrame, batch: MicroBatch) -> None:
        batch.emit(copies_spec, df)
        if batch.id.number == 2:
            last_batch_written.set()

    def block_then_fail(_: Table) -> None:
        wait_results.append(last_batch_written.wait(60))
        raise OSError("storage is away")

    monkeypatch.setattr(Table, "compact", block_then_fail)
    for trace_id in "ab":
        write_input_rows(site, ESTIMATE_MESSAGES, [make_estimate_message(trace_id)])
    compaction_settings = replace(site.settings, files_per_batch=1, compact_every=1)
    drain(
        Site(site.spark, site.data_dir, compaction_settings),
        Worker("copier", ESTIMATE_MESSAGES, copy_batch),
    )
    assert wait_results[0] and "could not be compacted" in caplog.text
    assert site.table(copies_spec).read().count() == 2
    assert to_sorted_tuples(read_write_journal(site), "success") == [(True,)] * 3


def test_pending_retry_is_released_when_due_without_new_input(site):
    write_input_rows(
        site,
        FAILURE_MESSAGES,
        [
            make_retry_message(after_start(minutes=5), original_key="t1"),
            make_retry_message(START, retry_count="4"),
        ],
    )
    for minutes, expected_count in ((4, 0), (5, 1), (6, 1)):
        drain(with_clock(site, after_start(minutes=minutes)), scheduler.SCHEDULER)
        assert site.table(scheduler.RELEASED).read().count() == expected_count

    (task,) = decode_messages(site.table(scheduler.RELEASED).read())
    assert (task["topic"], task["msg_key"], task["body"]) == (
        "estimate-downloads-pending",
        "t1",
        {"trace_id": "t1"},
    )
    assert task["headers"]["redelivered_from"] == "estimate-retry"
    (dead_letter,) = decode_messages(site.table(scheduler.DEAD_LETTERS).read())
    assert (dead_letter["topic"], dead_letter["headers"]["dlq_reason"]) == (
        "estimate-dlq",
        "dlq_exhausted",
    )
    assert scheduler.read_waiting_messages(site).isEmpty()


def test_lookup_retries_transient_errors_and_dead_letters_permanent_errors(site):
    workers = select_workers(
        [
            "platform-ingester",
            "platform-enricher",
            "retry-scheduler",
            "platform-retries",
        ]
    )
    created_events = [
        message({"eventType": "PROJECT_CREATED", "projectId": project_id})
        for project_id in (7, 8)
    ]
    write_input_rows(site, PLATFORM_MESSAGES, created_events)
    write_input_rows(
        site, PROJECT_DOCUMENTS, [make_api_response(project_id="7", http_status=503)]
    )
    drain(with_clock(site, START), *workers)

    write_input_rows(
        site, FAILURE_MESSAGES, received(site.table(api_retries.RETRIES).read())
    )
    write_input_rows(
        site,
        PROJECT_DOCUMENTS,
        [make_api_response(after_start(minutes=1), project_id="7")],
    )
    drain(with_clock(site, after_start(minutes=5)), *workers)
    outcomes = to_sorted_tuples(
        site.table(enrichment.OUTCOMES).read(), "project_id", "retry_count", "error"
    )
    assert outcomes == [("7", 0, "http_503"), ("7", 1, None), ("8", 0, "http_404")]
    (dead_letter,) = decode_messages(site.table(api_retries.DEAD_LETTERS).read())
    assert dead_letter["body"]["original_task"]["project_id"] == "8"
    outcome_counts_df = run(site, enrichment.handler_outcome_tally)
    assert to_sorted_tuples(
        outcome_counts_df, "total", "succeeded", "failed", "errors"
    ) == [(2, 1, 1, ["http_404"])]


def test_continuous_workers_process_new_files_and_all_stop_when_one_fails(site):
    def write_input_then_fail(df: DataFrame, _: MicroBatch) -> None:
        if not df.isEmpty():
            raise OSError("saw the new file")
        write_input_rows(site, ESTIMATE_MESSAGES, [make_estimate_message("a")])

    workers = [
        Worker("idle", TASK_EVENTS, lambda *_: None),
        Worker("failing", ESTIMATE_MESSAGES, write_input_then_fail),
    ]
    with pytest.raises(StreamingQueryException, match="saw the new file"):
        run_continuously(site, workers, every_seconds=0.2)
    assert not site.spark.streams.active


def test_graceful_shutdown_flushes_rows_awaiting_next_trigger(site, monkeypatch):
    def write_late_file_then_interrupt(seconds: float) -> None:
        time.sleep(seconds)
        write_input_rows(site, TASK_EVENTS, [{"message_id": 1, "enqueued_at": START}])
        raise KeyboardInterrupt

    monkeypatch.setattr(
        "claimlake.streaming.workers.sleep", write_late_file_then_interrupt
    )
    run_continuously(site, [build_history_writer()], every_seconds=10 * DAY)
    assert to_sorted_tuples(site.table(TASK_HISTORY).read(), "message_id") == [(1,)]


def test_cycle_is_reported_once_closed_and_includes_late_attempts(site):
    first_attempt = make_transfer_attempt("a")
    input_batches = [
        [first_attempt],
        [
            first_attempt,
            make_transfer_attempt("b", after_start(seconds=29), downloaded=False),
            make_transfer_attempt("c", after_start(hours=1)),
        ],
        [make_transfer_attempt("very late")],
    ]
    results = []
    for rows in input_batches:
        write_input_rows(site, TRANSFER_ATTEMPTS, rows)
        results.append(to_sorted_tuples(run(site, closed_worker_cycles)))
    assert results == [[], [("unknown", START, 1, 1, 0)], [("unknown", START, 2, 1, 0)]]


def test_entity_workers_share_the_contacts_table(spark, small_dir, settings):
    site = Site(spark, str(small_dir), settings)
    drain(site, *ENTITY_WRITERS)
    contacts_df = site.table(entities.CONTACTS.table).read().select(*CONTACT_COLUMNS)
    assert_same_rows(
        collect_rows(contacts_df), run_reference_sql(small_dir, "contact_table_append")
    )


def test_watcher_outputs_match_reference_sql(spark, small_dir, settings):
    site = Site(spark, str(small_dir), settings)
    drain(
        site,
        *select_workers(
            ["estimate-ingester", "status-watcher", "platform-ingester", "task-watcher"]
        ),
    )
    for spec, job_name in (
        (STATUS_ACTIONS, "status_trigger_actions"),
        (TASK_ACTIONS, "task_trigger_actions"),
    ):
        assert_same_rows(
            collect_rows(site.table(spec).read()),
            run_reference_sql(small_dir, job_name),
        )

    published = decode_messages(site.table(TASK_OUTBOX).read())
    assert {row["topic"] for row in published} == {
        "cabinet-pending",
        "mitigation-pending",
    }
    assert all(
        int(row["body"]["task"]["task_id"]) == row["body"]["task_id"]
        for row in published
    )
    webhooks = decode_messages(site.table(STATUS_WEBHOOKS).read())
    assert webhooks and all(
        row["body"]["trace_id"] == row["msg_key"] for row in webhooks
    )


def test_messages_are_consumed_from_and_relayed_to_brokers(
    many_tasks, tmp_path, settings
):
    # Simulate the brokers with Parquet directories that use the Kafka connector's schema.
    many_tasks.conf.set("spark.sql.streaming.schemaInference", "true")
    kafka_schema = """
        key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,
        headers array<struct<key string, value binary>>
    """
    record = (
        b"A1",
        make_estimate_message("a")["body"].encode(),
        "estimate-events",
        2,
        40,
        START,
        [("h", b"v")],
    )
    make_df(many_tasks, kafka_schema, [record]).write.parquet(str(tmp_path / "in"))

    def make_site_with_broker(broker_dir: str) -> Site:
        broker = Broker({"path": str(tmp_path / broker_dir)}, format="parquet")
        return Site(many_tasks, str(tmp_path), replace(settings, broker=broker))

    drain(make_site_with_broker("in"), ingest.INGESTER)
    drain(make_site_with_broker("out"), relay(ingest.ENRICHMENT_TASKS.table))
    (relayed_record,) = collect_rows(many_tasks.read.parquet(str(tmp_path / "out")))
    assert (relayed_record["topic"], relayed_record["key"]) == (
        "estimate-enrichment-pending",
        b"a",
    )
    assert json.loads(relayed_record["value"])["msg_offset"] == 40
