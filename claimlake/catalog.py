"""Registry of all jobs and workers, keyed by CLI name."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from claimlake.plans.actions import chain, delivery, follow_ups, hooks, rules, triggers
from claimlake.plans.audits import downloads as download_audits
from claimlake.plans.audits import secrets
from claimlake.plans.entities import claims, loads, projects, sync
from claimlake.plans.entities.workers import ENTITY_WRITERS
from claimlake.plans.estimates import downloads, ingest, payloads
from claimlake.plans.estimates import events as estimate_events
from claimlake.plans.flows import downloads as download_flow
from claimlake.plans.flows import estimate as estimate_flow
from claimlake.plans.flows import platform as platform_flow
from claimlake.plans.flows import screening
from claimlake.plans.flows import tasks as task_flow
from claimlake.plans.forms import (
    answers,
    cabinet_exports,
    cabinet_tracking,
    cabinets,
    mitigation,
    status_history,
)
from claimlake.plans.hubs import lag, positions
from claimlake.plans.logs import errors, records
from claimlake.plans.maintenance import (
    appends,
    cleanups,
    merge_modes,
    reads,
    seen_stores,
)
from claimlake.plans.metrics import alerts, counters, gauges, scrapes
from claimlake.plans.platform import api_retries, enrichment, media
from claimlake.plans.platform import events as platform_events
from claimlake.plans.quality import duplicates, payload_fields, volumes
from claimlake.plans.recovery import dead_letters, failed_writes, scheduler
from claimlake.plans.transfers import (
    copying,
    cycles,
    history,
    inventories,
    routing,
    uploads,
)
from claimlake.plans.transfers.downloaders import (
    LOCAL_RESULT_WORKERS,
    build_download_workers,
)
from claimlake.sources.inputs import DOMAINS
from claimlake.streaming.topics import relay
from claimlake.streaming.workers import Worker

Job = Callable[..., DataFrame]

# Worker group that calls hosts outside the cluster; started only when explicitly selected.
OUTBOUND = "outbound"

_JOBS = (
    ingest.estimate_event_ingest,
    estimate_events.estimate_event_table_load,
    downloads.estimate_download_tasks,
    routing.estimate_download_routing,
    uploads.upload_results,
    inventories.estimate_attachment_inventory,
    inventories.estimate_failed_attachments,
    estimate_flow.estimate_flow_end_to_end,
    screening.malformed_message_quarantine,
    platform_events.platform_event_table_load,
    platform_events.platform_event_ingest,
    enrichment.platform_event_enrichment,
    api_retries.platform_enrichment_retries,
    media.platform_download_tasks,
    routing.platform_download_routing,
    inventories.platform_attachment_upsert,
    loads.platform_entity_writer,
    platform_flow.platform_flow_end_to_end,
    loads.project_table_upsert,
    loads.contact_table_append,
    media.media_table_append,
    loads.task_table_upsert,
    loads.task_template_upsert,
    loads.external_link_upsert,
    loads.video_session_upsert,
    projects.project_event_updates,
    projects.projects_to_fetch,
    loads.entity_retry_records,
    cabinet_tracking.cabinet_task_tracking,
    cabinets.cabinet_form_columns,
    cabinets.cabinet_form_attachments,
    answers.form_answers,
    answers.form_answers_by_group,
    cabinet_exports.cabinet_readable_report,
    cabinet_exports.cabinet_vendor_export,
    mitigation.mitigation_task_tracking,
    triggers.task_trigger_actions,
    triggers.status_trigger_actions,
    rules.prioritized_rule_actions,
    chain.action_worker_chain,
    follow_ups.follow_up_task_requests,
    positions.message_batching,
    appends.mapped_partitioned_sink,
    scheduler.retry_scheduler,
    scheduler.delay_queue_restore,
    failed_writes.failed_write_batch_routing,
    dead_letters.dead_letter_replay,
    dead_letters.dead_letter_lookup,
    dead_letters.open_dead_letters,
    lag.dead_letter_backlog,
    history.retry_chain_outcomes,
    history.attachment_reconciliation,
    reads.filtered_table_read,
    reads.incremental_event_read,
    appends.schema_evolving_append,
    merge_modes.keyed_merge_modes,
    cleanups.event_table_daily_dedup,
    cleanups.contact_table_dedup,
    duplicates.seen_store_dedup_report,
    payload_fields.payload_field_report,
    duplicates.event_quality_report,
    duplicates.duplicate_trace_report,
    volumes.top_event_kinds,
    volumes.hourly_event_counts,
    duplicates.approx_daily_distinct_traces,
    history.approx_transfer_percentiles,
    enrichment.handler_outcome_tally,
    cycles.worker_cycle_stats,
    volumes.ingest_delay_modes,
    download_audits.attachment_url_audit,
    download_audits.file_type_audit,
    download_audits.signed_url_expiry,
    secrets.url_redaction,
    secrets.error_text_redaction,
    errors.logged_error_classes,
    errors.write_error_classes,
    errors.broker_error_classes,
    api_retries.api_error_report,
    counters.counter_rates,
    counters.hourly_error_increase,
    counters.latency_histogram_quantiles,
    counters.error_ratios,
    alerts.gauge_alerts,
    alerts.rate_alerts,
    alerts.fleet_alerts,
    alerts.latency_alerts,
    alerts.full_alert_rule_set,
    gauges.consumer_group_lag,
    gauges.circuit_breaker_states,
    gauges.worker_health,
    scrapes.metric_text_parse,
    scrapes.scrape_topic_stats,
    scrapes.scrape_worker_errors,
    lag.partition_lag,
    lag.lag_trends,
    positions.offsets_at_time,
    positions.newest_partition_messages,
    records.log_table_load,
    records.log_tail_search,
    history.trace_timeline,
    counters.dashboard_panels,
    counters.table_write_quantiles,
    scrapes.scrape_connections,
    positions.messages_from_time,
    download_audits.expiring_media_links,
    cycles.closed_worker_cycles,
    copying.attachment_file_transfer,
    delivery.action_delivery,
    chain.batched_chain_table_refresh,
    claims.claim_overview,
    download_flow.download_recovery_end_to_end,
    sync.event_driven_entity_sync,
    failed_writes.failed_write_recovery,
    payloads.nested_payload_decode,
    seen_stores.seen_store_cleanup,
    hooks.stage_hook_task_requests,
    status_history.task_status_history,
    task_flow.tracked_task_flow_end_to_end,
)
JOBS: dict[str, Job] = {job.__name__: job for job in _JOBS}
# Jobs that are run for their side effects rather than their result.
COMMANDS: dict[str, Job] = {
    "resolve_dead_letters": dead_letters.resolve_dead_letters,
    "send_actions": delivery.send_actions,
}

_OUTBOXES = (
    triggers.STATUS_OUTBOX,
    triggers.TASK_OUTBOX,
    cabinet_tracking.COMPLETIONS,
    mitigation.SUBMISSIONS.table,
    dead_letters.REPLAYED_TASKS,
    api_retries.RETRIES,
    api_retries.DEAD_LETTERS,
    scheduler.RELEASED,
    scheduler.DEAD_LETTERS,
    *map(routing.retries_table, DOMAINS),
    *map(routing.dead_letters_table, DOMAINS),
)
WORKER_GROUPS: dict[str, tuple[Worker, ...]] = {
    "estimate": (*estimate_flow.ESTIMATE_FLOW, triggers.build_status_trigger_worker()),
    "platform": (
        *platform_flow.PLATFORM_FLOW,
        routing.PLATFORM_ROUTER,
        triggers.build_task_trigger_worker(),
    ),
    "entities": (*ENTITY_WRITERS, projects.PROJECT_UPDATER),
    "tasks": (
        cabinet_tracking.CABINET_TRACKER,
        mitigation.MITIGATION_TRACKER,
        chain.build_action_worker(),
        appends.build_history_writer(),
        status_history.STATUS_HISTORY_WRITER,
        cabinet_exports.VENDOR_EXPORTER,
    ),
    "shared": (
        uploads.UPLOAD_REPORTER,
        scheduler.SCHEDULER,
        *failed_writes.WRITE_RECOVERY_WORKERS,
        *screening.VALIDATION_WORKERS.values(),
    ),
    "platform-retries": api_retries.RETRY_WORKERS,
    "monitoring": (
        volumes.HOURLY_COUNTER,
        cycles.CYCLE_COUNTER,
        alerts.build_gauge_alert_worker(),
        records.build_log_writer(),
    ),
    OUTBOUND: (
        *build_download_workers("estimate"),
        *build_download_workers("platform"),
        *LOCAL_RESULT_WORKERS,
        *map(relay, _OUTBOXES),
    ),
}
WORKERS = {worker.name: worker for group in WORKER_GROUPS.values() for worker in group}


def subject_of(job: Job) -> str:
    """Return the name of the job's package, such as ``estimates`` or ``metrics``."""
    return job.__module__.split(".")[-2]


def select_workers(names: Sequence[str]) -> list[Worker]:
    """Return the workers matching the given worker or group names, producers first.

    If no names are given, return all workers except the outbound group.
    """
    selected_names = set()
    for name in names or WORKER_GROUPS.keys() - {OUTBOUND}:
        selected_names.update(
            worker.name for worker in WORKER_GROUPS.get(name) or [WORKERS[name]]
        )
    return [worker for name, worker in WORKERS.items() if name in selected_names]
