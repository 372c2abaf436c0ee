"""Trigger rules that map each event matching a condition to a fixed list of actions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.conditions import compile_condition, get_field_paths
from claimlake.functions.expressions import all_matches, build_struct
from claimlake.functions.text import as_integer, clean, render_template
from claimlake.operators.joins import lookup, prefilter_by_keys
from claimlake.operators.messages import to_messages
from claimlake.plans.entities.rows import project_columns
from claimlake.plans.estimates import ingest as estimates
from claimlake.plans.forms.tasks import CABINET_TEMPLATES, MITIGATION_TEMPLATES
from claimlake.plans.platform import events as platform
from claimlake.plans.platform.api import get_latest_documents
from claimlake.plans.platform.kinds import TASK_COMPLETED, TASK_KINDS
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import (
    ARRIVAL_ORDER,
    POSITION,
    PROJECT_DOCUMENTS,
    TASK_DOCUMENTS,
)
from claimlake.sources.tables import TableSpec
from claimlake.streaming.microbatch import MicroBatch, create_one_time_batch
from claimlake.streaming.workers import Worker

STATUS_ACTIONS = TableSpec("actions/status_actions")
STATUS_OUTBOX = TableSpec("actions/status_outbox", partition_by=("topic",))
STATUS_WEBHOOKS = TableSpec("actions/status_webhooks")
TASK_ACTIONS = TableSpec("actions/task_actions")
TASK_OUTBOX = TableSpec("actions/task_outbox", partition_by=("topic",))

PUBLISH = "publish_to_topic"
WEBHOOK = "http_webhook"
LOG = "log"
NESTED_ROWS = ("task", "project")


@dataclass(frozen=True)
class Action:
    """An action and its target (topic, URL or log level). ``message`` may use event columns."""

    action_type: str
    target: str
    message: str | None = None


@dataclass(frozen=True)
class Trigger:
    """A condition and its actions. See ``claimlake.functions.conditions`` for ``when`` syntax."""

    when: Mapping[str, Any]
    actions: Sequence[Action]


def on_status(status: str, *actions: Action) -> Trigger:
    """Build a trigger for estimate events with the given status."""
    return Trigger({"field": "status_subtype", "equals": status}, actions)


def on_templates(
    template_ids: Sequence[str], event_types: Sequence[str], topic: str
) -> Trigger:
    """Build a trigger that publishes and logs events of the given types and task templates."""
    conditions = [
        {"field": "task_id", "in": list(map(int, template_ids))},
        {"field": "event_type", "in": event_types},
    ]
    return Trigger({"all": conditions}, (Action(PUBLISH, topic), Action(LOG, "info")))


STATUS_TRIGGERS = (
    on_status(
        "paymentProcessorAssigned",
        Action(PUBLISH, "notifications.payment"),
        Action(WEBHOOK, "https://hooks.example/payment"),
        Action(LOG, "info", "Payment assigned: {assignment_id}"),
    ),
    on_status("estimateCreated", Action(PUBLISH, "notifications.estimate")),
    on_status(
        "documentsReceived",
        Action(WEBHOOK, "https://hooks.example/documents"),
        Action(LOG, "info", "Documents for {assignment_id}"),
    ),
    on_status(
        "inspectionScheduled", Action(LOG, "info", "{status_subtype}: {trace_id}")
    ),
)
TASK_TRIGGERS = (
    on_templates(CABINET_TEMPLATES, TASK_KINDS, "cabinet-pending"),
    on_templates(MITIGATION_TEMPLATES, [TASK_COMPLETED], "mitigation-pending"),
)

STATUS_FIELDS = (
    "event_id",
    "trace_id",
    "status_subtype",
    "assignment_id",
    "estimate_version",
    "attachment_count",
)
TASK_FIELDS = (
    "trace_id",
    "event_type",
    "project_id",
    "assignment_id",
    "task_id",
    "task_name",
    "task_status",
)


def evaluate_triggers(events: DataFrame, triggers: Sequence[Trigger]) -> DataFrame:
    """Return one row per event and triggered action.

    Adds the ``action_type``, ``target`` and ``message`` columns.
    """
    field_paths = get_field_paths(events.schema)

    def build_action_struct(action: Action) -> Column:
        message = (
            F.lit(None) if action.message is None else render_template(action.message)
        )
        return F.struct(
            F.lit(action.action_type), F.lit(action.target), message.cast("string")
        )

    actions = all_matches(
        (compile_condition(trigger.when, field_paths), build_action_struct(action))
        for trigger in triggers
        for action in trigger.actions
    )
    typed_actions = actions.cast(
        "array<struct<action_type:string,target:string,message:string>>"
    )
    return events.select("*", F.inline(typed_actions))


def build_status_actions(
    tasks: DataFrame, triggers: Sequence[Trigger] = STATUS_TRIGGERS
) -> DataFrame:
    """Return the actions triggered by estimate tasks, with the event fields for their payloads."""
    actions = evaluate_triggers(
        tasks.withColumn("attachment_count", F.size("attachments")), triggers
    )
    return actions.select(*POSITION, "action_type", "target", "message", *STATUS_FIELDS)


def _emit_status_actions(
    tasks: DataFrame, batch: MicroBatch, triggers: Sequence[Trigger]
) -> None:
    actions = batch.cache(build_status_actions(tasks, triggers))
    batch.emit(STATUS_ACTIONS, actions)
    payload = F.struct(*STATUS_FIELDS)
    for outbox, action_type in ((STATUS_OUTBOX, PUBLISH), (STATUS_WEBHOOKS, WEBHOOK)):
        outbox_df = actions.filter(F.col("action_type") == action_type)
        batch.emit(outbox, to_messages(outbox_df, F.col("target"), "trace_id", payload))


def build_status_trigger_worker(
    triggers: Sequence[Trigger] = STATUS_TRIGGERS,
) -> Worker:
    """Build a worker that evaluates triggers on tasks as the estimate ingester publishes them."""
    process_batch = partial(_emit_status_actions, triggers=triggers)
    return estimates.ENRICHMENT_TASKS.consumer("status-watcher", process_batch)


def status_trigger_actions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    triggers: Sequence[Trigger] = STATUS_TRIGGERS,
) -> DataFrame:
    """Return the actions triggered by estimate statuses and write their payloads to outboxes.

    Returns one row per deduplicated event and action, so duplicate events do not cause duplicate
    notifications. This function does not send any messages.
    """
    site = Site(spark, data_dir, settings)
    with create_one_time_batch(site, "status-triggers", triggers=triggers) as batch:
        _emit_status_actions(estimates.read_tasks(spark, data_dir), batch, triggers)
    return site.table(STATUS_ACTIONS).read()


def build_task_actions(
    tasks: DataFrame, documents: DataFrame, triggers: Sequence[Trigger] = TASK_TRIGGERS
) -> DataFrame:
    """Return the actions triggered by task events, with ``task`` from the latest task document."""
    events = tasks.withColumnRenamed("task_assignment_id", "assignment_id")
    latest_documents = get_latest_documents(
        documents, "assignment_id", {"task": "task"}
    )
    enriched_df = lookup(
        events, latest_documents, ["assignment_id"], "inner"
    ).withColumns(
        {
            "task_id": as_integer("task.task_id"),
            "task_name": clean("task.task_name"),
            "task_status": clean("task.status"),
        }
    )
    return evaluate_triggers(enriched_df, triggers).select(
        *ARRIVAL_ORDER, "action_type", "target", *TASK_FIELDS, "task"
    )


def _emit_task_actions(
    actions: DataFrame, batch: MicroBatch, nest: Sequence[str]
) -> None:
    actions = batch.cache(actions)
    batch.emit(TASK_ACTIONS, actions.drop("enqueued_at", "task"))
    outbox_df = actions.filter(F.col("action_type") == PUBLISH)
    payload = F.struct(*ARRIVAL_ORDER, *TASK_FIELDS, *nest)
    if "project" in nest:
        documents = prefilter_by_keys(
            batch.site.read(PROJECT_DOCUMENTS), outbox_df.select("project_id")
        )
        columns = {"project": build_struct(**project_columns())}
        outbox_df = lookup(
            outbox_df,
            get_latest_documents(documents, "project_id", columns),
            ["project_id"],
        )
    batch.emit(
        TASK_OUTBOX, to_messages(outbox_df, F.col("target"), "trace_id", payload)
    )


def build_task_trigger_worker(
    triggers: Sequence[Trigger] = TASK_TRIGGERS, nest: Sequence[str] = NESTED_ROWS
) -> Worker:
    """Build a worker that evaluates triggers on tasks as the platform ingester publishes them."""

    def process_batch(tasks: DataFrame, batch: MicroBatch) -> None:
        events = batch.cache(tasks.filter(F.col("event_type").isin(*TASK_KINDS)))
        assignment_ids = events.select(
            F.col("task_assignment_id").alias("assignment_id")
        )
        documents = prefilter_by_keys(batch.site.read(TASK_DOCUMENTS), assignment_ids)
        _emit_task_actions(build_task_actions(events, documents, triggers), batch, nest)

    return platform.ENRICHMENT_TASKS.consumer("task-watcher", process_batch)


def task_trigger_actions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    triggers: Sequence[Trigger] = TASK_TRIGGERS,
    nest: Sequence[str] = NESTED_ROWS,
) -> DataFrame:
    """Return the actions triggered by tracked task templates and publish the tasks by topic.

    Events do not include the task's template, so it is looked up in the latest task document.
    Returns one row per deduplicated event and action. Published messages embed the records listed
    in ``nest`` (``task``, ``project``), which saves the consumer an API call.
    """
    site = Site(spark, data_dir, settings)
    tasks = platform.read_tasks(site, *TASK_KINDS)
    with create_one_time_batch(
        site, "task-triggers", triggers=triggers, nest=nest
    ) as batch:
        actions = build_task_actions(tasks, site.read(TASK_DOCUMENTS), triggers)
        _emit_task_actions(actions, batch, nest)
    return site.table(TASK_ACTIONS).read()
