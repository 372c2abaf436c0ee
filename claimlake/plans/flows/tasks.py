"""End-to-end flow from platform events to submissions and vendor requests via trigger messages."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import alias_columns
from claimlake.functions.text import coalesce_text, render_template
from claimlake.functions.times import format_iso_timestamp
from claimlake.operators.frames import union_by_name
from claimlake.plans.actions.triggers import TASK_OUTBOX, build_task_trigger_worker
from claimlake.plans.forms import cabinet_exports, cabinet_tracking, mitigation
from claimlake.plans.platform import events
from claimlake.plans.quarantine import read_quarantine
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import POSITION
from claimlake.streaming.workers import Worker, drain

_TRIGGER_MESSAGE_SCHEMA = """
    partition_id bigint, msg_offset bigint, enqueued_at timestamp, trace_id string,
    event_type string, project_id string, assignment_id string, task_id string, task_name string,
    task_status string,
    project struct<project_number string, master_file_name string, status string,
                   type_of_loss string>
"""


def _to_task_events(messages: DataFrame) -> DataFrame:
    """Parse triggers into task events, with position-based ids and the enqueue timestamp."""
    parsed = messages.select(
        "topic", F.inline(F.array(F.from_json("body", _TRIGGER_MESSAGE_SCHEMA)))
    )
    return parsed.withColumns(
        {
            "message_id": F.shiftleft("partition_id", 48).bitwiseXOR(
                F.col("msg_offset")
            ),
            "event_id": render_template("{partition_id}:{msg_offset}"),
            "event_timestamp": format_iso_timestamp("enqueued_at"),
        }
    )


def _with_trigger_source(tracker: Worker, topic: str) -> Worker:
    def prepare(messages: DataFrame) -> DataFrame:
        return tracker.prepare(
            _to_task_events(messages.filter(F.col("topic") == topic))
        )

    return replace(
        tracker, name=f"triggered-{tracker.name}", source=TASK_OUTBOX, prepare=prepare
    )


_TRACKERS = (
    _with_trigger_source(cabinet_tracking.CABINET_TRACKER, "cabinet-pending"),
    _with_trigger_source(mitigation.MITIGATION_TRACKER, "mitigation-pending"),
)
TASK_FLOW = (
    events.INGESTER,
    build_task_trigger_worker(),
    *_TRACKERS,
    cabinet_exports.VENDOR_EXPORTER,
)


def reconcile_triggers(site: Site) -> DataFrame:
    """Join each stored trigger message to its downstream outcome and media count."""
    exports = site.table(cabinet_exports.VENDOR_REQUESTS).read()
    outcome_sources = [
        (exports, "exported", F.size("images")),
        (mitigation.SUBMISSIONS.read(site), "submitted", F.size("media")),
        *(
            (read_quarantine(site, tracker), "rejected", F.lit(None))
            for tracker in _TRACKERS
        ),
    ]
    outcomes = union_by_name(
        df.select(
            "event_id",
            *alias_columns({"outcome": F.lit(outcome), "media_count": media_count}),
        )
        for df, outcome, media_count in outcome_sources
    )
    messages = _to_task_events(site.table(TASK_OUTBOX).read())
    return messages.join(outcomes, "event_id", "left").select(
        *POSITION,
        "trace_id",
        "topic",
        "project_id",
        "assignment_id",
        "task_status",
        "project",
        coalesce_text("outcome", "tracked").alias("outcome"),
        "media_count",
    )


def tracked_task_flow_end_to_end(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the task trigger, both trackers and the vendor export, and report each event's outcome.

    Return one row per trigger message: rejected, tracked, submitted to the mitigation
    contractor, or exported to the cabinet vendor, with the number of attached files.
    """
    site = Site(spark, data_dir, settings)
    drain(site, *TASK_FLOW)
    return reconcile_triggers(site)
