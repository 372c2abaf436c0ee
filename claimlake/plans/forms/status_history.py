"""Build each task's status history as a sequence of validity periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import is_true, build_struct
from claimlake.functions.times import MICROS_PER_SECOND, iso_time
from claimlake.operators.joins import prefilter_by_keys
from claimlake.operators.ordered import with_preceding_aggregates
from claimlake.plans.forms.tasks import COMPLETED
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import TASK_EVENTS
from claimlake.sources.tables import TableSpec
from claimlake.streaming.memory import deduplicate_across_batches
from claimlake.streaming.microbatch import MicroBatch
from claimlake.streaming.workers import Worker, drain

STATUS_EVENTS = TableSpec("tasks/status_events")
STATUS_PERIODS = TableSpec("tasks/status_periods", replace_by=("assignment_id",))

_TASK_KEY = ["assignment_id"]
_ORDER_COLUMNS = ("at", *TASK_EVENTS.order)


def _extract_status_events(events: DataFrame) -> DataFrame:
    timestamped_events = events.withColumn("at", iso_time("event_timestamp"))
    valid_events = timestamped_events.dropna(subset=[*_TASK_KEY, "task_status", "at"])
    return valid_events.select(
        *_TASK_KEY, *_ORDER_COLUMNS, "task_status", "task_id", "project_id"
    )


def compute_status_periods(events: DataFrame) -> DataFrame:
    """Collapse each task's consecutive events with the same status into one row per period."""
    state = build_struct(*_ORDER_COLUMNS, "task_status")
    with_previous = with_preceding_aggregates(
        events, _TASK_KEY, _ORDER_COLUMNS, maxima={"before": state}
    )
    previous_status = F.col("before.task_status")
    is_period_start = ~previous_status.eqNullSafe(F.col("task_status"))
    with_counts = with_preceding_aggregates(
        with_previous,
        _TASK_KEY,
        _ORDER_COLUMNS,
        sums={"opened": is_period_start.cast("int")},
    )
    period_no = (
        (F.col("opened") + is_period_start.cast("int")).cast("int").alias("period_no")
    )

    is_reopened = is_true(previous_status == COMPLETED)
    start_event = F.when(
        is_period_start,
        build_struct("task_status", "task_id", "project_id", reopened=is_reopened),
    )
    periods = with_counts.groupBy(*_TASK_KEY, period_no).agg(
        F.max(start_event).alias("opening"),
        F.count("*").alias("event_count"),
        F.min("at").alias("at"),
    )
    period_ends = periods.selectExpr(
        *_TASK_KEY, "period_no - 1 AS period_no", "at AS valid_to"
    )
    return periods.join(period_ends, [*_TASK_KEY, "period_no"], "left").select(
        *_TASK_KEY,
        "period_no",
        "opening.task_status",
        "opening.task_id",
        "opening.project_id",
        "event_count",
        F.col("at").alias("valid_from"),
        "valid_to",
        ((F.unix_micros("valid_to") - F.unix_micros("at")) / MICROS_PER_SECOND).alias(
            "seconds_in_status"
        ),
        "opening.reopened",
    )


def _update_periods(events: DataFrame, batch: MicroBatch) -> None:
    new_events = event_history = deduplicate_across_batches(
        batch, events, TASK_EVENTS.identity
    )
    batch.emit(STATUS_EVENTS, new_events)
    if (stored_events := batch.stored(STATUS_EVENTS)) is not None:
        event_history = new_events.unionByName(
            prefilter_by_keys(stored_events, new_events.select(*_TASK_KEY))
        )
    batch.emit(STATUS_PERIODS, compute_status_periods(event_history))


STATUS_HISTORY_WRITER = Worker(
    "task-status-keeper", TASK_EVENTS, _update_periods, _extract_status_events
)


def task_status_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream task events into status periods to measure turnaround and find reopened tasks.

    A late-arriving event can split a stored period, so each batch recomputes all periods for the
    affected tasks. A task's latest period has a null ``valid_to``.
    """
    site = Site(spark, data_dir, settings)
    drain(site, STATUS_HISTORY_WRITER)
    return site.table(STATUS_PERIODS).read()
