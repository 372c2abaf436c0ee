"""A configurable chain of steps that short-circuits per row on the first skip or failure.

A chain is a list of plain mappings, so it can be stored in a JSON or YAML file. Each mapping
specifies a ``step`` and its arguments::

    {"step": "require", "column": "project_id"}

``step`` is either a key of ``STEPS`` or the ``package.module:name`` of a custom step factory, which
takes the arguments and must return a callable ``(df, site) -> df``. Each row has a ``status`` (ok,
skipped or failed) and a ``reason``; ``stop_where`` sets both, but only on rows that are still ok.
"""

import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.conditions import ConfigError
from claimlake.functions.expressions import is_true, alias_columns, build_struct
from claimlake.functions.times import HOUR, utc_date
from claimlake.operators.batching import group_into_batches
from claimlake.operators.frames import cached, union_by_name
from claimlake.operators.joins import lookup, prefilter_by_keys
from claimlake.operators.messages import to_messages
from claimlake.plans.forms.tasks import STATUSES
from claimlake.plans.platform.api import get_latest_documents
from claimlake.plans.quarantine import quarantine
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import PROJECT_DOCUMENTS, TASK_DOCUMENTS, TASK_EVENTS
from claimlake.sources.tables import BatchId, Table, TableSpec
from claimlake.streaming.memory import deduplicate_across_batches
from claimlake.streaming.microbatch import MicroBatch
from claimlake.streaming.workers import Worker, drain

CHAIN_OUTCOMES = TableSpec("actions/chain_outcomes")
CHAIN_REQUESTS = TableSpec("actions/chain_requests")

OK = "ok"
SKIPPED = "skipped"
FAILED = "failed"

Step = Callable[[DataFrame, Site], DataFrame]
Chain = Sequence[Mapping[str, Any]]

_DOCUMENT_SOURCES = {
    source.name: source for source in (PROJECT_DOCUMENTS, TASK_DOCUMENTS)
}


def stop_where(
    df: DataFrame, condition: Column, reason: str, status: str = FAILED
) -> DataFrame:
    """Set ``status`` and ``reason`` on ok rows matching a condition; null is treated as false."""
    should_stop = (F.col("status") == OK) & is_true(condition)
    return df.withColumns(
        {
            "status": F.when(should_stop, status).otherwise(F.col("status")),
            "reason": F.when(should_stop, reason).otherwise(F.col("reason")),
        }
    )


@dataclass(frozen=True)
class MapFields:
    """Populate columns from fields or dotted paths, with defaults for nulls."""

    fields: Mapping[str, str]
    defaults: Mapping[str, Any] = field(default_factory=dict)

    def __call__(self, df: DataFrame, site: Site) -> DataFrame:
        return df.withColumns(
            {
                name: F.coalesce(path, F.lit(self.defaults.get(name)))
                for name, path in self.fields.items()
            }
        )


@dataclass(frozen=True)
class SkipIf:
    """Mark rows as skipped if a column equals the given value."""

    column: str
    equals: Any
    reason: str

    def __call__(self, df: DataFrame, site: Site) -> DataFrame:
        return stop_where(df, F.col(self.column) == self.equals, self.reason, SKIPPED)


@dataclass(frozen=True)
class RequireNotNull:
    """Mark rows as failed if a column is null."""

    column: str

    def __call__(self, df: DataFrame, site: Site) -> DataFrame:
        return stop_where(df, F.col(self.column).isNull(), f"missing_{self.column}")


@dataclass(frozen=True)
class RequireOneOf:
    """Mark rows as failed if a column is not one of the allowed values; nulls pass."""

    column: str
    values: Sequence[Any]
    reason: str

    def __call__(self, df: DataFrame, site: Site) -> DataFrame:
        return stop_where(df, ~F.col(self.column).isin(list(self.values)), self.reason)


@dataclass(frozen=True)
class RequireInRange:
    """Mark rows as failed if a column is out of range; nulls pass."""

    column: str
    minimum: float | None = None
    maximum: float | None = None

    def __call__(self, df: DataFrame, site: Site) -> DataFrame:
        df = stop_where(df, F.col(self.column) < F.lit(self.minimum), "below_minimum")
        return stop_where(df, F.col(self.column) > F.lit(self.maximum), "above_maximum")


@dataclass(frozen=True)
class LookUp:
    """Enrich rows with fields from the latest source document; unmatched rows fail."""

    source: str
    key: str
    fields: Mapping[str, str]

    def __post_init__(self) -> None:
        if self.source not in _DOCUMENT_SOURCES:
            raise ConfigError(
                f"Unknown source {self.source!r}; use one of {', '.join(_DOCUMENT_SOURCES)}."
            )

    def __call__(self, df: DataFrame, site: Site) -> DataFrame:
        responses = prefilter_by_keys(
            site.read(_DOCUMENT_SOURCES[self.source]), df.select(self.key)
        )
        documents = get_latest_documents(
            responses, self.key, {"_found": build_struct(**self.fields)}
        )
        joined_df = lookup(df, documents, [self.key])
        validated_df = stop_where(joined_df, F.col("_found").isNull(), "lookup_failed")
        lookup_fields = F.when(F.col("status") == OK, F.col("_found"))
        return validated_df.withColumns(
            {name: lookup_fields[name] for name in self.fields}
        ).drop("_found")


@dataclass(frozen=True)
class Batch:
    """Aggregate ok rows into batches in arrival order; other rows pass through.

    A batch closes at ``size`` rows, after ``timeout_seconds``, or at the end of the input. It has
    the id of its first message, the timestamp of its last, and each message's ``fields`` in the
    array column ``into``. Rows are batched separately for each value of the ``by`` column.
    """

    fields: Sequence[str]
    size: int = 10
    timeout_seconds: int = 5
    into: str = "items"
    by: str = "status"

    def __call__(self, df: DataFrame, site: Site) -> DataFrame:
        is_ok = F.col("status") == OK
        order_cols = TASK_EVENTS.order
        projection = {"group": F.struct(self.by), "item": F.struct(*self.fields)}
        ok_df = df.filter(is_ok).select(*order_cols, *alias_columns(projection))
        batches = group_into_batches(
            ok_df, "group", order_cols, self.size, self.timeout_seconds
        ).select(
            "group.*",
            "batch_no",
            F.size("items").alias("batch_size"),
            "closed_by",
            F.col("items.item").alias(self.into),
            F.element_at("items.message_id", 1).alias("message_id"),
            F.element_at("items.enqueued_at", -1).alias("enqueued_at"),
        )
        return union_by_name(
            [df.filter(~is_ok), batches.withColumn("status", F.lit(OK))]
        )


@dataclass(frozen=True)
class Store:
    """Write ``columns`` of the ok rows to a named table, partitioned by UTC date.

    The table is stored in the lake unless ``location`` is set. ``mode`` is append or overwrite.
    """

    table: str
    columns: Sequence[str]
    mode: str = "append"
    location: str | None = None

    def __post_init__(self) -> None:
        if self.mode not in ("append", "overwrite"):
            raise ConfigError(f"mode must be append or overwrite, not {self.mode!r}.")

    def target(self, site: Site) -> Table:
        spec = TableSpec(
            self.table, ("year", "month", "day"), snapshot=self.mode == "overwrite"
        )
        return (
            Table(site.spark, self.location, spec)
            if self.location
            else site.table(spec)
        )

    def __call__(
        self, df: DataFrame, site: Site, batch: BatchId | None = None
    ) -> DataFrame:
        date = utc_date("enqueued_at")
        partition_cols = alias_columns(
            {"year": F.year(date), "month": F.month(date), "day": F.day(date)}
        )
        ok_df = df.filter(F.col("status") == OK)
        self.target(site).write(ok_df.select(*self.columns, *partition_cols), batch)
        return df


STEPS: Mapping[str, Callable[..., Step]] = {
    "map": MapFields,
    "skip_if": SkipIf,
    "require": RequireNotNull,
    "allow_only": RequireOneOf,
    "within": RequireInRange,
    "look_up": LookUp,
    "batch": Batch,
    "store": Store,
}
TASK_CHAIN: Chain = (
    {
        "step": "map",
        "fields": {"assignee": "task.assigned_to_user_id", "label": "task_name"},
        "defaults": {"label": "unnamed"},
    },
    {
        "step": "skip_if",
        "column": "task_status",
        "equals": "CANCELLED",
        "reason": "cancelled",
    },
    {"step": "require", "column": "assignment_id"},
    {"step": "require", "column": "project_id"},
    {
        "step": "allow_only",
        "column": "task_status",
        "values": STATUSES,
        "reason": "status_not_allowed",
    },
    {"step": "within", "column": "assignee", "minimum": 1, "maximum": 1_000_000},
    {
        "step": "look_up",
        "source": "project_documents",
        "key": "project_id",
        "fields": {
            "claim_number": "project.project_number",
            "type_of_loss": "project.type_of_loss",
        },
    },
)
BATCHING_CHAIN: Chain = (
    *TASK_CHAIN,
    {
        "step": "batch",
        "by": "label",
        "fields": ["message_id", "assignee", "claim_number", "type_of_loss"],
        "size": 10,
        "timeout_seconds": 6 * HOUR,
    },
    {
        "step": "store",
        "table": "actions/task_batches",
        "columns": ["label", "batch_no", "batch_size", "closed_by", "items"],
        "mode": "overwrite",
    },
)


def build_step(config: Mapping[str, Any]) -> Step:
    """Build a step from a chain config entry."""
    kwargs = dict(config)
    name = kwargs.pop("step", "")
    try:
        return (STEPS[name] if ":" not in name else pkgutil.resolve_name(name))(
            **kwargs
        )
    except (KeyError, ImportError, AttributeError, TypeError) as error:
        raise ConfigError(f"Cannot build a step from {config!r}: {error}") from error


def run_chain(
    df: DataFrame, site: Site, steps: Sequence[Step], batch: BatchId | None = None
) -> DataFrame:
    """Initialize all rows to ok and apply the steps in order. ``batch`` makes writes idempotent."""
    df = df.withColumns({"status": F.lit(OK), "reason": F.lit(None).cast("string")})
    for step in steps:
        df = step(df, site, batch) if isinstance(step, Store) else step(df, site)
    return df


def build_action_worker(chain: Chain = TASK_CHAIN) -> Worker:
    """Build a worker that runs task events through a chain to produce outgoing requests."""
    steps = [build_step(config) for config in chain]

    def process_batch(events: DataFrame, batch: MicroBatch) -> None:
        deduplicated_df = deduplicate_across_batches(
            batch, events, TASK_EVENTS.identity
        )
        results = batch.cache(run_chain(deduplicated_df, batch.site, steps, batch.id))
        added_cols = results.drop(*events.columns).columns
        batch.emit(CHAIN_OUTCOMES, results.select("message_id", *added_cols))
        ok_df = results.filter(F.col("status") == OK).drop("status", "reason")
        batch.emit(CHAIN_REQUESTS, to_messages(ok_df, "action-requests", "message_id"))
        quarantine(
            batch,
            results.filter(F.col("status") == FAILED).select(*events.columns, "reason"),
        )

    return Worker("action-worker", TASK_EVENTS, process_batch)


def action_worker_chain(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    chain: Chain = TASK_CHAIN,
) -> DataFrame:
    """Stream task events through mapping, validation and lookup, and return their outcomes.

    Events that pass every step become outgoing requests; failed events are quarantined in full.
    Returns one row per event with its status, reason and the columns added by the steps.
    """
    site = Site(spark, data_dir, settings)
    drain(site, build_action_worker(chain))
    outcomes = site.table(CHAIN_OUTCOMES).read()
    mapped_cols = [
        name for step in chain if step["step"] == "map" for name in step["fields"]
    ]
    leading_cols = [
        name for name in ("message_id", *mapped_cols) if name in outcomes.columns
    ]
    return outcomes.select(*dict.fromkeys([*leading_cols, *outcomes.columns]))


def batched_chain_table_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    chain: Chain = BATCHING_CHAIN,
) -> DataFrame:
    """Build a table of batched task events with a chain, fully refresh it, and return it.

    The chain runs on the events before the cutover and then on all events. Its last step
    overwrites the table atomically, so readers never see a mix of the two runs.
    """
    steps = [build_step(config) for config in chain]
    if not steps or not isinstance(steps[-1], Store):
        raise ConfigError("The chain must end with a store step.")
    site = Site(spark, data_dir, settings)
    with cached(TASK_EVENTS.once(site.read(TASK_EVENTS))) as events:
        for df in (events.filter(F.col("enqueued_at") < settings.cutover), events):
            run_chain(df, site, steps)
    return steps[-1].target(site).read()
