"""Compare the results of merging a batch into a target table under each merge mode."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import build_struct
from claimlake.operators.keyed import last_non_null_per_key
from claimlake.operators.merge import (
    WHEN_MATCHED,
    WHEN_NOT_MATCHED,
    MergeRule,
    build_merge_columns,
    join_for_merge,
)
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import TASK_EVENTS
from claimlake.sources.instalments import get_load_increments
from claimlake.sources.tables import TableSpec
from claimlake.streaming.microbatch import create_per_run_batch

MODE_COLUMNS = ("when_matched", "when_not_matched")
ALL_MODES = tuple(product(WHEN_MATCHED, WHEN_NOT_MATCHED))

ASSIGNMENTS = TableSpec("tasks/assignments", snapshot=True)
# One partition per mode pair, each containing a complete merged table.
MERGED_ASSIGNMENTS = TableSpec(
    "tasks/merged_assignments", partition_by=MODE_COLUMNS, snapshot=True
)
MERGE_EFFECTS = TableSpec("tasks/merge_effects", snapshot=True)


def get_latest_task_states(events_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the last known task status and the first-seen timestamp for each key."""
    states_df = events_df.select(
        *TASK_EVENTS.order, *keys, "task_status", "event_id", "task.completed_at"
    )
    return last_non_null_per_key(
        states_df, keys, TASK_EVENTS.order, created_at=F.min("enqueued_at")
    )


def merge_with_modes(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    preserve: Sequence[str],
    modes: Sequence[tuple[str, str]] = ALL_MODES,
) -> DataFrame:
    """Return every row and its merge ``effect`` under each mode pair, using a single join."""
    joined_df = join_for_merge(target_df, source_df, keys)

    def build_merge_result(mode: Sequence[str]) -> Column:
        columns = build_merge_columns(
            joined_df, MergeRule(tuple(keys), tuple(preserve), *mode), "effect"
        )
        return build_struct(**dict(zip(MODE_COLUMNS, map(F.lit, mode))), **columns)

    return joined_df.select(F.inline(F.array(*map(build_merge_result, modes))))


def keyed_merge_modes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    modes: Sequence[tuple[str, str]] = ALL_MODES,
    keys: Sequence[str] = ("assignment_id",),
    preserve: Sequence[str] = ("created_at",),
) -> DataFrame:
    """Merge incremental task events into the stored assignments in each mode; return all results.

    Use this to preview each combination of matched and not-matched actions before adopting one.
    The merged tables and their effect counts are both stored by mode pair.
    """
    site = Site(spark, data_dir, settings)
    events_df = site.read(TASK_EVENTS)
    history_df, incremental_df = (
        get_latest_task_states(events_df.filter(increment.covers("enqueued_at")), keys)
        for increment in get_load_increments(settings)
    )
    target_table = site.table(ASSIGNMENTS)
    target_table.write(history_df)
    with create_per_run_batch(site, "keyed-merge-modes") as batch:
        merged_df = batch.cache(
            merge_with_modes(target_table.read(), incremental_df, keys, preserve, modes)
        )
        batch.emit(
            MERGED_ASSIGNMENTS,
            merged_df.filter(~F.col("effect").isin("deleted", "ignored")),
        )
        batch.tally(MERGE_EFFECTS, merged_df, [*MODE_COLUMNS, "effect"])
    columns = (*MODE_COLUMNS, *keys, "effect", *history_df.drop(*keys).columns)
    return site.table(MERGED_ASSIGNMENTS).read().select(*columns)
