"""Worker state that persists across micro-batches.

State is kept in a narrow table rather than Spark's state store. A state store grows unbounded
without a watermark and drops late rows with one, and either way sends all rows of a hot key to
one task. A table has none of these limits, and Parquet statistics let each read skip most of it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.expressions import floor_div, is_true
from claimlake.functions.times import MICROS_PER_SECOND
from claimlake.operators.joins import lookup, prefilter_by_keys
from claimlake.operators.keyed import deduplicate_by_key
from claimlake.operators.repeats import deduplicate_within_horizon
from claimlake.sources.tables import TableSpec
from claimlake.streaming.microbatch import MicroBatch, worker_table

_HORIZONS_PER_FOLDER = 16


def deduplicate_across_batches(
    batch: MicroBatch, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key not yet seen by this worker, however late a duplicate arrives.

    The first key column must be a non-null number or string; its range in the batch is used to
    prune the state table scan. The result is cached.
    """
    state_table = batch.private_table("delivered")
    new_df = batch.cache(deduplicate_by_key(df, keys))
    if (state_df := batch.stored(state_table)) is not None:
        min_key, max_key, row_count = new_df.agg(
            F.min(keys[0]), F.max(keys[0]), F.count("*")
        ).first()
        # Wrap the key columns in a struct to make the join null-safe.
        join_key = F.struct(*keys).alias("_identity")
        candidates_df = state_df.filter(
            F.col(keys[0]).between(min_key, max_key)
        ).select(join_key)
        seen_df = prefilter_by_keys(candidates_df, new_df.select(join_key), row_count)
        unseen_df = new_df.select("*", join_key).join(seen_df, "_identity", "left_anti")
        new_df = batch.cache(unseen_df.drop("_identity"))
    batch.emit(state_table, new_df.select(*keys))
    return new_df


def dedup_state_table(worker: str) -> TableSpec:
    """Return the state table spec for each retained row's key and ``kept_at`` (microseconds)."""
    return worker_table(worker, "kept", "era")


def _filter_outside_horizon(
    df: DataFrame, state_df: DataFrame, key: str, event_time: Column, horizon: int
) -> DataFrame:
    """Drop rows that fall within the horizon after any ``kept_at`` for their key.

    Time is bucketed into periods of one horizon, so a retained row suppresses the end of its own
    period and the start of the next. Two timestamps per key and period therefore describe all
    suppressed ranges.
    """
    start = F.col("kept_at")
    end = F.col("kept_at") + horizon
    boundaries_df = state_df.select(
        key, start, F.explode(F.array(start, end)).alias("edge")
    )
    ranges_df = boundaries_df.groupBy(
        key, floor_div(F.col("edge"), horizon).alias("period")
    ).agg(
        F.min(F.when(F.col("edge") == start, start)).alias("_from"),
        F.max(F.when(F.col("edge") == end, end)).alias("_until"),
    )
    joined_df = lookup(
        df, ranges_df, {key: key, "period": floor_div(event_time, horizon)}
    )
    is_duplicate = is_true(
        (event_time >= F.col("_from")) | (event_time < F.col("_until"))
    )
    return joined_df.filter(~is_duplicate).select(*df.columns)


def without_recent_repeats(
    batch: MicroBatch,
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    horizon_seconds: int,
) -> DataFrame:
    """Apply ``deduplicate_within_horizon`` to a stream, with equal results for in-order batches.

    A row is only ever dropped as a duplicate of an older one. If it arrives after a newer row for
    its key was retained, that decision stands, and the late row is recorded in the worker's
    ``out_of_order`` table. ``df`` should be cached. The result is also cached.
    """
    state_table = dedup_state_table(batch.id.writer)
    event_time = F.unix_micros(order_by[0])
    horizon = horizon_seconds * MICROS_PER_SECOND
    partition_micros = _HORIZONS_PER_FOLDER * horizon
    if (state_df := batch.stored(state_table)) is not None:
        min_event_time, row_count = df.agg(F.min(event_time), F.count("*")).first()
        cutoff = (min_event_time or 0) - horizon
        recent_df = state_df.filter(
            (F.col("era") >= cutoff // partition_micros) & (F.col("kept_at") > cutoff)
        )
        state_df = batch.cache(prefilter_by_keys(recent_df, df.select(key), row_count))
        df = batch.cache(
            _filter_outside_horizon(df, state_df, key, event_time, horizon)
        )
    deduped_df = batch.cache(
        deduplicate_within_horizon(df, key, order_by, horizon_seconds)
    )
    batch.emit(
        state_table,
        deduped_df.select(
            key,
            event_time.alias("kept_at"),
            floor_div(event_time, partition_micros).alias("era"),
        ),
    )
    if state_df is not None:
        latest_df = state_df.groupBy(key).agg(
            F.timestamp_micros(F.max("kept_at")).alias("overtaken_at")
        )
        joined_df = lookup(deduped_df.select(key, *order_by), latest_df, [key], "inner")
        late_df = joined_df.filter(F.col(order_by[0]) < F.col("overtaken_at"))
        batch.emit(batch.private_table("out_of_order"), late_df)
    return deduped_df


def delay_until_due(batch: MicroBatch, df: DataFrame, queue: TableSpec) -> DataFrame:
    """Buffer rows in a table until their ``due_at`` and return those due in this batch.

    Rows are appended to the table, and the worker's clock determines which have been released.
    A batch therefore reads only rows that became due since the previous one, and an idle batch
    writes nothing. Call this in every batch; ``df`` should be cached.
    """
    due_at = F.col("due_at")
    table = batch.site.table(queue)
    batch.emit(queue, df.filter(due_at > batch.now))
    if (queued_df := batch.stored(queue)) is not None:
        is_released = due_at <= batch.previous_now
        df = df.unionByName(queued_df.filter(~is_released))
        if batch.tidies_up and not queued_df.filter(is_released).isEmpty():
            table.rewrite(lambda stored_df: stored_df.filter(~is_released))
    return df.filter(due_at <= batch.now)
