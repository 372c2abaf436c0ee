"""Detect runs (gaps and islands): maximal intervals in which a series satisfies a condition.

Time blocks are scanned in parallel for run fragments that meet the minimum duration. Each
fragment is reduced to one row and then merged with adjacent fragments of the same series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions.expressions import is_true
from claimlake.functions.times import MICROS_PER_SECOND


def find_run_fragments(
    blocks_df: DataFrame, keys: Sequence[str], condition: Column, max_gap_seconds: int
) -> DataFrame:
    """Return one row per block for each run that has reached ``hold_seconds`` in that block.

    ``blocks_df`` comes from ``series.assign_to_blocks``, with a lookback of the longest hold
    duration plus the maximum gap, so the block in which a run fires also contains its start.
    """
    window = Window.partitionBy(*keys, "block_start").orderBy("at", "value")
    is_within_gap = (
        F.col("at") - F.lag("at").over(window) <= max_gap_seconds * MICROS_PER_SECOND
    )
    continues_run = is_true(F.lag(condition).over(window) & is_within_gap)
    run_starts_df = blocks_df.withColumn(
        "begins_at", F.when(~continues_run, F.col("at"))
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    sessionized_df = run_starts_df.withColumn(
        "first_at", F.max("begins_at").over(cumulative_window)
    )

    is_sustained = (
        F.col("at") - F.col("first_at")
        >= F.col("hold_seconds").cast("bigint") * MICROS_PER_SECOND
    )
    firing_df = sessionized_df.filter(
        condition & is_sustained & (F.col("at") >= F.col("block_start"))
    )
    return firing_df.groupBy(*keys, "block_start", "first_at").agg(
        F.min(F.struct("at", "value")).alias("fired"), F.max("at").alias("last_at")
    )


def find_sustained_runs(fragments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge fragments into runs that last at least ``hold_seconds``.

    Each run spans ``pending_at`` to ``last_at``; ``fired_at`` and ``fired_value`` come from its
    first data point once the hold duration has elapsed.
    """
    window = Window.partitionBy(*keys).orderBy("block_start", "first_at")
    continues_run = is_true(F.col("first_at") <= F.lag("last_at").over(window))
    run_starts_df = fragments_df.withColumn(
        "begins_at", F.when(~continues_run, F.col("first_at"))
    )
    sessionized_df = run_starts_df.withColumn(
        "pending_at", F.max("begins_at").over(window)
    )
    runs_df = sessionized_df.groupBy(*keys, "pending_at").agg(
        F.min("fired").alias("fired"), F.max("last_at").alias("last_at")
    )
    return runs_df.select(
        *keys,
        F.timestamp_micros("pending_at").alias("pending_at"),
        F.timestamp_micros("fired.at").alias("fired_at"),
        F.timestamp_micros("last_at").alias("last_at"),
        F.col("fired.value").alias("fired_value"),
    )
