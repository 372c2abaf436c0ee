"""Deduplicate rows by key within a time horizon."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.expressions import (
    first_match,
    floor_div,
    coalesce_zero,
    build_struct,
)
from claimlake.functions.times import MICROS_PER_SECOND
from claimlake.operators.frames import (
    checkpoint,
    checkpoint_with_metrics,
    union_by_name,
)
from claimlake.operators.joins import broadcast_if_small, lookup
from claimlake.operators.keyed import deduplicate_by_key, top_n_per_key

ROWS_PER_PERIOD = 512
SLOTS_PER_PERIOD = 64

_MARK_BYTES = 80


def deduplicate_within_horizon(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    horizon_seconds: int,
    rows_per_period: int = ROWS_PER_PERIOD,
) -> DataFrame:
    """Drop rows that occur less than ``horizon_seconds`` after a kept row with the same key.

    Dropped rows do not extend the horizon, so each decision depends on the previous one.
    ``order`` must start with the timestamp and identify the row; ``key`` must not be null.
    ``df`` is scanned a fixed number of times and should be cached or checkpointed.

    Decisions use only the key and the row's sort position (``mark``). One aggregation resolves
    all keys that do not recur beyond the horizon; only the few remaining keys need more passes.
    """
    horizon = horizon_seconds * MICROS_PER_SECOND
    mark = build_struct(*order, _at=F.unix_micros(order[0]))
    marks = df.select(key, mark.alias("mark"))
    key_stats_df = marks.groupBy(key).agg(
        F.array(F.min("mark")).alias("_kept"),
        F.max("mark._at").alias("_last_at"),
        (F.min("mark._at") + horizon).alias("_open_at"),
        F.count("*").alias("_rows"),
    )
    is_unresolved = F.col("_last_at") >= F.col("_open_at")
    estimated_bytes = coalesce_zero(
        F.sum(F.size("_kept") * (F.octet_length(key).cast("bigint") + _MARK_BYTES))
    )
    metric_exprs = {"unsettled": F.count_if(is_unresolved), "size": estimated_bytes}
    pass_df, metrics = checkpoint_with_metrics(
        key_stats_df.filter("_rows > 1"), **metric_exprs
    )
    duplicate_keys_df = broadcast_if_small(pass_df.select(key), metrics["size"])
    pass_results = [pass_df]
    kept_bytes = metrics["size"]

    while metrics["unsettled"]:
        unresolved_df = pass_df.filter(is_unresolved).select(
            key, "_last_at", "_open_at"
        )
        unresolved_marks_df = lookup(
            marks, broadcast_if_small(unresolved_df, metrics["size"]), [key], "inner"
        )
        remaining_df = unresolved_marks_df.filter("mark._at >= _open_at")
        first_per_timestamp_df = remaining_df.groupBy(
            *unresolved_df.columns, "mark._at"
        ).agg(F.min("mark").alias("mark"))
        # One pass is almost always enough, so only checkpoint the marks on later passes.
        pending_df = (
            checkpoint(first_per_timestamp_df)
            if len(pass_results) > 1
            else first_per_timestamp_df
        )
        scanned_df = _follow(pending_df, key, horizon, rows_per_period)
        pass_df, metrics = checkpoint_with_metrics(scanned_df, **metric_exprs)
        marks = pending_df.select(key, "mark")
        pass_results.append(pass_df)
        kept_bytes += metrics["size"]

    join_keys = [key, *order]
    kept_marks_df = union_by_name(
        result.select(key, F.inline("_kept")) for result in pass_results
    ).select(*join_keys)
    selected_df = lookup(
        df, broadcast_if_small(kept_marks_df, kept_bytes), join_keys, "left_semi"
    )
    return lookup(df, duplicate_keys_df, [key], "left_anti").unionByName(
        deduplicate_by_key(selected_df, join_keys)
    )


def _follow(
    marks: DataFrame, key: str, horizon: int, rows_per_period: int
) -> DataFrame:
    """Find the next ``_kept`` marks (at least one per key) at or after ``_open_at``.

    Time is bucketed into horizon-length periods starting at ``_open_at``, each split into slots.
    The next row to keep is near the start of a period for a high-volume key, and at the start
    of a slot for a bursty key. Only those rows are collected as candidates, plus the last row
    of each slot. If the scan would select such a last row, it may have missed an earlier one,
    so it stops and defers the remaining rows to the next pass.
    """
    elapsed = F.col("mark._at") - F.col("_open_at")
    slot = floor_div(F.pmod(elapsed, F.lit(horizon)) * SLOTS_PER_PERIOD, horizon)
    bucketed_df = marks.withColumns(
        {"period": floor_div(elapsed, horizon), "slot": slot}
    )

    def build_candidate(mark: Column | str, is_uncertain: bool) -> Column:
        return build_struct(mark=mark, doubtful=F.lit(is_uncertain))

    period_top_n_df = top_n_per_key(
        bucketed_df, [key, "period"], ["mark"], rows_per_period, rank="place"
    )
    slot_bounds = F.array(
        build_candidate(F.min("mark"), False), build_candidate(F.max("mark"), True)
    )
    slot_bounds_df = bucketed_df.groupBy(key, "_last_at", "period", "slot").agg(
        F.explode(slot_bounds).alias("seen")
    )
    candidates_df = union_by_name(
        [
            period_top_n_df.withColumn("seen", build_candidate("mark", False)),
            slot_bounds_df,
        ]
    )
    grouped_df = candidates_df.groupBy(key, "_last_at").agg(
        F.sort_array(F.collect_set("seen")).alias("seen")
    )

    def update_state(state: Column, candidate: Column) -> Column:
        mark = candidate["mark"]
        accepted_state = build_struct(
            kept=F.array_append(state["kept"], mark), open_at=mark["_at"] + horizon
        )
        stopped_state = build_struct(
            kept=state["kept"], open_at=F.lit(None).cast("bigint")
        )
        is_eligible = mark["_at"] >= state["open_at"]
        return first_match(
            (is_eligible & candidate["doubtful"], stopped_state),
            (is_eligible, accepted_state),
            default=state,
        )

    first_mark = F.get("seen", 0)["mark"]
    initial_state = build_struct(
        kept=F.array(first_mark), open_at=first_mark["_at"] + horizon
    )
    scanned_df = grouped_df.withColumn(
        "_kept", F.aggregate("seen", initial_state, update_state)["kept"]
    ).drop("seen")
    return scanned_df.withColumn("_open_at", F.element_at("_kept", -1)["_at"] + horizon)
