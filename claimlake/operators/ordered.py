"""Per-key running aggregates that avoid sorting a skewed key in a single task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimlake.functions.expressions import (
    is_true,
    alias_columns,
    coalesce_zero,
    build_struct,
)
from claimlake.functions.json_text import WRITE_OPTIONS, to_json
from claimlake.operators.frames import (
    checkpoint_with_metrics,
    with_columns_evaluated_once,
)

_SAMPLES_PER_SLICE = 100


class _RunningAggregate(NamedTuple):
    """A running aggregate and the function that combines its partial results."""

    name: str
    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce_zero(left) + coalesce_zero(right)


def _preceding_window(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    minima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums, maxima and minima over the preceding rows with the same key.

    A plain window would sort a hot key in one task. Instead, rows are range-partitioned by key
    and order into evenly sized slices in one shuffle. The window runs within each slice, and
    keys that span slices carry their aggregates forward. ``order`` is ascending and must be
    unique within a key. With no preceding rows, sums are 0 and maxima and minima are null.
    """
    aggregate_specs = (
        (sums, F.sum, _null_safe_add),
        (maxima, F.max, F.greatest),
        (minima, F.min, F.least),
    )
    aggregates = [
        _RunningAggregate(name, value, aggregate, combine)
        for values, aggregate, combine in aggregate_specs
        for name, value in (values or {}).items()
    ]
    sort_key = build_struct(key=_fields([F.lit(0), *keys]), order=_fields(order))
    checkpointed_df, metrics = checkpoint_with_metrics(df, count=F.count("*"))
    num_slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = _sample_slice_bounds(
        checkpointed_df.select(sort_key.alias("place")), metrics["count"], num_slices
    )
    sliced_df = with_columns_evaluated_once(
        checkpointed_df.withColumn("_place", sort_key),
        _slice=_find_slice_index(bounds, num_slices),
    )
    sliced_df = sliced_df.withColumn("_key", F.col("_place.key")).drop("_place")

    # Partition by slice ID; the window's hash partitioning would give some tasks several slices.
    partitioned_df = sliced_df.repartitionById(num_slices, "_slice")
    slice_window = _preceding_window(["_slice", *keys], order)
    partial_df = partitioned_df.withColumns(
        {agg.name: agg.aggregate(agg.value).over(slice_window) for agg in aggregates}
    )
    # Each slice has offsets for at most two keys, so the slice count bounds the broadcast size.
    offsets_df = F.broadcast(_compute_slice_offsets(sliced_df, bounds, aggregates))
    totals = {
        agg.name: agg.combine(F.col(agg.name), F.col(f"_carried.{agg.name}"))
        for agg in aggregates
    }
    return partial_df.join(offsets_df, ["_slice", "_key"], "left").select(
        *df.columns, *alias_columns(totals)
    )


def _fields(values: Sequence[Column | str]) -> Column:
    return build_struct(
        **{f"field{index}": value for index, value in enumerate(values)}
    )


def _sample_slice_bounds(
    sort_keys_df: DataFrame, row_count: int, num_slices: int
) -> Column:
    """Return a constant array of sampled sort keys that split the rows into even slices."""
    sample_df = sort_keys_df.sample(
        min(_SAMPLES_PER_SLICE * num_slices / max(row_count, 1), 1.0), seed=0
    )
    sorted_df = sample_df.agg(F.sort_array(F.collect_list("place")).alias("places"))
    stride = F.size("places") / num_slices
    indices = F.sequence(F.lit(0), F.lit(num_slices - 1))
    quantiles = F.transform(
        indices, lambda index: F.get("places", (index * stride).cast("int"))
    )
    (bounds_json,) = sorted_df.select(
        to_json(F.array_compact(F.slice(quantiles, 2, num_slices)))
    ).first()
    return F.from_json(
        F.lit(bounds_json), sorted_df.schema["places"].dataType, WRITE_OPTIONS
    )


def _find_slice_index(bounds: Column, num_slices: int) -> Column:
    """Count the bounds at or before the row's sort key (``_place``) using binary search."""
    strides = [2**power for power in reversed(range(num_slices.bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        can_advance = F.get(bounds, index + stride - 1) <= F.col("_place")
        return F.when(can_advance, index + stride).otherwise(index)

    return F.aggregate(F.lit(strides), F.lit(0), advance)


def _compute_slice_offsets(
    sliced_df: DataFrame, bounds: Column, aggregates: Sequence[_RunningAggregate]
) -> DataFrame:
    """Aggregate each slice's boundary keys over all preceding slices."""
    lower_key, upper_key = (
        F.get(bounds, F.col("_slice") - step)["key"] for step in (1, 0)
    )
    boundary_df = sliced_df.filter(
        is_true(F.col("_key") == lower_key) | is_true(F.col("_key") == upper_key)
    )
    partials = {agg.name: agg.aggregate(agg.value) for agg in aggregates}
    per_slice_df = boundary_df.groupBy("_key", "_slice").agg(*alias_columns(partials))
    window = _preceding_window(["_key"], ["_slice"])
    totals = {
        agg.name: agg.aggregate(F.col(agg.name)).over(window) for agg in aggregates
    }
    return per_slice_df.select(
        "_slice", "_key", build_struct(**totals).alias("_carried")
    )
