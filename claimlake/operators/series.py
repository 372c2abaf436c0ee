"""Time series operators for counters, gauges and histograms.

The operators take *samples*: rows with key columns that identify a series, a timestamp ``at`` and
a ``value``. Each series is partitioned into time blocks that overlap by the lookback range, so a
long series is distributed across many independent tasks. Samples remain rows, which can spill to
disk, until they are aggregated to one per step; array sizes do not grow with sample density.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimlake.functions.expressions import is_true, let, build_struct
from claimlake.functions.times import MICROS_PER_SECOND

# Block length as a multiple of the range. One in this many samples is shuffled twice.
RANGES_PER_BLOCK = 6

# Running totals are split into low and high parts at this threshold. Otherwise, after one very
# large value, small additions would be lost to floating-point rounding.
_TOTAL_SPLIT = 2.0**26


def block_starts(
    timestamp_micros: Column, block_seconds: int, lookback_seconds: int
) -> Column:
    """Return the starts (epoch microseconds) of blocks covering a timestamp, lookback included."""
    block_micros = F.lit(block_seconds * MICROS_PER_SECOND)
    return F.sequence(
        timestamp_micros - F.pmod(timestamp_micros, block_micros),
        timestamp_micros + lookback_seconds * MICROS_PER_SECOND,
        block_micros,
    )


def assign_to_blocks(
    samples: DataFrame, block_seconds: int, lookback_seconds: int
) -> DataFrame:
    """Explode samples to one row per covering ``block_start``, with ``at`` in microseconds."""
    micros_df = samples.withColumn("at", F.unix_micros("at"))
    starts = block_starts(F.col("at"), block_seconds, lookback_seconds)
    return micros_df.withColumn("block_start", F.explode(starts))


def _block_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("_block", *keys, "block_start").orderBy("at")


def _steps(samples: DataFrame, keys: Sequence[str], range_seconds: int) -> DataFrame:
    """Deduplicate samples per block and add the counter reset correction as ``lost``.

    A decrease means the counter restarted from zero, so the correction is its previous value.
    """
    projected_df = samples.select(*keys, "at", "value")
    block_samples = assign_to_blocks(
        projected_df, range_seconds * RANGES_PER_BLOCK, range_seconds
    )
    # Sorting by a hash first avoids most comparisons of the long keys.
    block_samples = block_samples.withColumn("_block", F.xxhash64(*keys, "block_start"))
    sample = F.struct("at", "value")
    lagged_df = block_samples.withColumn(
        "before", F.lag(sample).over(_block_window(keys).orderBy("at", "value"))
    )
    correction = F.when(
        F.col("value") < F.col("before.value"), F.col("before.value")
    ).otherwise(0.0)
    return (
        lagged_df.filter(~is_true(sample == F.col("before")))
        .withColumn("lost", correction)
        .drop("before")
    )


def compute_sample_increases(
    samples: DataFrame, keys: Sequence[str], range_seconds: int
) -> DataFrame:
    """Compute ``sample_count``, ``increase`` and ``rate`` over the range ending at each sample.

    The range is start-exclusive, and values are not extrapolated to its boundaries. A range with a
    single sample has a null rate. The cost per sample is independent of the range's sample count.
    """
    block_window = _block_window(keys)
    cumulative_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    before_range_window = block_window.rangeBetween(
        Window.unboundedPreceding, -range_seconds * MICROS_PER_SECOND
    )
    low_part = F.col("lost") % _TOTAL_SPLIT
    state = build_struct(
        "at",
        "value",
        number=F.row_number().over(block_window),
        lost_small=F.sum(low_part).over(cumulative_window),
        lost_large=F.sum(F.col("lost") - low_part).over(cumulative_window),
    )
    # A range's first sample is the successor of the last sample before the range.
    first_state = F.coalesce(
        F.last("next").over(before_range_window),
        F.first("last").over(cumulative_window),
    )
    ranges = (
        _steps(samples, keys, range_seconds)
        .withColumn("last", state)
        .withColumn("next", F.lead("last").over(block_window))
        .withColumn("first", first_state)
    )

    def delta(field_name: str) -> Column:
        return F.col("last")[field_name] - F.col("first")[field_name]

    adjustment = delta("lost_large") - F.col("first.value") + delta("lost_small")
    increase = adjustment + F.col("last.value")
    return ranges.filter(F.col("at") >= F.col("block_start")).select(
        *keys,
        F.timestamp_micros("at").alias("at"),
        (delta("number") + 1).alias("sample_count"),
        increase.alias("increase"),
        F.try_divide(increase, delta("at") / MICROS_PER_SECOND).alias("rate"),
    )


def build_range_blocks(
    samples: DataFrame, keys: Sequence[str], range_seconds: int, slot_seconds: int
) -> DataFrame:
    """Return one row per series and block, with aggregates of its non-empty ``slots``.

    A block fully covers every range of up to ``range_seconds`` that ends in it. Range lengths and
    end times must be multiples of ``slot_seconds``.
    """
    slot_end = F.col("at") + F.pmod(
        -F.col("at"), F.lit(slot_seconds * MICROS_PER_SECOND)
    )
    block_window = _block_window(keys)
    slot_samples = _steps(samples, keys, range_seconds).withColumn("end", slot_end)
    slot_samples = slot_samples.withColumns(
        {
            "opens": ~F.lag("end").over(block_window).eqNullSafe(F.col("end")),
            "closes": ~F.lead("end").over(block_window).eqNullSafe(F.col("end")),
        }
    )
    is_first = F.col("opens")
    is_last = F.col("closes")
    slot_summary = build_struct(
        "end",
        first=build_struct(
            at=F.min("at"), value=F.max(F.when(is_first, F.col("value")))
        ),
        last=build_struct(at=F.max("at"), value=F.max(F.when(is_last, F.col("value")))),
        lost_before=F.sum(F.when(is_first, F.col("lost"))),
        lost_within=F.sum(F.when(is_first, 0.0).otherwise(F.col("lost"))),
    )
    block_keys = ("_block", *keys, "block_start")
    slots = slot_samples.groupBy(*block_keys, "end").agg(slot_summary.alias("slot"))
    blocks = slots.groupBy(*block_keys).agg(
        F.sort_array(F.collect_list("slot")).alias("slots")
    )
    block_end = (
        F.col("block_start") + range_seconds * RANGES_PER_BLOCK * MICROS_PER_SECOND
    )
    return blocks.withColumn("block_end", block_end).drop("_block")


def _range_ends(range_micros: Column, step_micros: Column) -> Column:
    """Return the step-aligned end times in a block whose ranges could contain a sample."""
    earliest = F.greatest(F.element_at("slots", 1)["end"], "block_start")
    first_end = earliest + F.pmod(-earliest, step_micros)
    max_end = F.least(F.element_at("slots", -1)["end"] + range_micros, "block_end") - 1
    return F.when(first_end <= max_end, F.sequence(first_end, max_end, step_micros))


def _range_summary(start: Column, end: Column) -> Column:
    """Return a range's ``first`` and ``last`` samples and its counter ``increase``."""

    def summarize(range_slots: Column) -> Column:
        first_slot, last_slot = (
            F.try_element_at(range_slots, F.lit(index)) for index in (1, -1)
        )

        def add_reset_correction(acc: Column, slot: Column) -> Column:
            boundary_correction = F.when(
                slot["end"] > first_slot["end"], slot["lost_before"]
            ).otherwise(0.0)
            return acc + boundary_correction + slot["lost_within"]

        first = first_slot["first"]
        last = last_slot["last"]
        increase = (
            F.aggregate(range_slots, -first["value"], add_reset_correction)
            + last["value"]
        )
        return build_struct(end=end, first=first, last=last, increase=increase)

    range_slots = F.filter(
        "slots", lambda slot: (slot["end"] > start) & (slot["end"] <= end)
    )
    return let(range_slots, summarize)


def expand_to_windows(blocks: DataFrame, step_seconds: int) -> DataFrame:
    """Expand each block to one row per non-empty range, with a step-aligned end time ``at``.

    ``blocks`` is the output of ``build_range_blocks`` plus a ``range_seconds`` column giving the
    range length; extra columns are preserved. For gauges, ``value`` is the last value in the range.
    For counters, ``increase`` and ``rate`` are null unless the range contains at least two samples.
    Does not shuffle.
    """
    range_micros = F.col("range_seconds").cast("bigint") * MICROS_PER_SECOND
    ends = _range_ends(range_micros, F.lit(step_seconds * MICROS_PER_SECOND))
    summaries = F.zip_with(
        F.transform(ends, lambda end: end - range_micros), ends, _range_summary
    )
    passthrough_cols = blocks.drop("slots", "block_start", "block_end").columns
    ranges = blocks.select(*passthrough_cols, F.inline(summaries)).dropna(
        subset=["last"]
    )

    elapsed_seconds = (F.col("last.at") - F.col("first.at")) / MICROS_PER_SECOND
    increase = F.when(elapsed_seconds > 0, F.col("increase"))
    return ranges.select(
        *passthrough_cols,
        F.timestamp_micros("end").alias("at"),
        "last.value",
        increase.alias("increase"),
        F.try_divide(increase, elapsed_seconds).alias("rate"),
    )


def histogram_quantiles(
    buckets: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Column | float]
) -> DataFrame:
    """Compute quantiles and ``total_rate`` from cumulative buckets (upper ``bound``, ``rate``).

    Quantiles are linearly interpolated within a bucket; a quantile in the +Inf bucket is
    reported as the largest finite bound. Histograms with no observations are omitted.
    """
    is_unbounded = F.col("bound") == float("inf")
    bucket_window = Window.partitionBy(*keys).orderBy("bound")
    bucket_rates = (
        buckets.groupBy(*keys, "bound")
        .agg(F.sum("rate").alias("rate"))
        .dropna(subset=["rate"])
    )
    # Enforce monotonicity: series are scraped at different times, so a bucket can lag a lower one.
    monotonic_df = bucket_rates.withColumn("rate", F.max("rate").over(bucket_window))
    intervals = monotonic_df.withColumns(
        {
            "lower_bound": F.lag("bound", default=0.0).over(bucket_window),
            "lower_rate": F.lag("rate", default=0.0).over(bucket_window),
            "total_rate": F.max(F.when(is_unbounded, F.col("rate"))).over(
                Window.partitionBy(*keys)
            ),
        }
    )
    max_finite_bound = F.max(F.when(~is_unbounded, F.col("bound")))

    def estimate_quantile(q: Column | float) -> Column:
        rank = F.col("total_rate") * q
        fraction = F.try_divide(
            rank - F.col("lower_rate"), F.col("rate") - F.col("lower_rate")
        )
        value = (
            F.col("lower_bound") + (F.col("bound") - F.col("lower_bound")) * fraction
        )
        candidate_bound = F.when(
            ~is_unbounded & (F.col("rate") >= rank), F.col("bound")
        )
        return F.coalesce(F.min_by(value, candidate_bound), max_finite_bound)

    result = (
        intervals.filter(F.col("total_rate") > 0)
        .groupBy(*keys)
        .agg(
            F.max("total_rate").alias("total_rate"),
            *(estimate_quantile(q).alias(name) for name, q in quantiles.items()),
        )
    )
    return result.dropna(subset=list(quantiles))
