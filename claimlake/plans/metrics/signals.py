"""Signals derived from metric samples for use in reports and alert rules."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.conditions import ConfigError
from claimlake.functions.expressions import (
    Rule,
    all_of,
    all_matches,
    is_true,
    build_struct,
)
from claimlake.functions.json_text import parse_json_map
from claimlake.functions.text import as_number
from claimlake.functions.times import MINUTE
from claimlake.operators.frames import with_columns_evaluated_once
from claimlake.operators.series import expand_to_windows, build_range_blocks

SERIES_KEY = ("instance_id", "metric_name", "labels")
REPORT_STEP = 5 * MINUTE


@dataclass(frozen=True)
class Series:
    """Selector for the series of a metric that match all (label, regex) ``patterns``."""

    metric: str
    patterns: tuple[tuple[str, str], ...] = ()

    def matching(self, name: str, pattern: str) -> Self:
        """Return a selector that also requires label ``name`` to fully match ``pattern``."""
        return replace(self, patterns=(*self.patterns, (name, pattern)))

    def labelled(self, name: str, value: str) -> Self:
        return self.matching(name, re.escape(value))

    def containing(self, name: str, substring: str) -> Self:
        return self.matching(name, f".*{re.escape(substring)}.*")

    def selected(self) -> Column:
        """Return the row predicate for this selector. Requires ``with_labels``."""
        conditions = [
            label(name).rlike(rf"(?s)\A(?:{pattern})\z")
            for name, pattern in self.patterns
        ]
        return is_true(all_of([F.col("metric_name") == self.metric, *conditions]))


@dataclass(frozen=True)
class SeriesRate:
    """Per-series rate over the last ``minutes``, evaluated at each sample."""

    series: Series
    minutes: int = 5


@dataclass(frozen=True)
class Total:
    """Series rates over the last ``minutes``, summed across all instances.

    Attributes:
        over: Series whose summed rates form the denominator.
        by: Labels to group by. Series missing any of them are excluded.
        of_levels: Sum the latest gauge readings instead of counter rates.
    """

    series: Series
    minutes: int = 5
    over: Series | None = None
    by: tuple[str, ...] = ()
    of_levels: bool = False

    def __post_init__(self) -> None:
        if isinstance(self.by, str):
            raise ConfigError(f"by takes a tuple of labels, not the text {self.by!r}.")


@dataclass(frozen=True)
class Quantile:
    """Histogram quantile over the last ``minutes``, per instance and ``subject`` label."""

    metric: str
    subject: str
    share: float = 0.95
    minutes: int = 5


CONSUMED = Series("messages_consumed_total")
ERRORS = Series("processing_errors_total")
DEAD_LETTER_MESSAGES = Series("dlq_messages_total")
WRITES = Series("table_writes_total")
SUCCESSFUL_WRITES = WRITES.labelled("success", "true")
LAG = Series("consumer_lag")
ASSIGNED_PARTITIONS = Series("consumer_assigned_partitions")
BREAKER_STATE = Series("circuit_breaker_state")
PROCESSING_TIME = "message_processing_duration_seconds_bucket"
WRITE_TIME = "table_write_duration_seconds_bucket"

ERROR_RATE = Total(ERRORS, over=CONSUMED)
DOWNLOAD_FAILURE_RATE = Total(
    ERRORS.containing("topic", "downloads"),
    over=CONSUMED.containing("topic", "downloads"),
)


def to_points(samples: DataFrame, metrics: Iterable[str] | None = None) -> DataFrame:
    """Convert finite readings to time series points, optionally filtered to ``metrics``."""
    if metrics is not None:
        samples = samples.filter(F.col("metric_name").isin(sorted(set(metrics))))
    finite = samples.filter(F.abs("reading") < float("inf"))
    return finite.select(
        *SERIES_KEY, F.col("sampled_at").alias("at"), F.col("reading").alias("value")
    )


def with_labels(df: DataFrame) -> DataFrame:
    """Add the parsed ``label_map`` column used by ``label``.

    Call this after aggregating to avoid parsing the same labels for every sample of a series.
    """
    return with_columns_evaluated_once(df, label_map=parse_json_map("labels"))


def label(name: Column | str) -> Column:
    """Return a label's value, or null if it is missing. Requires ``with_labels``."""
    return F.try_element_at("label_map", F.lit(name))


def build_labelled_blocks(
    samples: DataFrame,
    ranges: Iterable[tuple[str, int]],
    step_seconds: int = REPORT_STEP,
) -> DataFrame:
    """Build labelled blocks for ``expand_to_windows`` for each (metric, range in seconds) pair.

    The samples are read and shuffled once, regardless of the number of pairs.
    """
    ranges = sorted(set(ranges))
    metrics, durations = zip(*ranges)
    slot_seconds = math.gcd(step_seconds, *durations)
    blocks = with_labels(
        build_range_blocks(
            to_points(samples, metrics), SERIES_KEY, max(durations), slot_seconds
        )
    )
    matching_ranges = all_matches(
        (F.col("metric_name") == metric, seconds) for metric, seconds in ranges
    )
    return blocks.withColumn("range_seconds", F.explode(matching_ranges))


def bucket_rates(
    blocks: DataFrame, keys: Sequence[str], step_seconds: int
) -> DataFrame:
    """Return the ``rate`` per step for buckets whose ``le`` label parses as an upper ``bound``."""
    bound = F.when(label("le") == "+Inf", float("inf")).otherwise(
        as_number(label("le"))
    )
    buckets = blocks.withColumn("bound", bound).dropna(subset=["bound", *keys])
    return expand_to_windows(buckets, step_seconds).select(*keys, "at", "bound", "rate")


def _contribution_rule(name: str, total: Total) -> Rule:
    """Build the rule that assigns a block to a total's scope and numerator and/or denominator."""
    in_numerator = total.series.selected()
    in_denominator = total.over.selected() if total.over else F.lit(False)
    group_values = list(map(label, total.by))
    scope = F.concat_ws("/", *group_values) if group_values else F.lit("all")
    matches_range = F.col("range_seconds") == total.minutes * MINUTE
    contributes = all_of(
        [
            in_numerator | in_denominator,
            matches_range,
            *(value.isNotNull() for value in group_values),
        ]
    )
    return (
        contributes,
        build_struct(
            name=F.lit(name),
            scope=scope,
            above=in_numerator,
            below=in_denominator,
            of_levels=F.lit(total.of_levels),
        ),
    )


def evaluate_totals(
    samples: DataFrame, signals: Mapping[str, Total], step_seconds: int
) -> DataFrame:
    """Compute the numerator, denominator and value of each named total per scope and step.

    All signals share one pass over the samples. A sum with no matching series is null.
    """
    ranges = [
        (series.metric, total.minutes * MINUTE)
        for total in signals.values()
        for series in (total.series, total.over)
        if series
    ]
    contributions = all_matches(
        _contribution_rule(name, total) for name, total in signals.items()
    )
    blocks = with_columns_evaluated_once(
        build_labelled_blocks(samples, ranges, step_seconds), shares=contributions
    )
    windows = expand_to_windows(blocks.filter(F.size("shares") > 0), step_seconds)

    amount = F.when(F.col("of_levels"), F.col("value")).otherwise(F.col("rate"))
    amounts = windows.select("*", F.inline("shares")).filter(amount.isNotNull())
    aggregated = amounts.groupBy("name", "scope", "at").agg(
        F.sum(F.when(F.col("above"), amount)).alias("numerator"),
        F.sum(F.when(F.col("below"), amount)).alias("denominator"),
    )
    is_ratio = F.col("name").isin(
        [name for name, total in signals.items() if total.over]
    )
    value = F.when(is_ratio, F.try_divide("numerator", "denominator")).otherwise(
        F.col("numerator")
    )
    return aggregated.withColumn("value", value)
