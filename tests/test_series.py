"""Test rates, quantiles and runs against Python reference implementations on multi-block series."""

import json
import math
import random
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.runs import find_run_fragments, find_sustained_runs
from claimlake.operators.series import (
    histogram_quantiles,
    assign_to_blocks,
    expand_to_windows,
    build_range_blocks,
    compute_sample_increases,
)
from claimlake.plans.metrics import signals
from claimlake.plans.metrics.counters import dashboard_panels
from claimlake.sources.inputs import METRIC_SAMPLES
from tests.building import START, after_start, make_df, write_input_rows
from tests.comparing import (
    assert_same_rows,
    get_query_plan,
    collect_rows,
    to_sorted_tuples,
)

RANGE_SECONDS = 60
Series = dict[str, list[tuple[int, float]]]


@pytest.fixture(scope="module")
def counters() -> Series:
    """Return (second, value) counter series with resets, gaps and many points on range bounds."""
    rng = random.Random(2)
    series = {"single": [(5, 1.0)]}
    for name in ("a", "b"):
        second, value, series[name] = 0, 0.0, []
        for _ in range(250):
            second += rng.choice([1, 9, 10, 10, 20, 20, 30, 60, 61, 400])
            value = rng.choice([value, value + 1, value + 2.5, value + 40, 0.5])
            series[name].append((second, value))
    return series


def make_points_df(spark, series: Series) -> DataFrame:
    rows = [
        (name, after_start(seconds=ts), value)
        for name in series
        for ts, value in series[name]
    ]
    return make_df(
        spark, "name string, at timestamp, value double", rows[::-1] + rows[::7]
    )


def summarise_window(points: list[tuple[int, float]], window_end: int) -> dict:
    window_points = [
        (ts, value)
        for ts, value in points
        if window_end - RANGE_SECONDS < ts <= window_end
    ]
    value_pairs = pairwise(value for _, value in window_points)
    increase = float(
        sum(curr if curr < prev else curr - prev for prev, curr in value_pairs)
    )
    rate = (
        increase / (window_points[-1][0] - window_points[0][0])
        if len(window_points) > 1
        else None
    )
    return {"inside": window_points, "increase": increase, "rate": rate}


def test_per_sample_rates_match_reference(many_tasks, counters):
    expected = []
    for name, series in counters.items():
        for window_end, _ in series:
            summary = summarise_window(series, window_end)
            sample_count = len(summary.pop("inside"))
            expected.append(
                {
                    "name": name,
                    "at": after_start(seconds=window_end),
                    "sample_count": sample_count,
                    **summary,
                }
            )
    rates_df = compute_sample_increases(
        make_points_df(many_tasks, counters), ["name"], RANGE_SECONDS
    )
    assert_same_rows(collect_rows(rates_df), expected)


@pytest.mark.parametrize(
    ("step", "longest_range"),
    [(20, RANGE_SECONDS), (60, 2 * RANGE_SECONDS), (100, RANGE_SECONDS)],
)
def test_per_step_rates_and_values_match_reference(
    many_tasks, counters, step, longest_range
):
    expected = []
    for name, series in counters.items():
        for window_end in range(0, series[-1][0] + RANGE_SECONDS, step):
            window_points, increase, rate = summarise_window(
                series, window_end
            ).values()
            if window_points:
                values = {
                    "value": window_points[-1][1],
                    "increase": None if rate is None else increase,
                    "rate": rate,
                }
                expected.append(
                    {"name": name, "at": after_start(seconds=window_end), **values}
                )
    blocks_df = build_range_blocks(
        make_points_df(many_tasks, counters), ["name"], longest_range, 20
    )
    windows_df = expand_to_windows(
        blocks_df.withColumn("range_seconds", F.lit(RANGE_SECONDS)), step
    )
    assert_same_rows(collect_rows(windows_df.drop("range_seconds")), expected)


@pytest.mark.parametrize(("hold", "block"), [(0, 3600), (45, 60), (130, 60)])
def test_runs_are_merged_across_blocks(many_tasks, counters, hold, block):
    max_gap, expected = 60, []
    for name, series in counters.items():
        runs = [[]]
        for ts, value in series:
            if value < 1 or (runs[-1] and ts - runs[-1][-1][0] > max_gap):
                runs.append([])
            if value >= 1:
                runs[-1].append((ts, value))
        for run in runs:
            if firing_point := next(
                (point for point in run if point[0] >= run[0][0] + hold), None
            ):
                timestamps = (
                    after_start(seconds=ts) for ts, _ in (run[0], firing_point, run[-1])
                )
                expected.append((name, *timestamps, firing_point[1]))

    blocks_df = assign_to_blocks(
        make_points_df(many_tasks, counters), block, hold + max_gap
    )
    fragments_df = find_run_fragments(
        blocks_df.withColumn("hold_seconds", F.lit(hold)),
        ["name"],
        F.col("value") >= 1,
        max_gap,
    )
    assert expected
    assert to_sorted_tuples(find_sustained_runs(fragments_df, ["name"])) == sorted(
        expected
    )


def test_large_value_before_range_does_not_affect_increase(spark):
    points = [(0, 0.0), (10, 1e17), (20, 1.0), (100, 2.0), (110, 6.0), (120, 1.0)]
    rates_df = compute_sample_increases(
        make_points_df(spark, {"a": points}), ["name"], RANGE_SECONDS
    )
    assert [
        increase for _, increase in to_sorted_tuples(rates_df, "at", "increase")[3:]
    ] == [0.0, 4.0, 5.0]


def test_dense_series_is_not_collected_into_large_array(spark):
    points_df = spark.range(1, 1_200_001).select(
        F.lit("dense").alias("name"),
        F.timestamp_micros(F.col("id") * 100).alias("at"),
        F.col("id").cast("double").alias("value"),
    )
    blocks_df = build_range_blocks(
        points_df, ["name"], RANGE_SECONDS, RANGE_SECONDS
    ).cache()
    windows_df = expand_to_windows(
        blocks_df.withColumn("range_seconds", F.lit(RANGE_SECONDS)), RANGE_SECONDS
    )
    assert to_sorted_tuples(blocks_df, F.size("slots")) == [(2,)]
    assert to_sorted_tuples(windows_df, "increase") == [(599_999.0,)] * 2

    run_blocks_df = assign_to_blocks(points_df, 3600, 120).withColumn(
        "hold_seconds", F.lit(60)
    )
    fragments_df = find_run_fragments(run_blocks_df, ["name"], F.col("value") > 0, 60)
    assert "collect_" not in get_query_plan(fragments_df) + get_query_plan(
        compute_sample_increases(points_df, ["name"], RANGE_SECONDS)
    )


def test_quantiles_interpolate_and_clamp_to_last_finite_bound(spark):
    histograms = {
        "even": [(1.0, 2.0), (1.0, 2.0), (3.0, 8.0), (math.inf, 10.0)],
        "lagging": [(1.0, 8.0), (3.0, 2.0), (5.0, None), (math.inf, 4.0)],
        "idle": [(1.0, 0.0), (math.inf, 0.0)],
        "unbounded_only": [(math.inf, 5.0)],
        "no_total": [(1.0, 5.0)],
    }
    rows = [
        (name, *bucket) for name, buckets in histograms.items() for bucket in buckets
    ]
    buckets_df = make_df(spark, "name string, bound double, rate double", rows)
    quantiles_df = histogram_quantiles(buckets_df, ["name"], {"p50": 0.5, "p99": 0.99})
    assert to_sorted_tuples(quantiles_df) == [
        ("even", 10.0, 1.5, 3.0),
        ("lagging", 8.0, 0.5, 0.99),
    ]


def test_label_pattern_requires_full_match(site):
    lag_by_topic = {"downloads-a": 1.0, "downloads-b": 2.0, "old-downloads-a": 4.0}
    sample = {"instance_id": "i", "metric_name": "consumer_lag", "sampled_at": START}
    write_input_rows(
        site,
        METRIC_SAMPLES,
        [
            sample | {"labels": json.dumps({"topic": topic}), "reading": lag}
            for topic, lag in lag_by_topic.items()
        ],
    )
    selector = signals.LAG.matching("topic", "downloads-.")
    panels_df = dashboard_panels(
        site.spark, site.data_dir, {"lag": signals.Total(selector, of_levels=True)}
    )
    assert to_sorted_tuples(panels_df) == [("lag", "all", START, 3.0)]
