"""Test that approximate reports match exact results within their error bounds."""

import math
import random
from collections import defaultdict

import pytest

from claimlake.plans.quality.duplicates import approx_daily_distinct_traces
from claimlake.plans.transfers.history import approx_transfer_percentiles
from claimlake.sources.inputs import ESTIMATE_MESSAGES, TRANSFER_ATTEMPTS
from tests.building import (
    after_start,
    make_transfer_attempt,
    make_estimate_message,
    write_input_rows,
    message,
)
from tests.comparing import to_sorted_tuples


def test_distinct_counts_are_within_five_percent(site):
    rng = random.Random(11)
    id_pairs = [
        (f"t{rng.randrange(40_000)}", f"A{rng.randrange(3000)}") for _ in range(60_000)
    ]
    events = [(rng.randrange(3), *pair) for pair in id_pairs]
    events += [
        (5, edge_case_id, edge_case_id)
        for edge_case_id in (None, None, "", " ", "t1", "t1 ")
    ] + [(6, None, None)]
    rows = [
        make_estimate_message(
            trace_id, after_start(days=day), assignmentId=assignment_id
        )
        for day, trace_id, assignment_id in events
    ]
    write_input_rows(site, ESTIMATE_MESSAGES, [*rows, message(None)])

    events_by_period = defaultdict(list, all=events)
    for event in events:
        events_by_period[f"{after_start(days=event[0]):%Y-%m-%d}"].append(event)
    actual = to_sorted_tuples(approx_daily_distinct_traces(site.spark, site.data_dir))
    assert [row[0] for row in actual] == sorted(events_by_period)
    for period, total, *approx_counts in actual:
        _, *columns = zip(*events_by_period[period])
        assert total == len(events_by_period[period])
        assert approx_counts == pytest.approx(
            [len(set(values) - {None}) for values in columns], rel=0.05
        )


def test_empty_table_returns_grand_total_row(site):
    assert to_sorted_tuples(
        approx_daily_distinct_traces(site.spark, site.data_dir)
    ) == [("all", 0, 0, 0)]


def test_percentile_rank_error_is_within_half_a_percent(site):
    rng = random.Random(12)
    durations = {
        "estimate": [int(rng.lognormvariate(9, 2)) for _ in range(60_000)],
        "unknown": [7],
    }
    rows = [
        make_transfer_attempt("m", source_domain="Estimate", duration_ms=ms)
        for ms in durations["estimate"]
    ]
    edge_case_rows = [
        make_transfer_attempt("m", source_domain=None, duration_ms=ms)
        for ms in (7, -1, None)
    ]
    write_input_rows(
        site, TRANSFER_ATTEMPTS, rows + edge_case_rows + [rows[0]] * 30_000
    )

    actual = to_sorted_tuples(approx_transfer_percentiles(site.spark, site.data_dir))
    assert [row[1] for row in actual] == list(durations)
    for _, domain, count, max_duration, *approx_percentiles in actual:
        sorted_durations = sorted(durations[domain])
        assert (count, max_duration) == (len(sorted_durations), sorted_durations[-1])
        for quantile, value in zip((0.50, 0.95, 0.99), approx_percentiles, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                sorted_durations[min_rank - 1]
                <= value
                <= sorted_durations[max_rank - 1]
            )
