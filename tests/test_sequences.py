"""Test order-dependent operators against Python reference implementations on skewed keys."""

import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions.expressions import coalesce_zero
from claimlake.functions.times import DAY, HOUR
from claimlake.operators import repeats
from claimlake.operators.batching import group_into_batches
from claimlake.operators.joins import asof_join_forward
from claimlake.operators.keyed import last_non_null_per_key, last_per_key, top_n_per_key
from claimlake.operators.ordered import with_preceding_aggregates
from claimlake.operators.repeats import deduplicate_within_horizon
from claimlake.sources.log_files import read_log_files
from tests.building import START, after_start, make_df
from tests.comparing import get_query_plan, to_sorted_tuples

ORDER_COLUMNS = ("at", "id")


def make_random_events(seed: int, count: int = 600, span: int = 400) -> list[tuple]:
    """Return time-ordered (key, time, id, amount) events with a hot key and many tied times."""
    rng = random.Random(seed)
    keys = ["hot"] * 20 + ["warm"] * 5 + [f"cold-{i}" for i in range(15)]
    timestamps = sorted(after_start(seconds=rng.randrange(span)) for _ in range(count))
    return [
        (rng.choice(keys), ts, event_id, rng.choice([None, *range(-3, 9)]))
        for event_id, ts in enumerate(timestamps)
    ]


def make_events_df(spark, events) -> DataFrame:
    shuffled = random.Random(0).sample(events, len(events))
    return make_df(
        spark, "key string, at timestamp, id bigint, amount bigint", shuffled
    )


def group_by_key(events) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for event in events:
        groups[event[0]].append(event)
    return groups


@pytest.mark.parametrize(
    ("horizon", "rows_per_period"), [(1, 256), (30, 256), (70, 2), (150, 1), (500, 256)]
)
def test_deduplication_matches_reference(many_tasks, horizon, rows_per_period):
    events = make_random_events(horizon)
    expected = []
    last_retained_ts = {}
    for key, ts, *rest in events:
        if (
            key not in last_retained_ts
            or (ts - last_retained_ts[key]).total_seconds() >= horizon
        ):
            last_retained_ts[key] = ts
            expected.append((key, ts, *rest))
    deduped_df = deduplicate_within_horizon(
        make_events_df(many_tasks, events),
        "key",
        ORDER_COLUMNS,
        horizon,
        rows_per_period,
    )
    assert to_sorted_tuples(deduped_df) == sorted(expected)


def test_deduplicates_month_of_bursts_in_single_pass(spark, monkeypatch):
    seconds = [
        burst * 7 * HOUR + second for burst in range(103) for second in range(600)
    ]
    events = [("stuck", after_start(seconds=second), second, 0) for second in seconds]
    monkeypatch.setattr(repeats, "_follow", follow_spy := Mock(wraps=repeats._follow))
    deduped_df = deduplicate_within_horizon(
        make_events_df(spark, events), "key", ORDER_COLUMNS, DAY
    )
    assert to_sorted_tuples(deduped_df, "id") == [(i * 28 * HOUR,) for i in range(26)]
    assert follow_spy.call_count == 1


def test_deduplicates_when_horizon_ends_mid_burst(spark):
    seconds = [
        0,
        0,
        1000,
        1300,
        1639,
        1641,
        1642,
        1643,
        1644,
        2281,
        2283,
        2284,
        2286,
        2287,
    ]
    events = [("a", after_start(seconds=second), second, 0) for second in seconds]
    deduped_df = deduplicate_within_horizon(
        make_events_df(spark, events), "key", ORDER_COLUMNS, 642, rows_per_period=1
    )
    assert to_sorted_tuples(deduped_df, "id") == [(0,), (1000,), (1642,), (2284,)]


def test_dropped_duplicate_does_not_extend_horizon(spark):
    hours = (0, 23, 24, 47.9, 48)
    events = [
        ("a", after_start(hours=hour), event_id, 0)
        for event_id, hour in enumerate(hours)
    ]
    assert to_sorted_tuples(
        deduplicate_within_horizon(
            make_events_df(spark, events), "key", ORDER_COLUMNS, DAY
        ),
        "id",
    ) == [
        (0,),
        (2,),
        (4,),
    ]


@pytest.mark.parametrize(
    ("max_size", "max_age", "chunk_size"), [(3, 2, 4), (1, 5, 8), (10, 40, 1024)]
)
def test_batching_matches_reference(many_tasks, max_size, max_age, chunk_size):
    events = make_random_events(max_size)
    expected = []
    for key, rows in group_by_key(events).items():
        batches, open_batch = [], []
        for row in rows:
            open_batch.append(row)
            is_full = len(open_batch) == max_size
            if is_full or (row[1] - open_batch[0][1]).total_seconds() >= max_age:
                batches.append((open_batch, "size" if is_full else "timeout"))
                open_batch = []
        if open_batch:
            batches.append((open_batch, "end"))
        for batch_no, (items, closed_by) in enumerate(batches, 1):
            expected.append((key, batch_no, [item[2] for item in items], closed_by))

    batches_df = group_into_batches(
        make_events_df(many_tasks, events),
        "key",
        ORDER_COLUMNS,
        max_size,
        max_age,
        chunk_size,
    )
    assert to_sorted_tuples(
        batches_df, "key", "batch_no", "items.id", "closed_by"
    ) == sorted(expected)


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_window_functions(many_tasks, descending):
    events = [
        (None if key == "warm" else key, *rest) for key, *rest in make_random_events(4)
    ]
    events_df = make_events_df(many_tasks, events)
    amount = F.col("amount")
    order_by = [-F.unix_micros("at"), -F.col("id")] if descending else ORDER_COLUMNS
    result_df = with_preceding_aggregates(
        events_df,
        ["key"],
        order_by,
        sums={"sum": amount},
        maxima={"max": amount},
        minima={"min": amount},
    )

    preceding_window = (
        Window.partitionBy("key")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_columns = {
        "sum": coalesce_zero(F.sum(amount).over(preceding_window)),
        "max": F.max(amount).over(preceding_window),
        "min": F.min(amount).over(preceding_window),
    }
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        events_df.withColumns(expected_columns)
    )
    assert "rangepartitioning" not in get_query_plan(result_df)
    partition_sizes = Counter(
        row[-1] for row in to_sorted_tuples(result_df, "*", F.spark_partition_id())
    )
    assert len(partition_sizes) == 7 and max(partition_sizes.values()) < 100


def test_asof_join_matches_first_row_at_or_after_timestamp(many_tasks):
    left_rows = [*make_random_events(5), (None, START, -1, 0)]
    right_rows = [(None, START, -1, 0), *make_random_events(6, count=80, span=300)]
    expected = [
        (
            event_id,
            next(
                (
                    r[2]
                    for r in right_rows
                    if key is not None and r[0] == key and r[1] >= ts
                ),
                None,
            ),
        )
        for key, ts, event_id, _ in left_rows
    ]
    input_dfs = (make_events_df(many_tasks, rows) for rows in (left_rows, right_rows))
    joined_df = asof_join_forward(*input_dfs, ["key"], "at", ORDER_COLUMNS, into="fact")
    assert to_sorted_tuples(
        joined_df, "id", F.col("fact.id").alias("fact_id")
    ) == sorted(expected)


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_n_is_unaffected_by_window_group_limit(many_tasks, threshold):
    many_tasks.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
    events = make_random_events(7)
    expected = [
        (*row, rank)
        for rows in group_by_key(events).values()
        for rank, row in enumerate(rows[:20], 1)
    ]
    assert to_sorted_tuples(
        top_n_per_key(
            make_events_df(many_tasks, events), ["key"], ORDER_COLUMNS, 20, "rank"
        )
    ) == sorted(expected)


def test_last_non_null_skips_nulls_and_last_per_key_keeps_them(spark):
    events_df = make_events_df(
        spark,
        [
            ("a", START, 1, 5),
            ("a", START, 2, 6),
            ("a", after_start(hours=1), 0, None),
            (None, START, 3, 7),
        ],
    )
    assert to_sorted_tuples(
        last_non_null_per_key(events_df, ["key"], ORDER_COLUMNS)
    ) == [(None, 7), ("a", 6)]
    assert to_sorted_tuples(
        last_per_key(events_df, ["key"], ORDER_COLUMNS), "key", "amount"
    ) == [(None, 7), ("a", None)]
    latest_positive_df = last_per_key(
        events_df, ["key"], ORDER_COLUMNS, only_if=F.col("amount") > 0
    )
    assert to_sorted_tuples(latest_positive_df, "key") == [(None,)]


def test_operators_handle_empty_input(spark):
    empty_df = make_events_df(spark, [])
    assert deduplicate_within_horizon(empty_df, "key", ORDER_COLUMNS, DAY).isEmpty()
    assert group_into_batches(empty_df, "key", ORDER_COLUMNS, 10, HOUR).isEmpty()


def test_log_line_numbers_are_sequential_across_partitions(many_tasks, tmp_path):
    many_tasks.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines_by_file = {
        "long.log": [f"line {i}" * (i % 3) for i in range(900)],
        "short.log": ["only"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    lines_df = read_log_files(many_tasks, str(tmp_path))
    actual = to_sorted_tuples(
        lines_df, F.substring_index("file_path", "/", -1), "line_no", "line_text"
    )
    assert actual == [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]
