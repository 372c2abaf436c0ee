"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators import joins
from claimlake.operators.frames import checkpoint
from claimlake.operators.joins import lookup, prefilter_by_keys
from claimlake.operators.keyed import deduplicate_by_key
from claimlake.plans.estimates.events import read_events
from claimlake.plans.maintenance.reads import (
    filtered_table_read,
    incremental_event_read,
)
from claimlake.plans.metrics.alerts import fleet_alerts
from claimlake.session import get_checkpoint_dir
from claimlake.sources.inputs import ESTIMATE_MESSAGES
from tests.comparing import get_query_plan


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return get_query_plan(df)


def make_skewed_df(spark, num_rows: int) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(num_rows, numPartitions=8).withColumn("key", key)


def test_lookup_allows_aqe_skew_join_optimization(many_tasks):
    aqe_conf = {
        "forceOptimizeSkewedJoin": "false",
        "skewJoin.skewedPartitionFactor": "2",
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "advisoryPartitionSizeInBytes": "1k",
    }
    for name, value in aqe_conf.items():
        many_tasks.conf.set(f"spark.sql.adaptive.{name}", value)
    skewed_df = make_skewed_df(many_tasks, 60_000).withColumn(
        "noise", F.md5(F.col("id").cast("string"))
    )
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(
        joined_df.agg(F.max("noise"), F.sum("count"))
    )


def test_duplicates_are_dropped_before_shuffle(many_tasks):
    assert "row_number(), 1, Partial" in get_query_plan(
        deduplicate_by_key(make_skewed_df(many_tasks, 10), ["key"])
    )


def test_prefilter_always_filters_but_broadcasts_only_small_key_sets(
    many_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 160)
    table_df = many_tasks.range(100)
    keys_df = many_tasks.range(1000)
    broadcast_join_df, shuffle_join_df = (
        prefilter_by_keys(table_df, keys_df.selectExpr(f"id % {num_keys} AS id"))
        for num_keys in (5, 6)
    )
    assert (
        "BroadcastHashJoin" in get_query_plan(broadcast_join_df)
        and broadcast_join_df.count() == 5
    )
    assert (
        "Broadcast" not in get_query_plan(shuffle_join_df)
        and shuffle_join_df.count() == 6
    )


def test_filtered_read_pushes_down_predicates_and_prunes_columns(spark, small_dir):
    plan = get_query_plan(filtered_table_read(spark, str(small_dir)))
    assert "Or(LessThan(http_status,400),IsNull(http_status))" in plan
    assert "TakeOrderedAndProject" in plan and "error_message" not in plan


def test_incremental_read_prunes_earlier_date_partitions(spark, small_dir):
    plan = get_query_plan(incremental_event_read(spark, str(small_dir)))
    assert re.search(r"PartitionFilters: .*event_date#\d+ >= 2024-01-1\d", plan)


def test_filter_on_parsed_fields_does_not_reparse_json(spark, small_dir):
    events_df = read_events(spark, str(small_dir), "note").filter(
        "note = 'x' AND trace_id > 'a'"
    )
    assert not re.search("Condition : .*from_json", get_query_plan(events_df))


def test_all_fleet_signals_share_one_scan(spark, small_dir):
    plan = get_query_plan(fleet_alerts(spark, str(small_dir)))
    assert plan.count("ReadSchema") == 1 and "In(metric_name" in plan


def test_single_small_raw_file_is_repartitioned_unless_tiny(spark, data_root):
    tiny_plan, small_plan = (
        get_query_plan(ESTIMATE_MESSAGES.read(spark, str(data_root / scale_factor)))
        for scale_factor in ("sf0.001", "sf0.1")
    )
    assert "Exchange" in small_plan and "Exchange" not in tiny_plan


def test_checkpoint_writes_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = checkpoint(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints and df.count() == 3
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
