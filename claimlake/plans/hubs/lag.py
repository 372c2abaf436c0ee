"""Consumer group lag and dead-letter backlog metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import first_match, last_item
from claimlake.functions.times import seconds_between
from claimlake.operators.joins import lookup
from claimlake.operators.keyed import top_n_per_key
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import PARTITION_SNAPSHOTS
from claimlake.sources.tables import TableSpec

LAG_HISTORY = TableSpec("hubs/lag_history")

TREND_LENGTH = 30

_GROUP_KEYS = ["hub", "consumer_group"]


def lag_per_partition(snapshots: DataFrame) -> DataFrame:
    """Compute each consumer group's lag per partition snapshot; null without a checkpoint."""
    consumer_groups = (
        snapshots.select(
            "hub", F.explode("checkpoints.consumer_group").alias("consumer_group")
        )
        .dropna()
        .distinct()
    )
    group_checkpoint = last_item(
        "checkpoints",
        lambda checkpoint: checkpoint["consumer_group"] == F.col("consumer_group"),
    )
    checkpoint_seq = group_checkpoint["sequence_number"]
    group_snapshots = lookup(snapshots, consumer_groups, ["hub"], "inner").withColumn(
        "checkpoint_seq", checkpoint_seq
    )
    raw_lag = F.col("end_seq") - F.col("checkpoint_seq")
    lag = first_match((F.col("is_empty") | (raw_lag < 0), 0), default=raw_lag)
    return group_snapshots.select(
        *_GROUP_KEYS,
        "partition_id",
        "taken_at",
        "end_seq",
        "checkpoint_seq",
        lag.alias("lag"),
    )


def partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between partition end sequence numbers and consumer group checkpoints.

    Returns one row per snapshot, partition and consumer group of the hub. Without a checkpoint,
    lag is null (unknown) rather than zero, unless the partition is empty.
    """
    return lag_per_partition(PARTITION_SNAPSHOTS.read(spark, data_dir))


def lag_totals(partition_lags: DataFrame) -> DataFrame:
    """Sum lag per group and snapshot; null if any partition lag is null, to avoid undercounting."""
    return partition_lags.groupBy(*_GROUP_KEYS, "taken_at").agg(
        F.when(F.count("lag") == F.count("*"), F.sum("lag")).alias("total_lag"),
        F.count("*").alias("partition_count"),
    )


def get_lag_trends(history: DataFrame, trend_length: int = TREND_LENGTH) -> DataFrame:
    """Return each group's recent lag totals, oldest first, and details of its latest snapshot."""
    sorted_snapshots = F.sort_array(
        F.collect_list(F.struct("taken_at", "total_lag", "partition_count"))
    )
    recent_snapshots = top_n_per_key(
        history, _GROUP_KEYS, [F.desc("taken_at")], trend_length, rank="age"
    )
    trends = recent_snapshots.groupBy(*_GROUP_KEYS).agg(sorted_snapshots.alias("polls"))
    latest_snapshot = F.element_at("polls", -1)
    return (
        history.groupBy(*_GROUP_KEYS)
        .agg(F.count("*").alias("snapshot_count"))
        .join(trends, _GROUP_KEYS)
        .select(
            *_GROUP_KEYS,
            "snapshot_count",
            F.col("polls.total_lag").alias("trend"),
            latest_snapshot["taken_at"].alias("latest_at"),
            latest_snapshot["total_lag"].alias("latest_lag"),
            latest_snapshot["partition_count"].alias("partition_count"),
        )
    )


def lag_trends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append new snapshots to the lag history and return each consumer group's lag trend.

    Returns one row per hub and consumer group with its last 30 lag totals, which show whether it
    is catching up or falling behind.
    """
    site = Site(spark, data_dir, settings)
    history_table = site.table(LAG_HISTORY)
    totals = lag_totals(lag_per_partition(site.read(PARTITION_SNAPSHOTS)))
    if history_table.exists():
        totals = totals.join(
            history_table.read(), [*_GROUP_KEYS, "taken_at"], "left_anti"
        )
    history_table.append(totals)
    return get_lag_trends(history_table.read())


def dead_letter_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count of each dead-letter hub at every snapshot.

    The age of the newest message shows whether failures are ongoing or the backlog is stale.
    """
    has_messages = ~F.col("is_empty")
    message_count = F.greatest(
        F.when(has_messages, F.col("end_seq") - F.col("begin_seq")), F.lit(0)
    )
    snapshots = PARTITION_SNAPSHOTS.read(spark, data_dir).filter(
        F.col("hub").contains("dlq")
    )
    backlog = snapshots.groupBy("hub", "taken_at").agg(
        F.count("*").alias("partition_count"),
        F.sum(message_count).alias("message_count"),
        F.max(F.when(has_messages, F.col("last_enqueued_at"))).alias("newest_at"),
    )
    return backlog.withColumn(
        "newest_age_seconds", seconds_between("newest_at", "taken_at")
    )
