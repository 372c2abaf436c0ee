"""Look up and batch messages by their position in a partition."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import floor_div, coalesce_zero
from claimlake.functions.times import DAY, HOUR, MICROS_PER_SECOND, add_seconds
from claimlake.operators.batching import group_into_batches
from claimlake.operators.frames import union_by_name
from claimlake.operators.keyed import top_n_per_key
from claimlake.settings import CUTOVER
from claimlake.sources.inputs import (
    ESTIMATE_MESSAGES,
    FAILURE_MESSAGES,
    PLATFORM_MESSAGES,
)

MESSAGE_LOGS = {
    "estimate": ESTIMATE_MESSAGES,
    "platform": PLATFORM_MESSAGES,
    "failure": FAILURE_MESSAGES,
}
FIRST_REPLAY_TIME = datetime(2024, 1, 1, tzinfo=UTC)

_MESSAGE_ORDER = ("enqueued_at", "msg_offset")


def read_logs(spark: SparkSession, data_dir: str, *log_names: str) -> DataFrame:
    """Union the named message logs, recording each log's name in ``source``."""
    return union_by_name(
        MESSAGE_LOGS[name].scan(spark, data_dir).withColumn("source", F.lit(name))
        for name in log_names
    )


def replay_positions(
    messages: DataFrame, first: datetime, count: int, step_seconds: int = DAY
) -> DataFrame:
    """Find each partition's replay offset for ``count`` evenly spaced target times.

    Messages are pre-aggregated into time buckets bounded by the targets, so each target is
    compared with at most ``count + 1`` rows per partition.
    """
    elapsed_steps = floor_div(
        F.unix_micros("enqueued_at") - F.unix_micros(F.lit(first)),
        step_seconds * MICROS_PER_SECOND,
    )
    bucket_index = F.greatest(
        F.lit(-1), F.least(elapsed_steps, F.lit(count - 1))
    ).alias("stretch")
    buckets = messages.groupBy("source", "partition_id", bucket_index).agg(
        F.count("*").alias("messages"),
        F.min(F.struct(*_MESSAGE_ORDER)).alias("first"),
        F.max(F.struct(*_MESSAGE_ORDER)).alias("last"),
    )
    in_replay_range = F.col("stretch") >= F.col("target")
    bucket_targets = buckets.withColumn(
        "target", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    )
    positions = bucket_targets.groupBy("source", "partition_id", "target").agg(
        F.coalesce(F.min(F.when(in_replay_range, F.col("first"))), F.max("last")).alias(
            "position"
        ),
        coalesce_zero(F.sum(F.when(in_replay_range, F.col("messages")))).alias(
            "messages_to_replay"
        ),
    )
    target_time = add_seconds(
        F.lit(first), F.col("target").cast("bigint") * step_seconds
    )
    return positions.select(
        "source",
        "partition_id",
        target_time.alias("target_time"),
        "position.msg_offset",
        "position.enqueued_at",
        (F.col("messages_to_replay") == 0).alias("at_end"),
        "messages_to_replay",
    )


def offsets_at_time(
    spark: SparkSession,
    data_dir: str,
    first: datetime = FIRST_REPLAY_TIME,
    days: int = 32,
) -> DataFrame:
    """Find daily replay offsets and message counts for the estimate and platform streams.

    Returns one row per partition and day, with the first message at or after midnight and the
    number of messages to replay. A partition with no such message is flagged ``at_end`` and
    reports its last message instead.
    """
    return replay_positions(
        read_logs(spark, data_dir, "estimate", "platform"), first, days
    )


def _sample_messages(
    messages: DataFrame, order_by: Sequence[Column | str], count: int, rank: str
) -> DataFrame:
    partition_keys = ("source", "topic", "partition_id")
    body_bytes = (
        coalesce_zero(F.octet_length("body")).cast("bigint").alias("body_bytes")
    )
    top_messages = top_n_per_key(messages, partition_keys, order_by, count, rank)
    return top_messages.select(
        *partition_keys,
        rank,
        "msg_offset",
        "enqueued_at",
        "msg_key",
        "body",
        body_bytes
    )


def newest_partition_messages(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the latest ``count`` messages in each topic partition for inspection.

    Bodies are returned unparsed, including malformed ones, which are often the ones of interest.
    """
    messages = read_logs(spark, data_dir, *MESSAGE_LOGS)
    return _sample_messages(messages, [F.desc("msg_offset")], count, rank="newest_rank")


def messages_from_time(
    spark: SparkSession, data_dir: str, start: datetime = CUTOVER, count: int = 5
) -> DataFrame:
    """Return each partition's first messages at or after ``start``, to investigate an incident."""
    messages = read_logs(spark, data_dir, *MESSAGE_LOGS).filter(
        F.col("enqueued_at") >= start
    )
    return _sample_messages(messages, _MESSAGE_ORDER, count, rank="arrival_rank")


def message_batching(
    spark: SparkSession,
    data_dir: str,
    max_size: int = 10,
    max_age_seconds: int = 6 * HOUR,
) -> DataFrame:
    """Group each partition of the estimate stream into batches bounded by size and age.

    This lets a consumer that accepts lists be called once per batch instead of once per message.
    Returns one row per batch with its offsets and the reason it closed. Every message belongs to
    exactly one batch.
    """
    messages = ESTIMATE_MESSAGES.scan(spark, data_dir).select(
        "partition_id", *_MESSAGE_ORDER
    )
    return group_into_batches(
        messages, "partition_id", _MESSAGE_ORDER, max_size, max_age_seconds
    ).select(
        "partition_id",
        "batch_no",
        F.size("items").alias("batch_size"),
        F.col("items.msg_offset").alias("offsets"),
        F.array_min("items.enqueued_at").alias("first_enqueued_at"),
        F.array_max("items.enqueued_at").alias("last_enqueued_at"),
        "closed_by",
    )
