"""Gauge reports: consumer lag, circuit breaker states and worker health."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import coalesce_zero, translate
from claimlake.functions.text import as_integer, coalesce_text
from claimlake.functions.times import window_end
from claimlake.operators.joins import lookup
from claimlake.plans.metrics.signals import (
    BREAKER_STATE,
    LAG,
    REPORT_STEP,
    SERIES_KEY,
    label,
    to_points,
    with_labels,
)
from claimlake.sources.inputs import METRIC_SAMPLES

BREAKER_STATES = {0: "closed", 1: "open", 2: "half-open"}


def _get_latest_readings(samples: DataFrame, metric: str) -> DataFrame:
    """Return the latest ``value`` per series and five-minute window, with parsed labels."""
    window = window_end("at", REPORT_STEP).alias("window_end")
    latest_value = F.max_by("value", "at").alias("value")
    return with_labels(
        to_points(samples, [metric]).groupBy(*SERIES_KEY, window).agg(latest_value)
    )


def _label_or_unknown(name: str) -> Column:
    return coalesce_text(label(name), "unknown")


def _partition_lags(samples: DataFrame) -> DataFrame:
    return _get_latest_readings(samples, LAG.metric).select(
        "window_end",
        _label_or_unknown("consumer_group").alias("consumer_group"),
        _label_or_unknown("topic").alias("topic"),
        coalesce_zero(as_integer(label("partition"))).alias("partition_id"),
        F.col("value").try_cast("bigint").alias("lag"),
    )


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lag per consumer group and five-minute window, nesting topics and partitions.

    Each series contributes its latest reading. The breakdown shows whether a group is lagging on
    all partitions or stuck on one.
    """
    topic_lags = (
        _partition_lags(METRIC_SAMPLES.read(spark, data_dir))
        .groupBy("window_end", "consumer_group", "topic")
        .agg(
            F.sum("lag").alias("total_lag"),
            F.sort_array(F.collect_list(F.struct("partition_id", "lag"))).alias(
                "partitions"
            ),
        )
    )
    return topic_lags.groupBy("window_end", "consumer_group").agg(
        F.sum("total_lag").alias("total_lag"),
        F.sort_array(
            F.collect_list(F.struct("topic", "total_lag", "partitions"))
        ).alias("topics"),
    )


def circuit_breaker_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each circuit breaker's highest state code across instances per five-minute window.

    ``open_count`` distinguishes a downstream service outage from a problem with a single worker.
    """
    state_codes = _get_latest_readings(
        METRIC_SAMPLES.read(spark, data_dir), BREAKER_STATE.metric
    )
    return state_codes.groupBy(
        "window_end", _label_or_unknown("name").alias("breaker")
    ).agg(
        F.count("*").alias("series_count"),
        F.count_if(F.col("value") == 1).alias("open_count"),
        F.max("value").alias("max_code"),
        translate(F.max("value"), BREAKER_STATES, "unknown").alias("state"),
    )


def worker_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report worker status, consumer group lag and fleet health per five-minute window.

    Returns one row per window and worker. The fleet is healthy only if no worker is down.
    """
    samples = METRIC_SAMPLES.read(spark, data_dir)
    workers = _get_latest_readings(samples, "up").select(
        "window_end",
        "instance_id",
        "labels",
        F.when(F.col("value") == 1, "up").otherwise("down").alias("status"),
        F.concat_ws(
            "-", _label_or_unknown("domain"), _label_or_unknown("worker_type")
        ).alias("consumer_group"),
    )
    lags = (
        _partition_lags(samples)
        .groupBy("window_end", "consumer_group")
        .agg(F.sum("lag").alias("group_lag"))
    )
    down_count = F.count_if(F.col("status") == "down")
    fleet = workers.groupBy("window_end").agg(
        F.count("*").alias("workers_total"),
        down_count.alias("workers_down"),
        F.when(down_count == 0, "healthy").otherwise("unhealthy").alias("overall"),
    )
    return lookup(
        lookup(workers, lags, ["window_end", "consumer_group"]), fleet, ["window_end"]
    )
