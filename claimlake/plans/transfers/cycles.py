"""Throughput and outcomes of each download worker per reporting cycle."""

import operator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.functions.error_classes import CIRCUIT_OPEN
from claimlake.functions.expressions import first_match
from claimlake.functions.text import coalesce_text
from claimlake.functions.times import utc_date, window_start
from claimlake.operators.frames import union_by_name
from claimlake.operators.merge import MergeRule
from claimlake.operators.reading import get_high_watermark
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import TRANSFER_ATTEMPTS
from claimlake.sources.tables import TableSpec
from claimlake.streaming.memory import deduplicate_across_batches
from claimlake.streaming.microbatch import MicroBatch
from claimlake.streaming.workers import Worker, drain

CYCLE_SECONDS = 30
LATENESS_SECONDS = 600

_CYCLE_KEY = ("worker_id", "cycle_start")
_OUTCOMES = ("succeeded", "failed", "skipped")
_COUNTERS = dict.fromkeys(("processed", *_OUTCOMES, "deduplicated"), operator.add)

CYCLES = TableSpec(
    "transfers/worker_cycles",
    merge=MergeRule(
        _CYCLE_KEY, combine={**_COUNTERS, "first_at": F.least, "last_at": F.greatest}
    ),
)


def _assign_cycles(attempts: DataFrame) -> DataFrame:
    outcome = first_match(
        (F.col("downloaded"), "succeeded"),
        (F.col("error_category") == CIRCUIT_OPEN, "skipped"),
        default="failed",
    )
    return attempts.select(
        "attempt_id",
        "finished_at",
        coalesce_text("worker_id", "unknown").alias("worker_id"),
        window_start("finished_at", CYCLE_SECONDS).alias("cycle_start"),
        outcome.alias("outcome"),
    )


def _update_cycle_counts(received: DataFrame, batch: MicroBatch) -> None:
    """Merge a batch into the stored cycle counts. Late rows update their event-time cycle."""
    new_attempts = deduplicate_across_batches(
        batch, received, TRANSFER_ATTEMPTS.identity
    )
    # Every received row appears with a null outcome; new attempts appear again with their outcome.
    combined = union_by_name([new_attempts, received.drop("outcome")])
    processed_count = F.count("outcome")
    cycles = combined.groupBy(*_CYCLE_KEY).agg(
        processed_count.alias("processed"),
        *(F.count_if(F.col("outcome") == name).alias(name) for name in _OUTCOMES),
        (F.count_if(F.col("outcome").isNull()) - processed_count).alias("deduplicated"),
        F.min("finished_at").alias("first_at"),
        F.max("finished_at").alias("last_at"),
    )
    batch.emit(CYCLES, cycles)


CYCLE_COUNTER = Worker(
    "cycle-counter", TRANSFER_ATTEMPTS, _update_cycle_counts, prepare=_assign_cycles
)


def with_running_totals(cycles: DataFrame) -> DataFrame:
    """Add each cycle's throughput and its worker's running total.

    The window is partitioned by day (at most 2880 cycles), then prior days' totals are added.
    """
    with_day = cycles.withColumn("day", utc_date("cycle_start"))
    daily_totals = with_day.groupBy("worker_id", "day").agg(
        F.sum("processed").alias("processed")
    )
    running_total = F.sum("processed").over(
        Window.partitionBy("worker_id").orderBy("day")
    )
    prior_totals = daily_totals.select(
        "worker_id", "day", (running_total - F.col("processed")).alias("earlier")
    )
    intraday_total = F.sum("processed").over(
        Window.partitionBy("worker_id", "day").orderBy("cycle_start")
    )
    return with_day.join(prior_totals, ["worker_id", "day"]).select(
        *cycles.columns,
        (F.col("processed") / CYCLE_SECONDS).alias("per_second"),
        (F.col("earlier") + intraday_total).alias("total_processed"),
    )


def worker_cycle_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream attempts into 30-second counts per worker; return them with running totals.

    A redelivered attempt counts as ``deduplicated`` and not again as processed. An attempt blocked
    by an open circuit breaker counts as skipped rather than failed.
    """
    site = Site(spark, data_dir, settings)
    drain(site, CYCLE_COUNTER)
    return with_running_totals(site.table(CYCLES).read())


def closed_worker_cycles(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Return the outcome counts of closed cycles, for use on a live dashboard.

    A cycle is closed if it ended at least ``lateness_seconds`` before the latest attempt. This
    watermark only filters out recent cycles: a late-arriving attempt still updates its cycle.
    """
    site = Site(spark, data_dir, settings)
    drain(site, CYCLE_COUNTER)
    cycles = site.table(CYCLES).read()
    closes_at = F.col("cycle_start") + timedelta(
        seconds=CYCLE_SECONDS + lateness_seconds
    )
    closed_cycles = cycles.filter(
        closes_at <= F.lit(get_high_watermark(cycles, "last_at"))
    )
    return closed_cycles.select(*_CYCLE_KEY, *_OUTCOMES)
