"""Reports on estimate event volumes, event types and ingestion latency."""

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import translate
from claimlake.functions.times import HOUR, iso_time, seconds_between, window_start
from claimlake.operators.frames import with_columns_evaluated_once, union_by_name
from claimlake.operators.keyed import top_n
from claimlake.operators.merge import MergeRule
from claimlake.plans.estimates.events import (
    flatten_messages,
    read_stored_events,
    with_event_fields,
)
from claimlake.plans.quarantine import filter_accepted
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import ARRIVAL_ORDER, ESTIMATE_MESSAGES
from claimlake.sources.tables import TableSpec
from claimlake.streaming.memory import deduplicate_across_batches
from claimlake.streaming.microbatch import MicroBatch
from claimlake.streaming.workers import Worker, drain

HOURLY_COUNTS = TableSpec(
    "estimate/hourly_counts",
    merge=MergeRule(
        ("hour_start",),
        combine={"total_rows": operator.add, "unique_events": operator.add},
    ),
)

TOP_KINDS = 10
# Events older than this put the ingester in backfill mode, which uses larger batches.
BACKFILL_AGE_SECONDS = HOUR
BATCH_SIZES = {"backfill": 2000, "realtime": 100}


def top_event_kinds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ten most frequent estimate event types, with counts of events with attachments.

    Event types with attachments drive the load on the download workers.
    """
    events = read_stored_events(Site(spark, data_dir, settings), "attachments")
    type_counts = events.groupBy("status_subtype").agg(
        F.count("*").alias("event_count"),
        F.count("attachments").alias("with_attachments"),
        (F.count("*") - F.count("attachments")).alias("without_attachments"),
    )
    sort_order = [F.desc("event_count"), F.asc_nulls_last("status_subtype")]
    ranked = top_n(type_counts, sort_order, TOP_KINDS, rank="kind_rank")
    return ranked.select("kind_rank", *type_counts.columns)


def _extract_hours_and_trace_ids(messages: DataFrame) -> DataFrame:
    hour = F.unix_seconds(window_start("ingested_at", HOUR)).alias("hour")
    return filter_accepted(flatten_messages(messages, details=())).select(
        hour, "trace_id"
    )


def _update_hourly_counts(events: DataFrame, batch: MicroBatch) -> None:
    """Increment each hour's event count and distinct trace ID count from a micro-batch."""
    events = batch.cache(events)
    new_events = deduplicate_across_batches(batch, events, ["hour", "trace_id"])
    flagged = union_by_name([events, new_events.withColumn("is_new", F.lit(True))])
    counts = flagged.groupBy(F.timestamp_seconds("hour").alias("hour_start")).agg(
        F.count_if(F.col("is_new").isNull()).alias("total_rows"),
        F.count("is_new").alias("unique_events"),
    )
    batch.emit(HOURLY_COUNTS, counts)


HOURLY_COUNTER = Worker(
    "estimate-hourly-counter",
    ESTIMATE_MESSAGES,
    _update_hourly_counts,
    prepare=_extract_hours_and_trace_ids,
)


def hourly_event_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the estimate stream into exact hourly counts by event time, including late data.

    Far more events than trace IDs in an hour indicates redelivery. There is no watermark, so even
    a week-old event still increments the count for its hour.
    """
    site = Site(spark, data_dir, settings)
    drain(site, HOURLY_COUNTER)
    return site.table(HOURLY_COUNTS).read()


def ingest_delay_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly ingestion latency, with the resulting ingestion mode and batch size.

    Events over an hour old indicate a backlog, where large batches matter more than low latency.
    The last message in each hour determines that hour's mode.
    """
    messages = with_event_fields(ESTIMATE_MESSAGES.read(spark, data_dir), "sent_at")
    age = seconds_between(iso_time("sent_at"), "enqueued_at")
    with_age = with_columns_evaluated_once(messages, age=age).dropna(subset=["age"])
    is_backfill = F.col("age") > BACKFILL_AGE_SECONDS
    hourly_stats = with_age.groupBy(
        window_start("enqueued_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("message_count"),
        F.count_if(is_backfill).alias("backfill_count"),
        F.max("age").alias("max_age_seconds"),
        F.when(F.max_by(is_backfill, F.struct(*ARRIVAL_ORDER)), "backfill")
        .otherwise("realtime")
        .alias("mode"),
    )
    return hourly_stats.withColumn("batch_size", translate("mode", BATCH_SIZES))
