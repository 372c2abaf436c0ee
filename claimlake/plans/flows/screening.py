"""Dead-letter messages that fail ingest validation, so that they do not block valid ones."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.error_classes import PERMANENT
from claimlake.functions.text import null_if_empty, render_template
from claimlake.operators.frames import split_rejected, union_by_name
from claimlake.plans.estimates import ingest as estimates
from claimlake.plans.platform import events as platform
from claimlake.plans.quarantine import MESSAGE_COLUMNS
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import (
    ESTIMATE_MESSAGES,
    PLATFORM_MESSAGES,
    POSITION,
    Source,
)
from claimlake.sources.tables import TableSpec
from claimlake.streaming.microbatch import MicroBatch
from claimlake.streaming.workers import Worker, drain


def malformed_table(domain: str) -> TableSpec:
    return TableSpec(f"{domain}/malformed_messages")


def validated_table(domain: str) -> TableSpec:
    return TableSpec(f"{domain}/screened_messages")


def to_dead_letters(rejected: DataFrame, domain: str) -> DataFrame:
    """Build dead letters that preserve the full message, so that it can be fixed and replayed."""
    return rejected.select(
        F.lit(domain).alias("source"),
        *POSITION,
        "enqueued_at",
        "reason",
        render_template("{topic}.dlq").alias("dlq_topic"),
        F.coalesce(null_if_empty("msg_key"), render_template("dlq-{msg_offset}")).alias(
            "dlq_key"
        ),
        F.col("body").alias("original_body"),
        F.lit(PERMANENT).alias("error_category"),
        F.col("msg_key").alias("original_key"),
        F.col("headers").alias("original_headers"),
    )


def _build_validation_worker(
    domain: str, source: Source, validator: Callable[[DataFrame], DataFrame]
) -> Worker:
    def validate_messages(messages: DataFrame) -> DataFrame:
        return validator(messages).select(*MESSAGE_COLUMNS, "reason")

    def route_messages(validated: DataFrame, batch: MicroBatch) -> None:
        valid, rejected = split_rejected(batch.cache(validated))
        batch.emit(validated_table(domain), valid)
        batch.emit(malformed_table(domain), to_dead_letters(rejected, domain))

    return Worker(
        f"{domain}-screener", source, route_messages, prepare=validate_messages
    )


VALIDATION_WORKERS = {
    "estimate": _build_validation_worker(
        "estimate", ESTIMATE_MESSAGES, estimates.check_messages
    ),
    "platform": _build_validation_worker(
        "platform", PLATFORM_MESSAGES, platform.check_messages
    ),
}


def malformed_message_quarantine(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate both raw streams and return the dead-lettered messages with rejection reasons.

    Retrying cannot fix a message that is unparseable or lacks its type or id, so it must not
    block its partition. All other messages pass through unchanged.
    """
    site = Site(spark, data_dir, settings)
    drain(site, *VALIDATION_WORKERS.values())
    dead_letters = union_by_name(
        site.table(malformed_table(domain)).read() for domain in VALIDATION_WORKERS
    )
    return dead_letters.drop("original_key", "original_headers")
