"""Shared filters, validation and worker helpers for jobs that process transfer attempts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.expressions import first_match
from claimlake.functions.redaction import redact_url
from claimlake.functions.text import trim_whitespace
from claimlake.operators.frames import split_rejected
from claimlake.plans.quarantine import blank_field_rules, quarantine
from claimlake.sources.inputs import TRANSFER_ATTEMPTS
from claimlake.streaming.memory import deduplicate_across_batches
from claimlake.streaming.microbatch import MicroBatch
from claimlake.streaming.workers import Handler, Worker


def in_domain(domain: str) -> Column:
    return F.lower("source_domain") == domain


def is_stored() -> Column:
    """Check that the file was both downloaded and uploaded to the lake."""
    return F.col("downloaded") & F.col("upload_error").isNull()


def invalid_reason(
    required_columns: Sequence[str], count_columns: Sequence[str]
) -> Column:
    """Return the rejection reason if a required column is blank or a count is negative."""
    negative_count_rules = [
        (F.col(name) < 0, f"negative_{name}") for name in count_columns
    ]
    return first_match(*blank_field_rules(required_columns), *negative_count_rules)


def build_attempt_worker(
    name: str, prepare: Callable[[DataFrame], DataFrame], handler: Handler
) -> Worker:
    """Build a worker that deduplicates prepared attempts across batches before handling them."""

    def handle_new_attempts(attempts: DataFrame, batch: MicroBatch) -> None:
        handler(
            deduplicate_across_batches(batch, attempts, TRANSFER_ATTEMPTS.identity),
            batch,
        )

    return Worker(name, TRANSFER_ATTEMPTS, handle_new_attempts, prepare)


def accept_results(
    attempts: DataFrame,
    batch: MicroBatch,
    required_columns: Sequence[str],
    count_columns: Sequence[str],
) -> DataFrame:
    """Quarantine invalid results and return the valid ones with their required columns trimmed."""
    accepted, rejected = split_rejected(
        attempts.withColumn("reason", invalid_reason(required_columns, count_columns))
    )
    quarantine(batch, rejected.withColumn("url", redact_url("url")))
    return accepted.withColumns(
        {name: trim_whitespace(name) for name in required_columns}
    )
