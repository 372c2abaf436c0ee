"""Build retry and dead-letter messages in the format shared by all workers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.expressions import build_struct
from claimlake.functions.headers import get_header, build_headers
from claimlake.functions.json_text import upsert_json_fields
from claimlake.functions.text import coalesce_text, shortened
from claimlake.functions.times import format_iso_timestamp
from claimlake.operators.messages import to_messages


def sibling_topic(queue: Column | str) -> Column:
    """Return the topic name for ``queue`` in the same domain as the row's ``topic``."""
    return F.concat(F.substring_index("topic", "-", 1), F.lit("-"), F.lit(queue))


def build_retry_messages(
    failures: DataFrame,
    domain: str,
    *,
    task: Column,
    due_at: Column,
    category: Column,
    target: str,
    worker_type: str,
) -> DataFrame:
    """Build messages for the retry scheduler, which routes on headers and never parses the body.

    ``task`` is a struct containing the ``trace_id`` and the already incremented ``retry_count``.
    """
    headers = build_headers(
        retry_count=task["retry_count"],
        scheduled_retry_time=format_iso_timestamp(due_at),
        target_topic=f"{domain}-{target}",
        worker_type=worker_type,
        original_key=task["trace_id"],
        error_category=category,
        domain=domain,
    )
    return to_messages(failures, f"{domain}-retry", task["trace_id"], task, headers)


def dead_letters(
    failures: DataFrame,
    domain: str,
    *,
    task: Column,
    error: Column,
    category: Column,
    retries: Column,
    failed_at: Column,
) -> DataFrame:
    """Build dead-letter messages, each including the full original task so it can be replayed."""
    dead_letter = build_struct(
        trace_id=task["trace_id"],
        original_task=task,
        final_error=shortened(error),
        error_category=category,
        retry_count=retries,
        failed_at=failed_at,
    )
    headers = build_headers(
        retry_count=retries,
        error_category=category,
        failed=F.lit(True),
        trace_id=task["trace_id"],
    )
    return to_messages(
        failures, f"{domain}-dlq", task["trace_id"], dead_letter, headers
    )


def retry_exhausted_body() -> Column:
    """Wrap a retry message's unparsed task in the body format used by ``dead_letters``."""
    return upsert_json_fields(
        F.create_map(F.lit("original_task"), coalesce_text("body", "null")),
        trace_id=F.coalesce(get_header("original_key"), "msg_key"),
        final_error=F.lit("retries exhausted"),
        error_category=get_header("error_category"),
        retry_count=F.col("retry_count"),
        failed_at=F.col("enqueued_at"),
    )
