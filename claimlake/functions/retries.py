"""Retry policy: backoff schedule, retry limit and failure routing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.functions.error_classes import CIRCUIT_OPEN, PERMANENT
from claimlake.functions.expressions import column, first_match, translate
from claimlake.functions.times import add_seconds

# Backoff in seconds after the first, second, third and fourth failure.
RETRY_DELAYS = (300, 600, 1200, 2400)
MAX_RETRIES = len(RETRY_DELAYS)


def normalize_retry_count(retry_count: Column | str) -> Column:
    """Return the retry count, treating null and negative values as 0."""
    return F.greatest(retry_count, F.lit(0))


def retry_due_at(failed_at: Column | str, retry_count: Column | str) -> Column:
    """Return the timestamp of the next retry, or null once retries are exhausted."""
    return add_seconds(failed_at, translate(retry_count, dict(enumerate(RETRY_DELAYS))))


def route_failure(category: Column | str, retry_count: Column | str) -> Column:
    """Return the route for a failure. An open circuit breaker holds it without using a retry."""
    category = column(category)
    return first_match(
        (category == CIRCUIT_OPEN, "held"),
        (category == PERMANENT, "dlq_permanent"),
        (column(retry_count) >= MAX_RETRIES, "dlq_exhausted"),
        default="retry",
    )
