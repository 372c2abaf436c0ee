"""Declarative alert rule definitions."""

import math
from dataclasses import dataclass
from typing import NamedTuple

from claimlake.plans.metrics import signals
from claimlake.plans.metrics.signals import Quantile, Series, SeriesRate, Total

CRITICAL = "critical"
WARNING = "warning"
INFO = "info"

# Prevents floating-point error from pushing a quantile on a bucket boundary over a threshold.
QUANTILE_MARGIN = 1e-6


class Between(NamedTuple):
    """Inclusive range of values that satisfy a condition."""

    low: float
    high: float


def above(threshold: float) -> Between:
    return Between(math.nextafter(threshold, math.inf), math.inf)


def below(threshold: float) -> Between:
    return Between(-math.inf, math.nextafter(threshold, -math.inf))


def exactly(value: float) -> Between:
    return Between(float(value), float(value))


@dataclass(frozen=True)
class AlertRule:
    """A rule that fires once its signal has met a condition continuously for ``hold_minutes``.

    A plain ``Series`` signal is evaluated on the raw sample values of each matching series.
    """

    name: str
    signal: Series | SeriesRate | Total | Quantile
    condition: Between
    hold_minutes: int
    severity: str


_CONSUMER_CONNECTION = Series("connection_status").labelled("component", "consumer")
_PRODUCER_CONNECTION = Series("connection_status").labelled("component", "producer")
_PRODUCER_ERRORS = SeriesRate(Series("producer_errors_total"))
_BREAKER_CALLS = Series("circuit_breaker_calls_total")
_BREAKER_FAILURES = SeriesRate(_BREAKER_CALLS.labelled("result", "failure"), minutes=10)
_FAILED_WRITES = Total(signals.WRITES.labelled("success", "false"), minutes=10)
_WRITE_SUCCESS = Total(signals.SUCCESSFUL_WRITES, minutes=10, over=signals.WRITES)
_GROUP_THROUGHPUT = Total(signals.CONSUMED, by=("consumer_group",))
_DEAD_LETTER_LAG = Total(signals.LAG.containing("topic", "dlq"), of_levels=True)
_PROCESSING_P95 = Quantile(signals.PROCESSING_TIME, subject="topic")
_WRITE_P95 = Quantile(signals.WRITE_TIME, subject="table")

ALERT_RULES = (
    AlertRule("lag_high", signals.LAG, above(10_000), 5, CRITICAL),
    AlertRule("lag_warning", signals.LAG, above(5_000), 10, WARNING),
    AlertRule("consumer_disconnected", _CONSUMER_CONNECTION, exactly(0), 1, CRITICAL),
    AlertRule("producer_disconnected", _PRODUCER_CONNECTION, exactly(0), 1, CRITICAL),
    AlertRule("no_partitions", signals.ASSIGNED_PARTITIONS, exactly(0), 3, WARNING),
    AlertRule("breaker_open", signals.BREAKER_STATE, exactly(1), 2, CRITICAL),
    AlertRule("breaker_half_open", signals.BREAKER_STATE, exactly(2), 1, INFO),
    AlertRule(
        "dlq_growth_rapid",
        SeriesRate(signals.DEAD_LETTER_MESSAGES),
        above(10),
        5,
        CRITICAL,
    ),
    AlertRule(
        "dlq_growth_warning",
        SeriesRate(signals.DEAD_LETTER_MESSAGES, 10),
        above(5),
        10,
        WARNING,
    ),
    AlertRule("producer_errors_high", _PRODUCER_ERRORS, above(1), 5, WARNING),
    AlertRule("breaker_failures_high", _BREAKER_FAILURES, above(5), 5, WARNING),
    AlertRule("error_rate_high", signals.ERROR_RATE, above(0.01), 5, CRITICAL),
    AlertRule(
        "download_failures_high",
        signals.DOWNLOAD_FAILURE_RATE,
        above(0.05),
        5,
        CRITICAL,
    ),
    AlertRule("write_failures", _FAILED_WRITES, above(0), 5, CRITICAL),
    AlertRule("worker_dead", _GROUP_THROUGHPUT, exactly(0), 10, CRITICAL),
    AlertRule("throughput_low", Total(signals.CONSUMED), below(100), 10, WARNING),
    AlertRule("write_success_low", _WRITE_SUCCESS, below(0.95), 10, WARNING),
    AlertRule("dlq_size_high", _DEAD_LETTER_LAG, above(1_000), 30, WARNING),
    AlertRule(
        "processing_latency_high",
        _PROCESSING_P95,
        above(10 + QUANTILE_MARGIN),
        5,
        CRITICAL,
    ),
    AlertRule(
        "processing_latency_warning",
        _PROCESSING_P95,
        above(5 + QUANTILE_MARGIN),
        10,
        WARNING,
    ),
    AlertRule(
        "write_latency_high", _WRITE_P95, above(30 + QUANTILE_MARGIN), 10, WARNING
    ),
)
