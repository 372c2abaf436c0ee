"""Test cases for the metrics, alerting, event hub and log jobs."""

import json
from collections.abc import Iterable

from claimlake.sources.inputs import (
    LOG_LINES,
    METRIC_SAMPLES,
    METRIC_SCRAPES,
    PARTITION_SNAPSHOTS,
)
from tests.building import START, after_start
from tests.cases import JobCase, Row


def _make_series(metric: str, readings: Iterable[float], **labels: str) -> list[Row]:
    """Build one metric sample per minute, beginning one minute after START."""
    sample = {"instance_id": "i", "metric_name": metric, "labels": json.dumps(labels)}
    return [
        sample | {"sampled_at": after_start(minutes=minute), "reading": float(reading)}
        for minute, reading in enumerate(readings, 1)
    ]


def _make_counter(
    metric: str, per_second: float, minutes: int, **labels: str
) -> list[Row]:
    return _make_series(
        metric, (60 * per_second * minute for minute in range(minutes)), **labels
    )


def _make_histogram(metric: str, minutes: int, **labels: str) -> list[Row]:
    """Build histogram samples with half the durations in 0-10 seconds and half in 10-20."""
    bucket_rates = {"10": 1, "20": 2, "+Inf": 2}
    metric_name = f"{metric}_duration_seconds_bucket"
    return [
        row
        for le in bucket_rates
        for row in _make_counter(
            metric_name, bucket_rates[le], minutes, le=le, **labels
        )
    ]


def _make_partition_snapshot(
    partition: int, hours: int, end: int, **checkpoints: int
) -> Row:
    entries = [
        {"consumer_group": group, "sequence_number": seq}
        for group, seq in checkpoints.items()
    ]
    snapshot_key = {
        "hub": "x-dlq",
        "partition_id": partition,
        "taken_at": after_start(hours=hours),
    }
    state = {
        "begin_seq": 2,
        "end_seq": end,
        "is_empty": False,
        "last_enqueued_at": START,
    }
    return snapshot_key | state | {"checkpoints": entries}


def _make_error_log_line(logger: str, kind: str, text: str, **fields) -> str:
    return json.dumps(
        {"logger": logger, "exception": {"type": kind, "message": text}, **fields}
    )


_ALERT_EXPRESSIONS = "rule_name; pending_at; fired_at; last_at; round(fired_value, 6)"
_LAG_SAMPLES = _make_series(
    "consumer_lag", [20_000, 10_000, *[10_001] * 6, 10_002], consumer_group="a-b"
)
_TRAFFIC_INPUTS = {
    METRIC_SAMPLES: [
        *_make_counter("messages_consumed_total", 200, 3, topic="t"),
        *_make_counter("processing_errors_total", 50, 3),
    ]
}
_GAUGE_INPUTS = {
    METRIC_SAMPLES: [
        *_make_series("consumer_lag", [1, 7.9], consumer_group="a-b", partition="3"),
        *_make_series("consumer_lag", [2], consumer_group="a-b", partition="x"),
        *_make_series("up", [1, 0], domain="a", worker_type="b"),
        *_make_series("circuit_breaker_state", [1, 2]),
    ]
}
_EXPOSITION_TEXT = """# HELP ignored
consumer_lag{topic="estimate-dlq",partition="0",partition="1"} 2.9
consumer_lag{topic="estimate-dlq"} +Inf
processing_errors_total{topic="x-retry-cached"} 1e1"""
_CONNECTED_SAMPLE = 'connection_status{component="producer"} 1'
_SCRAPE_INPUTS = {
    METRIC_SCRAPES: [
        {"scrape_id": 1, "scraped_at": START, "exposition": _EXPOSITION_TEXT}
    ]
}
_SNAPSHOT_INPUTS = {
    PARTITION_SNAPSHOTS: [
        _make_partition_snapshot(0, 1, end=9, g=4),
        _make_partition_snapshot(1, 1, end=1),
        _make_partition_snapshot(0, 2, end=9, g=12),
    ]
}
_LINES = (
    _make_error_log_line("storage.writer", "OSError", "Block busy", http_status=404),
    _make_error_log_line("transport.producer", "Odd", "No leader: 403", level="ERROR"),
    '{"level":"ERROR","trace_id":"a","message":"TimeOut","timestamp":"2024-01-10T00:00:00Z"}',
    "{broken",
)
_LOG_INPUTS = {
    LOG_LINES: [
        {"file_path": "f", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(_LINES, 1)
    ]
}

CASES = (
    JobCase(
        "counter_rates",
        {METRIC_SAMPLES: _make_series("a_total", [60, 120, float("nan"), 30, 90, 90])},
        "sample_count; increase; rate",
        [(2, 60.0, 1.0), (3, 90.0, 0.5), (4, 150.0, 0.625), (4, 90.0, 0.375)],
    ),
    JobCase(
        "hourly_error_increase",
        _TRAFFIC_INPUTS,
        "category; increase",
        [("unknown", 6000.0)] * 12,
    ),
    JobCase(
        "error_ratios",
        _TRAFFIC_INPUTS,
        "ratio_name; numerator; ratio",
        [("error_rate", 50.0, 0.25)],
    ),
    JobCase(
        "dashboard_panels",
        _TRAFFIC_INPUTS,
        "panel; scope; value",
        [("throughput", "all", 200.0), ("throughput_by_topic", "t", 200.0)],
    ),
    JobCase(
        "latency_histogram_quantiles",
        {METRIC_SAMPLES: _make_histogram("message_processing", 2, topic="t")},
        "total_rate; p50; round(p95, 6)",
        [(2.0, 10.0, 19.0)],
    ),
    JobCase(
        "table_write_quantiles",
        {METRIC_SAMPLES: _make_histogram("table_write", 2, table="t")},
        "total_rate; p50; round(p99, 6)",
        [(2.0, 10.0, 19.8)],
    ),
    JobCase(
        "gauge_alerts",
        {METRIC_SAMPLES: _LAG_SAMPLES},
        _ALERT_EXPRESSIONS,
        [
            (
                "lag_high",
                after_start(minutes=3),
                after_start(minutes=8),
                after_start(minutes=9),
                10_001.0,
            )
        ],
    ),
    JobCase(
        "rate_alerts",
        {METRIC_SAMPLES: _make_counter("dlq_messages_total", 11, 8)},
        _ALERT_EXPRESSIONS,
        [
            (
                "dlq_growth_rapid",
                after_start(minutes=2),
                after_start(minutes=7),
                after_start(minutes=8),
                11.0,
            )
        ],
    ),
    JobCase(
        "fleet_alerts",
        {METRIC_SAMPLES: _make_counter("table_writes_total", 2, 6, success="false")},
        _ALERT_EXPRESSIONS,
        [
            (
                "write_failures",
                after_start(minutes=2),
                after_start(minutes=7),
                after_start(minutes=14),
                2.0,
            )
        ],
    ),
    JobCase(
        "latency_alerts",
        {METRIC_SAMPLES: _make_histogram("message_processing", 6, topic="t")},
        _ALERT_EXPRESSIONS,
        [
            (
                "processing_latency_high",
                after_start(minutes=2),
                after_start(minutes=7),
                after_start(minutes=9),
                19.0,
            )
        ],
    ),
    JobCase(
        "full_alert_rule_set",
        {METRIC_SAMPLES: _LAG_SAMPLES},
        "firings; firing_seconds; first_fired_at",
        [(1, 60.0, after_start(minutes=8)), *[(0, 0.0, None)] * 20],
    ),
    JobCase(
        "consumer_group_lag",
        _GAUGE_INPUTS,
        "total_lag; topics.topic; topics[0].partitions.partition_id",
        [(9, ["unknown"], [0, 3])],
    ),
    JobCase(
        "worker_health",
        _GAUGE_INPUTS,
        "status; group_lag; overall",
        [("down", 9, "unhealthy")],
    ),
    JobCase(
        "circuit_breaker_states",
        _GAUGE_INPUTS,
        "breaker; open_count; state",
        [("unknown", 0, "half-open")],
    ),
    JobCase(
        "metric_text_parse",
        _SCRAPE_INPUTS,
        "line_no; labels.content; reading",
        [(2, ["1", "estimate-dlq"], 2.9), (4, ["x-retry-cached"], 10.0)],
    ),
    JobCase(
        "scrape_topic_stats",
        _SCRAPE_INPUTS,
        "total_lag; partition_count",
        [(2, 1), *[(0, 0)] * 9],
    ),
    JobCase(
        "scrape_worker_errors",
        _SCRAPE_INPUTS,
        "worker; errors",
        [("download_worker", 10), ("upload_worker", 0), ("result_processor", 0)],
    ),
    JobCase(
        "scrape_connections",
        {METRIC_SCRAPES: [{"scrape_id": 1, "exposition": _CONNECTED_SAMPLE}]},
        "consumer_connected; producer_connected; connected",
        [(None, True, True)],
    ),
    JobCase(
        "partition_lag",
        _SNAPSHOT_INPUTS,
        "checkpoint_seq; lag",
        [(4, 5), (None, None), (12, 0)],
    ),
    JobCase(
        "lag_trends",
        _SNAPSHOT_INPUTS,
        "trend; latest_lag; partition_count",
        [([None, 0], 0, 1)],
    ),
    JobCase(
        "dead_letter_backlog",
        _SNAPSHOT_INPUTS,
        "partition_count; message_count; newest_age_seconds",
        [(2, 7, 3600.0), (1, 7, 7200.0)],
    ),
    JobCase(
        "log_table_load",
        _LOG_INPUTS,
        "line_no; logged_at; json_object_keys(properties)",
        [
            (1, None, ["exception", "http_status"]),
            (2, None, ["exception"]),
            (3, START, []),
        ],
    ),
    JobCase(
        "log_tail_search", _LOG_INPUTS, "line_no; ts; message", [(3, "", "TimeOut")]
    ),
    JobCase(
        "logged_error_classes",
        _LOG_INPUTS,
        "text_class; retryable; error_type; status_class",
        [("unknown", True, None, "permanent"), ("permanent", False, "forbidden", None)],
    ),
    JobCase(
        "write_error_classes", _LOG_INPUTS, "line_no; category", [(1, "transient")]
    ),
    JobCase(
        "broker_error_classes",
        _LOG_INPUTS,
        "category; decided_by",
        [("transient", "text")],
    ),
)
