-- Every alert rule with its kind, minutes to hold and severity.
SELECT * FROM (VALUES
    ('lag_high', 'gauge', 5, 'critical'),
    ('lag_warning', 'gauge', 10, 'warning'),
    ('consumer_disconnected', 'gauge', 1, 'critical'),
    ('producer_disconnected', 'gauge', 1, 'critical'),
    ('no_partitions', 'gauge', 3, 'warning'),
    ('breaker_open', 'gauge', 2, 'critical'),
    ('breaker_half_open', 'gauge', 1, 'info'),
    ('dlq_growth_rapid', 'rate', 5, 'critical'),
    ('dlq_growth_warning', 'rate', 10, 'warning'),
    ('producer_errors_high', 'rate', 5, 'warning'),
    ('breaker_failures_high', 'rate', 5, 'warning'),
    ('error_rate_high', 'fleet', 5, 'critical'),
    ('download_failures_high', 'fleet', 5, 'critical'),
    ('write_failures', 'fleet', 5, 'critical'),
    ('worker_dead', 'fleet', 10, 'critical'),
    ('throughput_low', 'fleet', 10, 'warning'),
    ('write_success_low', 'fleet', 10, 'warning'),
    ('dlq_size_high', 'fleet', 30, 'warning'),
    ('processing_latency_high', 'latency', 5, 'critical'),
    ('processing_latency_warning', 'latency', 10, 'warning'),
    ('write_latency_high', 'latency', 10, 'warning')
) AS rules(rule_name, kind, hold_minutes, severity)
