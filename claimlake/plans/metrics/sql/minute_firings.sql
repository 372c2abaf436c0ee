-- Firings of the rules that are evaluated every minute.
WITH breaches(rule_name, instance_id, scope, window_end, value) AS (
    SELECT 'error_rate_high', NULL, 'all', window_end, ratio FROM ratios_at_minutes
    WHERE ratio_name = 'error_rate' AND minutes = 5 AND ratio > 0.01
    UNION ALL
    SELECT 'download_failures_high', NULL, 'all', window_end, ratio FROM ratios_at_minutes
    WHERE ratio_name = 'download_failure_rate' AND minutes = 5 AND ratio > 0.05
    UNION ALL
    SELECT 'write_success_low', NULL, 'all', window_end, ratio FROM ratios_at_minutes
    WHERE ratio_name = 'write_success_rate' AND minutes = 10 AND ratio < 0.95
    UNION ALL
    SELECT 'write_failures', NULL, 'all', window_end, sum(rate) FROM series_at_minutes
    WHERE metric_name = 'table_writes_total' AND minutes = 10 AND field(labels, 'success') = 'false'
    GROUP BY window_end HAVING sum(rate) > 0
    UNION ALL
    SELECT 'worker_dead', NULL, field(labels, 'consumer_group') AS name, window_end, sum(rate)
    FROM series_at_minutes
    WHERE metric_name = 'messages_consumed_total' AND minutes = 5 AND name IS NOT NULL
    GROUP BY name, window_end HAVING sum(rate) = 0
    UNION ALL
    SELECT 'throughput_low', NULL, 'all', window_end, sum(rate) FROM series_at_minutes
    WHERE metric_name = 'messages_consumed_total' AND minutes = 5
    GROUP BY window_end HAVING sum(rate) < 100
    UNION ALL
    SELECT 'dlq_size_high', NULL, 'all', window_end, sum(last_reading) FROM series_at_minutes
    WHERE metric_name = 'consumer_lag' AND minutes = 5 AND contains(field(labels, 'topic'), 'dlq')
    GROUP BY window_end HAVING sum(last_reading) > 1000
    UNION ALL
    SELECT rule_name, instance_id, subject, window_end, quantile
    FROM histogram_values JOIN (VALUES
        ('processing_latency_high', 'message_processing_duration_seconds_bucket', 10),
        ('processing_latency_warning', 'message_processing_duration_seconds_bucket', 5),
        ('write_latency_high', 'table_write_duration_seconds_bucket', 30)
    ) AS limits(rule_name, metric_name, above) USING (metric_name)
    WHERE instance_id IS NOT NULL AND share = 0.95 AND quantile - above > 0.000001
), islands AS (
    SELECT *, window_end - to_minutes(
        row_number() OVER (PARTITION BY rule_name, instance_id, scope ORDER BY window_end)
    ) AS island
    FROM breaches JOIN alert_rules USING (rule_name)
)
SELECT
    rule_name, instance_id, scope,
    min(window_end) AS pending_at,
    min(window_end) + to_minutes(hold_minutes) AS fired_at,
    max(window_end) AS last_at,
    severity,
    list(value ORDER BY window_end)[hold_minutes + 1] AS fired_value,
    kind
FROM islands
GROUP BY rule_name, instance_id, scope, island, hold_minutes, severity, kind
HAVING count(*) > hold_minutes
