-- Firings of the rules that are evaluated at each sample of a single series.
WITH gauge_rules(rule_name, metric_name, component, above, equal_to) AS (VALUES
    ('lag_high', 'consumer_lag', NULL, 10000, NULL),
    ('lag_warning', 'consumer_lag', NULL, 5000, NULL),
    ('consumer_disconnected', 'connection_status', 'consumer', NULL, 0),
    ('producer_disconnected', 'connection_status', 'producer', NULL, 0),
    ('no_partitions', 'consumer_assigned_partitions', NULL, NULL, 0),
    ('breaker_open', 'circuit_breaker_state', NULL, NULL, 1),
    ('breaker_half_open', 'circuit_breaker_state', NULL, NULL, 2)
), rate_rules(rule_name, metric_name, result, minutes, above) AS (VALUES
    ('dlq_growth_rapid', 'dlq_messages_total', NULL, 5, 10),
    ('dlq_growth_warning', 'dlq_messages_total', NULL, 10, 5),
    ('producer_errors_high', 'producer_errors_total', NULL, 5, 1),
    ('breaker_failures_high', 'circuit_breaker_calls_total', 'failure', 10, 5)
), checks AS (
    SELECT
        rule_name, instance_id, labels, sampled_at, reading AS value,
        coalesce(reading > above, reading = equal_to) AS holds
    FROM finite_samples JOIN gauge_rules USING (metric_name)
    WHERE component IS NULL OR component = field(labels, 'component')
    UNION ALL
    SELECT rule_name, instance_id, labels, sampled_at, rate, coalesce(rate > above, false)
    FROM rates_at_samples JOIN rate_rules USING (metric_name, minutes)
    WHERE result IS NULL OR result = field(labels, 'result')
), linked AS (
    SELECT *, lag(holds, 1, false) OVER series
        AND seconds_between(lag(sampled_at) OVER series, sampled_at) <= 300 AS continues
    FROM checks
    WINDOW series AS (PARTITION BY rule_name, instance_id, labels ORDER BY sampled_at)
), runs AS (
    SELECT *, max(sampled_at) FILTER (NOT continues) OVER (
        PARTITION BY rule_name, instance_id, labels ORDER BY sampled_at
    ) AS pending_at
    FROM linked JOIN alert_rules USING (rule_name)
    WHERE holds
)
SELECT
    rule_name, instance_id, labels, pending_at, min(sampled_at) AS fired_at,
    max(sampled_at) AS last_at, severity, arg_min(value, sampled_at) AS fired_value, kind
FROM runs
WHERE sampled_at >= pending_at + to_minutes(hold_minutes)
GROUP BY ALL
