WITH placed AS (
    SELECT *, next_multiple(sampled_at, 300) + to_minutes(unnest(range(0, 60, 5))) AS window_end
    FROM finite_samples
    WHERE metric_name IN ('processing_errors_total', 'dlq_messages_total')
)
SELECT
    window_end, metric_name,
    coalesce(field(labels, if(metric_name = 'dlq_messages_total', 'reason', 'error_category')),
        'unknown')
        AS category,
    count(DISTINCT (instance_id, labels)) AS series_count,
    sum(rise) AS increase
FROM placed
WHERE previous_at > window_end - INTERVAL 1 HOUR
GROUP BY 1, 2, 3
