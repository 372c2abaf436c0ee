SELECT
    window_end, subject AS topic, max(total_rate) AS total_rate,
    max(quantile) FILTER (share = 0.5) AS p50,
    max(quantile) FILTER (share = 0.95) AS p95,
    max(quantile) FILTER (share = 0.99) AS p99
FROM histogram_values
WHERE metric_name = 'message_processing_duration_seconds_bucket' AND instance_id IS NULL
    AND window_end = next_multiple(window_end, 300)
GROUP BY 1, 2
