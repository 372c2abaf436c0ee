WITH panels(panel, metric_name, split_by, tested_label, pattern, is_gauge) AS (VALUES
    ('throughput', 'messages_consumed_total', [], NULL, NULL, false),
    ('throughput_by_topic', 'messages_consumed_total', ['topic'], NULL, NULL, false),
    ('throughput_by_group', 'messages_consumed_total', ['consumer_group'], NULL, NULL, false),
    ('download_throughput', 'messages_consumed_total', [], 'topic', '%downloads-pending%', false),
    ('errors_by_category', 'processing_errors_total', ['error_category'], NULL, NULL, false),
    (
        'download_errors_by_category', 'processing_errors_total', ['error_category'],
        'topic', '%downloads-pending%', false
    ),
    ('dead_letters_by_domain', 'dlq_messages_total', ['domain'], NULL, NULL, false),
    ('dead_letters_by_reason', 'dlq_messages_total', ['reason'], NULL, NULL, false),
    ('writes_by_table', 'table_writes_total', ['table'], 'success', 'true', false),
    ('lag', 'consumer_lag', [], NULL, NULL, true),
    ('lag_by_topic', 'consumer_lag', ['topic'], NULL, NULL, true),
    ('lag_by_group_and_topic', 'consumer_lag', ['consumer_group', 'topic'], NULL, NULL, true),
    ('partitions_by_group', 'consumer_assigned_partitions', ['consumer_group'], NULL, NULL, true)
), labelled AS (
    SELECT *, [field(labels, name) FOR name IN split_by] AS parts
    FROM series_in_windows JOIN panels USING (metric_name)
    WHERE tested_label IS NULL OR field(labels, tested_label) LIKE pattern
)
SELECT
    panel, if(len(parts) = 0, 'all', array_to_string(parts, '/')) AS scope, window_end,
    sum(if(is_gauge, last_reading, rate)) AS value
FROM labelled
WHERE list_count(parts) = len(parts)
GROUP BY 1, 2, 3
HAVING value IS NOT NULL
