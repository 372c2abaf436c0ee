SELECT
    topic, partition_id, msg_offset,
    CASE
        WHEN count_header IS NULL OR time_header IS NULL OR target_topic IS NULL
            THEN 'dlq_missing_headers'
        WHEN retry_count IS NULL THEN 'dlq_bad_count'
        WHEN retry_count >= 4 THEN 'dlq_exhausted'
        WHEN due_at IS NULL THEN 'dlq_bad_time'
        WHEN due_at > TIMESTAMPTZ '2024-02-01' THEN 'waiting'
        WHEN target_topic NOT IN (
            replace(topic, 'retry', 'downloads-pending'),
            replace(topic, 'retry', 'enrichment-pending'),
            replace(topic, 'retry', 'downloads-results')
        ) THEN 'dlq_unknown_target'
        ELSE 'routed'
    END AS decision,
    retry_count, due_at, target_topic,
    CASE WHEN decision = 'routed' THEN greatest(due_at, enqueued_at) END AS released_at,
    CASE WHEN decision = 'routed' THEN coalesce(header_value(headers, 'original_key'), msg_key) END
        AS out_key
FROM retry_messages
