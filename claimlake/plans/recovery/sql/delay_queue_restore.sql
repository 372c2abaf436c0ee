WITH pending AS (
    SELECT *, CASE
        WHEN due_at < TIMESTAMPTZ '2024-01-31 23:40:00' THEN 'expired'
        WHEN due_at <= TIMESTAMPTZ '2024-01-31 23:45:00' THEN 'released'
        ELSE 'waiting'
    END AS state
    FROM retry_messages
    WHERE target_topic IS NOT NULL AND retry_count < 4
        AND enqueued_at <= TIMESTAMPTZ '2024-01-31 23:30:00'
        AND due_at > TIMESTAMPTZ '2024-01-31 23:30:00'
)
SELECT
    topic, partition_id, msg_offset, target_topic, retry_count, due_at, state,
    CASE WHEN state <> 'expired' THEN row_number() OVER (
        PARTITION BY topic, state = 'expired' ORDER BY due_at, enqueued_at, partition_id, msg_offset
    ) END AS queue_position
FROM pending
