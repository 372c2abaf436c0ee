SELECT
    source, topic, partition_id,
    (row_number() OVER (
        PARTITION BY source, topic, partition_id ORDER BY enqueued_at, msg_offset
    ))::INTEGER AS arrival_rank,
    msg_offset, enqueued_at, msg_key, body, coalesce(strlen(body), 0) AS body_bytes
FROM all_messages
WHERE NOT is_history(enqueued_at)
QUALIFY arrival_rank <= 5
