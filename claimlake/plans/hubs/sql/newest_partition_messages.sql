SELECT
    source, topic, partition_id,
    (row_number() OVER (PARTITION BY source, topic, partition_id ORDER BY msg_offset DESC))::INTEGER
        AS newest_rank,
    msg_offset, enqueued_at, msg_key, body, coalesce(strlen(body), 0) AS body_bytes
FROM all_messages
QUALIFY newest_rank <= 5
