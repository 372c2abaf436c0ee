WITH batches AS (
    SELECT routed.*, field(body, 'table_path') AS table_path,
        json_extract(body, '$.events[*]') AS events
    FROM failed_write_batch_routing AS routed
    JOIN failure_messages USING (topic, partition_id, msg_offset)
), items AS (
    SELECT *, unnest(events) AS event, generate_subscripts(events, 1) AS place FROM batches
)
SELECT
    topic, partition_id, msg_offset, place::INTEGER AS position, batch_id, table_path,
    CASE
        WHEN route <> 'retry' THEN route
        WHEN retry_count = 4 THEN 'dlq_exhausted'
        WHEN retry_at > TIMESTAMPTZ '2024-02-01' THEN 'waiting'
        ELSE 'stored'
    END AS state,
    coalesce(nullif(field(event, 'traceId'), ''), nullif(field(event, 'trace_id'), '')) AS trace_id,
    field(event, 'type') AS event_type,
    CASE WHEN state = 'stored' THEN retry_at END AS stored_at
FROM items
