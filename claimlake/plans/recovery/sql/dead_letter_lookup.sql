WITH letters AS (
    SELECT *, as_object(body) AS doc, field(doc, 'trace_id') AS trace_id
    FROM failure_messages
    WHERE topic IN ('estimate-dlq', 'platform-dlq')
)
SELECT
    topic, trace_id, count(*) OVER trace AS letter_count, partition_id, msg_offset,
    field(doc, 'original_task.media_id') AS media_id,
    field(doc, 'error_category') AS error_category,
    field(doc, 'final_error') AS final_error,
    as_integer(field(doc, 'retry_count')) AS retry_count,
    iso_time(field(doc, 'failed_at')) AS failed_at,
    max(enqueued_at) OVER trace AS last_enqueued_at
FROM letters
WHERE NOT blank(trace_id)
WINDOW trace AS (PARTITION BY topic, trace_id)
QUALIFY row_number() OVER (trace ORDER BY enqueued_at, partition_id, msg_offset) = 1
