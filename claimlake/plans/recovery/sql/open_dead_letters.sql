SELECT
    topic, partition_id, msg_offset, enqueued_at,
    field(doc, 'trace_id') AS trace_id,
    field(doc, 'original_task.media_id') AS media_id,
    field(doc, 'error_category') AS error_category,
    field(doc, 'final_error') AS final_error,
    as_integer(field(doc, 'retry_count')) AS retry_count,
    iso_time(field(doc, 'failed_at')) AS failed_at,
    body
FROM (SELECT *, as_object(body) AS doc FROM failure_messages)
WHERE topic IN ('estimate-dlq', 'platform-dlq')
