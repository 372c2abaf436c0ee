WITH batches AS (
    SELECT
        topic, partition_id, msg_offset, enqueued_at, as_object(body) AS doc,
        json_extract(doc, '$.events[*]') AS events,
        lower(field(doc, 'last_error')) AS error_text,
        greatest(coalesce(as_integer(field(doc, 'retry_count')), 0), 0) AS retries
    FROM retry_messages
)
SELECT
    topic, partition_id, msg_offset, field(doc, 'batch_id') AS batch_id,
    CASE
        WHEN regexp_matches(error_text, 'schema|validation|not found|404') THEN 'permanent'
        WHEN regexp_matches(error_text, '401|403|unauthorized') THEN 'auth'
        ELSE 'transient'
    END AS category,
    CASE
        WHEN category = 'permanent' THEN 'dlq_permanent'
        WHEN retries >= 4 THEN 'dlq_exhausted'
        ELSE 'retry'
    END AS route,
    if(route = 'retry', retries + 1, retries) AS retry_count,
    CASE WHEN route = 'retry' THEN enqueued_at + retry_delay(retries) END AS retry_at,
    coalesce(iso_time(field(doc, 'first_failure_at')), enqueued_at) AS first_failure_at,
    len(events)::INTEGER AS event_count,
    list_filter(
        list_transform(events[1:3], lambda event: coalesce(
            nullif(field(event, 'traceId'), ''), nullif(field(event, 'trace_id'), '')
        )),
        lambda id: id IS NOT NULL
    ) AS sample_trace_ids
FROM batches
WHERE len(events) > 0
