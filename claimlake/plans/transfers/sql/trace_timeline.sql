WITH traces AS (
    SELECT trace_id, min(enqueued_at) AS first_enqueued_at FROM estimate_event_ingest GROUP BY 1
), transfers AS (
    SELECT
        trimmed(trace_id) AS trace_id, count(*) AS attempts,
        count(DISTINCT clean(media_id)) FILTER (is_stored) AS files,
        max(finished_at) FILTER (is_stored) AS last_stored_at
    FROM distinct_attempts
    GROUP BY 1
), failures AS (
    SELECT
        trimmed(msg_key) AS trace_id,
        count(*) FILTER (topic IN ('estimate-retry', 'platform-retry')) AS retries,
        count(*) FILTER (topic IN ('estimate-dlq', 'platform-dlq')) AS letters
    FROM failure_messages
    GROUP BY 1
), logged AS (
    SELECT
        trimmed(field(doc, 'trace_id')) AS trace_id, count(*) AS records,
        count(*) FILTER (field(doc, 'level') IN ('ERROR', 'CRITICAL')) AS errors
    FROM log_documents
    GROUP BY 1
)
SELECT
    trace_id, first_enqueued_at,
    coalesce(attempts, 0) AS attempts, coalesce(files, 0) AS files_stored, last_stored_at,
    seconds_between(first_enqueued_at, last_stored_at) AS seconds_to_stored,
    coalesce(retries, 0) AS retries, coalesce(letters, 0) AS dead_letters,
    coalesce(records, 0) AS log_records, coalesce(errors, 0) AS error_records
FROM traces
LEFT JOIN transfers USING (trace_id)
LEFT JOIN failures USING (trace_id)
LEFT JOIN logged USING (trace_id)
