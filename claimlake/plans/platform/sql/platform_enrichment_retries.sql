WITH RECURSIVE tries AS (
    SELECT
        partition_id, msg_offset, trace_id, handler, asked_id,
        -1 AS retry_count, enqueued_at AS due_at, enqueued_at AS next_due_at,
        NULL::BIGINT AS fetch_id, NULL::INTEGER AS http_status, 'retry' AS outcome
    FROM handled_events
    WHERE handler IN ('project', 'task')
    UNION ALL
    SELECT
        partition_id, msg_offset, trace_id, handler, asked_id,
        retry_count + 1, next_due_at, answer.fetched_at + retry_delay(retry_count + 1),
        answer.fetch_id, answer.http_status,
        CASE
            WHEN answer.http_status IS NULL THEN 'waiting'
            WHEN answer.http_status = 200 THEN 'succeeded'
            WHEN answer.http_status BETWEEN 400 AND 499 AND answer.http_status NOT IN (401, 429)
                THEN 'dlq_permanent'
            WHEN retry_count + 1 = 4 THEN 'dlq_exhausted'
            ELSE 'retry'
        END
    FROM tries LEFT JOIN api_requests AS answer
        ON resource = handler AND requested_id = asked_id AND fetched_at >= next_due_at
    WHERE outcome = 'retry'
    QUALIFY row_number() OVER (
        PARTITION BY partition_id, msg_offset ORDER BY answer.fetched_at, answer.fetch_id
    ) = 1
)
SELECT partition_id, msg_offset, trace_id, outcome, retry_count, due_at, fetch_id, http_status
FROM tries
WHERE outcome <> 'retry'
