WITH statuses AS (
    SELECT resource, requested_id, last(http_status ORDER BY fetched_at, fetch_id) AS last_status
    FROM api_requests
    GROUP BY ALL
), checked AS (
    SELECT *, coalesce(last_status, 404) AS status, CASE
        WHEN handler = 'media' AND item IS NULL THEN 'media_not_found'
        WHEN handler = 'task' AND as_integer(task_assignment_id) IS NULL THEN 'bad_assignment_id'
        WHEN handler IN ('project', 'task') AND status <> 200 THEN 'http_' || status
    END AS error
    FROM handled_events
    LEFT JOIN current_media USING (project_id, media_id)
    LEFT JOIN statuses ON resource = handler AND requested_id = asked_id
)
SELECT
    partition_id, msg_offset, trace_id, event_type, project_id, handler,
    CASE WHEN handler IS NULL THEN 'skipped' WHEN error IS NULL THEN 'succeeded' ELSE 'failed' END
        AS outcome,
    error,
    CASE
        WHEN error = 'http_401' THEN 'auth'
        WHEN error NOT LIKE 'http%' THEN 'permanent'
        WHEN error LIKE 'http%' AND status BETWEEN 400 AND 499 AND status <> 429 THEN 'permanent'
        WHEN error LIKE 'http%' THEN 'transient'
    END AS error_category
FROM checked
