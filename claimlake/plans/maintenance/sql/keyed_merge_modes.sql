WITH sides AS (
    SELECT
        is_history(enqueued_at) AS is_stored, assignment_id,
        arg_max(task_status, (enqueued_at, message_id)) AS task_status,
        arg_max(event_id, (enqueued_at, message_id)) AS event_id,
        arg_max(task.completed_at, (enqueued_at, message_id)) AS completed_at,
        min(enqueued_at) AS first_at
    FROM task_events
    GROUP BY 1, 2
), paired AS (
    SELECT
        *,
        count(assignment_id) OVER same_key = 2 AS is_matched,
        if(assignment_id IS NULL, first_at, min(first_at) OVER same_key) AS created_at
    FROM sides
    WINDOW same_key AS (PARTITION BY assignment_id)
), under_modes AS (
    SELECT *, unnest(['insert', 'do_nothing']) AS when_not_matched
    FROM (SELECT *, unnest(['update', 'delete', 'do_nothing']) AS when_matched FROM paired)
)
SELECT
    when_matched, when_not_matched, assignment_id,
    CASE
        WHEN is_stored AND (NOT is_matched OR when_matched = 'do_nothing') THEN 'kept'
        WHEN NOT is_stored AND is_matched AND when_matched = 'update' THEN 'updated'
        WHEN NOT is_stored AND NOT is_matched AND when_not_matched = 'insert' THEN 'inserted'
    END AS effect,
    task_status, event_id, completed_at, created_at
FROM under_modes
WHERE effect IS NOT NULL
