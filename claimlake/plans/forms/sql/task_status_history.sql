WITH events AS (
    SELECT DISTINCT *, iso_time(event_timestamp) AS happened_at
    FROM task_events
    WHERE assignment_id IS NOT NULL AND task_status IS NOT NULL AND happened_at IS NOT NULL
), changes AS (
    SELECT *, row_number() OVER life AS place, lag(task_status) OVER life AS earlier_status,
        count(*) OVER (PARTITION BY assignment_id) AS total
    FROM events
    WINDOW life AS (PARTITION BY assignment_id ORDER BY happened_at, enqueued_at, message_id)
    QUALIFY earlier_status IS DISTINCT FROM task_status
)
SELECT
    assignment_id, (row_number() OVER life)::INTEGER AS period_no, task_status, task_id, project_id,
    coalesce(lead(place) OVER life, total + 1) - place AS event_count,
    happened_at AS valid_from, lead(happened_at) OVER life AS valid_to,
    seconds_between(valid_from, valid_to) AS seconds_in_status,
    earlier_status IS NOT DISTINCT FROM 'COMPLETED' AS reopened
FROM changes
WINDOW life AS (PARTITION BY assignment_id ORDER BY place)
