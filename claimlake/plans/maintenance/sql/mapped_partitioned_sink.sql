WITH dated AS (
    SELECT *, CASE WHEN iso_time(event_timestamp) IS NOT NULL THEN trimmed(event_timestamp) END
        AS written
    FROM task_events
)
SELECT
    message_id, event_timestamp, assignment_id AS assignment, project_id AS project,
    task_status AS status, NULL::VARCHAR AS channel,
    written[1:4]::INTEGER AS year, written[6:7]::INTEGER AS month, written[9:10]::INTEGER AS day
FROM dated
