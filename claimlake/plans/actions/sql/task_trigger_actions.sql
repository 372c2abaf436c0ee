WITH triggered AS (
    SELECT *, as_integer(task.task_id) AS task_id, CASE
        WHEN task_id IN (27019, 1234) THEN 'cabinet-pending'
        WHEN task_id IN (25367, 24454) AND event_type = 'CUSTOM_TASK_COMPLETED'
            THEN 'mitigation-pending'
    END AS topic
    FROM platform_event_ingest JOIN current_tasks ON assignment_id = task_assignment_id
    WHERE event_type IN ('CUSTOM_TASK_ASSIGNED', 'CUSTOM_TASK_COMPLETED')
)
SELECT
    partition_id, msg_offset,
    unnest(['publish_to_topic', 'log']) AS action_type, unnest([topic, 'info']) AS target,
    trace_id, event_type, project_id, assignment_id, task_id,
    clean(task.task_name) AS task_name, clean(task.status) AS task_status
FROM triggered
WHERE topic IS NOT NULL
