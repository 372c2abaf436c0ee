-- Distinct task events that have all required fields.
SELECT DISTINCT * EXCLUDE (task)
FROM task_events
WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL
    AND assignment_id IS NOT NULL AND project_id IS NOT NULL AND task_name IS NOT NULL
