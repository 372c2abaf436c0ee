WITH judged AS (
    SELECT *, task.assigned_to_user_id AS assignee, CASE
        WHEN task_status = 'CANCELLED' THEN 'cancelled'
        WHEN assignment_id IS NULL THEN 'missing_assignment_id'
        WHEN project_id IS NULL THEN 'missing_project_id'
        WHEN task_status NOT IN ('ASSIGNED', 'IN_PROGRESS', 'COMPLETED') THEN 'status_not_allowed'
        WHEN assignee < 1 THEN 'below_minimum'
        WHEN assignee > 1000000 THEN 'above_maximum'
        WHEN fetch_id IS NULL THEN 'lookup_failed'
    END AS reason
    FROM task_events LEFT JOIN current_projects USING (project_id)
)
SELECT DISTINCT
    message_id, assignee, coalesce(task_name, 'unnamed') AS label,
    CASE WHEN reason IS NULL THEN 'ok' WHEN reason = 'cancelled' THEN 'skipped' ELSE 'failed' END
        AS status,
    reason,
    CASE WHEN reason IS NULL THEN project.project_number END AS claim_number,
    CASE WHEN reason IS NULL THEN project.type_of_loss END AS type_of_loss
FROM judged
