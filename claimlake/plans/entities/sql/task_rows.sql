-- The flat row of each good task response, before any merge.
SELECT
    fetched_at, fetch_id,
    as_integer(assignment_id) AS assignment_id,
    as_integer(task.task_id) AS task_id,
    clean(task.task_name) AS task_name,
    clean(task.project_id) AS project_id,
    clean(task.form_id) AS form_id,
    clean(task.form_response_id) AS form_response_id,
    clean(task.status) AS status,
    as_integer(task.assignee_id) AS assignee_id,
    as_integer(task.assignor_id) AS assignor_id,
    clean(task.assignor_email) AS assignor_email,
    time_text(task.date_assigned) AS date_assigned,
    time_text(task.date_completed) AS date_completed,
    as_flag(task.stp_enabled) AS stp_enabled,
    clean(task.mfn) AS mfn
FROM task_documents
WHERE http_status = 200 AND as_integer(assignment_id) IS NOT NULL
