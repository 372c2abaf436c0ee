-- Tasks whose current document is a completed cabinet form.
SELECT *, clean(task.project_id) AS project_id
FROM current_tasks
WHERE task.task_id IN ('27019', '1234') AND task.status = 'COMPLETED'
