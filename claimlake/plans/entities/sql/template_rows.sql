-- The template of each good task response, before any merge.
SELECT
    fetched_at, fetch_id,
    as_integer(custom_task.task_id) AS task_id,
    as_integer(custom_task.comp_id) AS comp_id,
    clean(custom_task.name) AS name,
    clean(custom_task.description) AS description,
    clean(custom_task.form_id) AS form_id,
    clean(custom_task.form_name) AS form_name,
    as_flag(custom_task.enabled) AS enabled,
    as_flag(custom_task.allow_resubmit) AS allow_resubmit,
    clean(custom_task.modified_by) AS modified_by,
    time_text(custom_task.modified_date) AS modified_date
FROM task_documents
WHERE http_status = 200 AND task_id IS NOT NULL
