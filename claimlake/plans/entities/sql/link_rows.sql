-- The external link of each good task response, before any merge.
SELECT
    fetched_at, fetch_id,
    as_integer(external_link.link_id) AS link_id,
    as_integer(assignment_id) AS assignment_id,
    clean(task.project_id) AS project_id,
    clean(external_link.link_code) AS link_code,
    clean(external_link.url) AS url,
    clean(external_link.notification_access_method) AS notification_access_method,
    as_integer(external_link.country_id) AS country_id,
    as_integer(external_link.state_id) AS state_id,
    0 AS accessed_count
FROM task_documents
WHERE http_status = 200 AND link_id IS NOT NULL
