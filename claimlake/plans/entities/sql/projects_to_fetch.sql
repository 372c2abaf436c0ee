SELECT
    project_id,
    count(*) AS event_count,
    min(enqueued_at) AS first_enqueued_at,
    count(fetch_id) > 0 AS found,
    any_value(clean(project.project_number)) AS project_number
FROM platform_event_table_load LEFT JOIN current_projects USING (project_id)
WHERE project_id NOT IN (
    SELECT project_id FROM project_documents WHERE http_status = 200 AND is_history(fetched_at)
)
GROUP BY project_id
