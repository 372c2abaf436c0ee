WITH tagged AS (
    SELECT fetch_id, 'tasks' AS entity_type, assignment_id AS entity_id, to_json(flat) AS fields
    FROM task_rows AS flat
    UNION ALL
    SELECT fetch_id, 'task_templates', task_id, to_json(flat) FROM template_rows AS flat
    UNION ALL
    SELECT fetch_id, 'external_links', link_id, to_json(flat) FROM link_rows AS flat
)
SELECT
    fetch_id, entity_type, entity_id, clean(task.project_id) AS project_id,
    json_merge_patch('{}', fields, json_object(
        'fetch_id', NULL,
        'entity_type', entity_type,
        'fetched_at', strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%fZ')
    ))::VARCHAR AS record
FROM tagged JOIN task_documents USING (fetch_id)
