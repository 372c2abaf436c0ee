WITH received AS (
    SELECT 'projects' AS table_name, [project_id] AS key, fetched_at AS sent_at FROM project_rows
    UNION ALL
    SELECT 'contacts', [project_id, contact_email, contact_type], fetched_at
    FROM contact_table_append
    UNION ALL
    SELECT 'media', [media_id], enqueued_at
    FROM media_table_append JOIN platform_messages USING (partition_id, msg_offset)
    UNION ALL
    SELECT 'tasks', [assignment_id::VARCHAR], fetched_at FROM task_rows
    UNION ALL
    SELECT 'task_templates', [task_id::VARCHAR], fetched_at FROM template_rows
    UNION ALL
    SELECT 'external_links', [link_id::VARCHAR], fetched_at FROM link_rows
    UNION ALL
    SELECT 'video_collab', [video_collaboration_id::VARCHAR], fetched_at FROM video_rows
), names AS (
    SELECT unnest([
        'projects', 'contacts', 'media', 'tasks', 'task_templates', 'external_links', 'video_collab'
    ]) AS table_name
)
SELECT
    table_name,
    count(key) AS rows_received,
    if(
        table_name IN ('contacts', 'media'),
        count(key) FILTER (is_history(sent_at)), count(DISTINCT key) FILTER (is_history(sent_at))
    ) AS rows_after_first,
    if(table_name IN ('contacts', 'media'), count(key), count(DISTINCT key)) AS rows_stored,
    count(DISTINCT key) AS distinct_keys
FROM names LEFT JOIN received USING (table_name)
GROUP BY table_name
