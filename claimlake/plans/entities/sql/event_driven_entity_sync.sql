WITH events AS (
    SELECT kept.*, handler,
        row_number() OVER (ORDER BY enqueued_at, partition_id, msg_offset) AS turn
    FROM platform_event_ingest AS kept
    JOIN platform_event_enrichment USING (partition_id, msg_offset)
    WHERE outcome = 'succeeded'
), project_uses AS (
    SELECT project_id, fetch_id, min(turn) AS turn
    FROM events JOIN current_projects USING (project_id) GROUP BY ALL
), task_uses AS (
    SELECT turn, fetch_id
    FROM events JOIN current_tasks ON assignment_id = task_assignment_id WHERE handler = 'task'
), last_reports AS (
    SELECT project_id, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id
    FROM project_listings WHERE http_status = 200 AND listing_kind = 'video' GROUP BY ALL
), last_items AS (
    SELECT project_id, field(item, 'mediaID') AS media_id,
        arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id
    FROM listed_items WHERE listing_kind = 'media' GROUP BY ALL
), contacts AS (
    SELECT fetch_id, origin, concat_ws('|', project_id, contact_email, contact_type) AS contact
    FROM contact_table_append
), writes (table_name, entity_id, turn, step, fetch_id) AS (
    SELECT 'projects', project_id, turn, 0, fetch_id FROM project_uses
    UNION ALL
    SELECT 'projects', project_id, turn, 1, NULL
    FROM events WHERE handler = 'project_update' OR event_type = 'PROJECT_MFN_ADDED'
    UNION ALL
    SELECT 'media', media_id, turn, 1, fetch_id
    FROM events JOIN last_items USING (project_id, media_id) WHERE handler = 'media'
    UNION ALL
    SELECT entity_type, entity_id::VARCHAR, turn, 1, fetch_id
    FROM task_uses JOIN entity_retry_records USING (fetch_id)
    UNION ALL
    SELECT 'video_collab', sessions.video_collaboration_id::VARCHAR, turn, 1, fetch_id
    FROM events JOIN last_reports USING (project_id) JOIN video_rows AS sessions USING (fetch_id)
    WHERE handler = 'video'
    UNION ALL
    SELECT 'contacts', contact, turn, 0, fetch_id
    FROM project_uses JOIN contacts USING (fetch_id) WHERE origin <> 'link'
    UNION ALL
    SELECT 'contacts', contact, turn, 1, fetch_id
    FROM task_uses JOIN contacts USING (fetch_id) WHERE origin = 'link'
)
SELECT
    table_name, entity_id, arg_max(trace_id, turn) AS trace_id,
    arg_max(fetch_id, 2 * turn + step) AS fetch_id,
    min(enqueued_at) AS created_at, max(enqueued_at) AS updated_at,
    CASE WHEN table_name NOT IN ('projects', 'external_links') THEN updated_at END
        AS last_enriched_at
FROM writes JOIN events USING (turn)
GROUP BY table_name, entity_id
