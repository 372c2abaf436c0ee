WITH projects AS (
    SELECT project_id AS id FROM platform_event_table_load
    UNION
    SELECT project_id FROM platform_attachment_upsert
), outcomes AS (
    SELECT project_id, outcome FROM platform_event_enrichment
)
SELECT
    id AS project_id,
    (SELECT count(*) FROM platform_event_table_load t WHERE t.project_id = id) AS events_stored,
    (SELECT count(*) FROM platform_event_ingest t WHERE t.project_id = id) AS events_kept,
    (SELECT count(*) FROM outcomes t WHERE t.project_id = id AND outcome = 'succeeded') AS enriched,
    (SELECT count(*) FROM outcomes t WHERE t.project_id = id AND outcome = 'failed') AS failed,
    (SELECT count(*) FROM outcomes t WHERE t.project_id = id AND outcome = 'skipped') AS skipped,
    (SELECT count(*) FROM media_table_append t WHERE t.project_id = id) AS media_rows,
    (SELECT count(*) FROM platform_download_tasks t WHERE t.project_id = id) AS download_tasks,
    (SELECT count(*) FROM platform_attachment_upsert t WHERE t.project_id = id) AS files_stored,
    (SELECT coalesce(sum(bytes), 0)::BIGINT FROM platform_attachment_upsert t
        WHERE t.project_id = id)
        AS bytes_stored
FROM projects
