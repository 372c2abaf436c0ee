SELECT 'event_table' AS output_name, count(*) AS row_count, count(DISTINCT trace_id) AS distinct_ids
FROM estimate_event_table_load
UNION ALL
SELECT 'enrichment_tasks', count(*), count(DISTINCT trace_id) FROM estimate_event_ingest
UNION ALL
SELECT 'download_tasks', count(*), count(DISTINCT media_id) FROM estimate_download_tasks
UNION ALL
SELECT 'retries', count(*), count(DISTINCT media_id) FROM estimate_download_routing
WHERE route = 'retry'
UNION ALL
SELECT 'dead_letters', count(*), count(DISTINCT media_id) FROM estimate_download_routing
WHERE route IN ('dlq_permanent', 'dlq_exhausted')
UNION ALL
SELECT 'inventory', count(*), count(DISTINCT media_id) FROM estimate_attachment_inventory
UNION ALL
SELECT 'failed_attachments', count(*), count(DISTINCT media_id) FROM estimate_failed_attachments
