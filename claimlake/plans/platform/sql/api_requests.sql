-- The requests behind all three tables of API responses.
SELECT 'project' AS resource, project_id AS requested_id, fetched_at, fetch_id, http_status
FROM project_documents
UNION ALL
SELECT 'task', assignment_id, fetched_at, fetch_id, http_status FROM task_documents
UNION ALL
SELECT 'listing_' || listing_kind, project_id, fetched_at, fetch_id, http_status
FROM project_listings
