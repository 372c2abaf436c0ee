-- The last good response for each task assignment.
SELECT * FROM task_documents
WHERE http_status = 200
QUALIFY row_number() OVER (PARTITION BY assignment_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
