-- The last good response for each project.
SELECT * FROM project_documents
WHERE http_status = 200
QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
