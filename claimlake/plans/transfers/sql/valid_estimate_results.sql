-- Estimate attempts that have all required texts and no negative count, trimmed.
SELECT * REPLACE (
    trimmed(media_id) AS media_id, trimmed(trace_id) AS trace_id, trimmed(url) AS url,
    trimmed(blob_path) AS blob_path, trimmed(status_subtype) AS status_subtype,
    trimmed(file_type) AS file_type, trimmed(owner_id) AS owner_id
)
FROM distinct_attempts
WHERE lower(source_domain) = 'estimate'
    AND NOT (blank(media_id) OR blank(trace_id) OR blank(url) OR blank(blob_path))
    AND NOT (blank(status_subtype) OR blank(file_type) OR blank(owner_id))
    AND coalesce(byte_count, 0) >= 0 AND coalesce(retry_count, 0) >= 0
