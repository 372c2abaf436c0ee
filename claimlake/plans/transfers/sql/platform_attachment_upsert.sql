SELECT
    trimmed(media_id) AS media_id, trimmed(owner_id) AS project_id,
    coalesce(file_name, '') AS file_name, coalesce(file_type, '') AS file_type,
    trimmed(blob_path) AS blob_path, coalesce(byte_count, 0) AS bytes,
    trimmed(trace_id) AS trace_id,
    min(finished_at) OVER (PARTITION BY trimmed(media_id)) AS created_at,
    finished_at AS updated_at
FROM distinct_attempts
WHERE lower(source_domain) = 'platform' AND is_stored AND coalesce(byte_count, 0) >= 0
    AND NOT (blank(media_id) OR blank(owner_id) OR blank(url) OR blank(blob_path)
        OR blank(trace_id))
QUALIFY row_number() OVER (
    PARTITION BY trimmed(media_id) ORDER BY finished_at DESC, attempt_id DESC
) = 1
