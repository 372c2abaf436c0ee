SELECT
    attempt_id, clean(media_id) AS media_id, clean(trace_id) AS trace_id,
    CASE
        WHEN blank(media_id) OR blank(trace_id) OR blank(url) OR blank(blob_path) OR byte_count < 0
            THEN 'invalid'
        WHEN upload_error IS NOT NULL THEN 'failed_permanent'
        ELSE 'completed'
    END AS status,
    CASE WHEN status <> 'invalid' THEN concat_ws(
        '/', 'lake',
        if(lower(source_domain) IN ('estimate', 'platform'), lower(source_domain), 'shared'),
        trimmed(blob_path)
    ) END AS location,
    if(status = 'completed', coalesce(byte_count, 0), 0) AS bytes_uploaded,
    CASE WHEN status = 'failed_permanent' THEN left(upload_error, 500) END AS error_message,
    finished_at AS created_at
FROM distinct_attempts
WHERE downloaded
