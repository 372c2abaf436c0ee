SELECT
    attempt_id, media_id, trace_id, url AS attachment_url, blob_path, file_type, status_subtype,
    owner_id AS assignment_id, coalesce(byte_count, 0) AS bytes_downloaded,
    finished_at AS downloaded_at, finished_at::DATE AS event_date
FROM valid_estimate_results
WHERE is_stored
