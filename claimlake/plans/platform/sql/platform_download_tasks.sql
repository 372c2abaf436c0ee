SELECT
    partition_id, msg_offset, trace_id, project_id, media_id,
    full_download_link AS download_url,
    project_id || '/media/' || coalesce(file_name, 'media_' || media_id) AS blob_path,
    file_name, file_type, expires_at,
    0 AS retry_count
FROM media_table_append
WHERE full_download_link IS NOT NULL
