SELECT
    partition_id, msg_offset, trace_id, project_id, media_id,
    clean(field(item, 'taskAssignmentId')) AS task_assignment_id,
    clean(field(item, 'mediaType')) AS file_type,
    clean(field(item, 'mediaName')) AS file_name,
    clean(field(item, 'mediaDescription')) AS media_description,
    clean(field(item, 'mediaComment')) AS media_comment,
    clean(field(item, 'latitude')) AS latitude,
    clean(field(item, 'longitude')) AS longitude,
    clean(field(item, 'gpsSource')) AS gps_source,
    clean(field(item, 'takenDate')) AS taken_date,
    clean(field(item, 'fullDownloadLink')) AS full_download_link,
    clean(field(item, 'expiresAt')) AS expires_at
FROM platform_event_ingest JOIN current_media USING (project_id, media_id)
WHERE event_type = 'PROJECT_FILE_ADDED'
