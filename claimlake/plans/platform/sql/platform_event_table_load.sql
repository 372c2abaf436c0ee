SELECT
    partition_id, msg_offset, enqueued_at,
    sha256(concat_ws(
        '|', project_text, type_text, written_time, 'media:' || media_id,
        'task:' || task_assignment_id, 'video:' || video_collaboration_id,
        'file:' || master_file_name
    )) AS trace_id,
    trimmed(type_text) AS event_type,
    trimmed(project_text) AS project_id,
    media_id, task_assignment_id, video_collaboration_id, master_file_name,
    iso_time(written_time) AS ingested_at,
    ingested_at::DATE AS event_date,
    TIMESTAMPTZ '2024-02-01' AS created_at
FROM platform_fields
WHERE event_type <> '' AND project_id <> '' AND ingested_at IS NOT NULL
