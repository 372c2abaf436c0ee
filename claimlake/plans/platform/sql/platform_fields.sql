-- Platform messages with their fields from either spelling, untrimmed.
WITH spelled AS (
    SELECT *, list_transform(
        json_extract_string(as_object(body), [
            'event_type', 'eventType', 'project_id', 'projectId', 'ingested_at', 'ingestedAt',
            'media_id', 'mediaId', 'task_assignment_id', 'taskAssignmentId',
            'video_collaboration_id', 'videoCollaborationId', 'master_file_name', 'masterFileName'
        ]),
        lambda text: nullif(nullif(text, ''), '0')
    ) AS found
    FROM platform_messages
)
SELECT
    * EXCLUDE (found),
    coalesce(found[1], found[2]) AS type_text,
    coalesce(found[3], found[4]) AS project_text,
    coalesce(found[5], found[6], '2024-02-01T00:00:00') AS written_time,
    coalesce(found[7], found[8]) AS media_id,
    coalesce(found[9], found[10]) AS task_assignment_id,
    coalesce(found[11], found[12]) AS video_collaboration_id,
    coalesce(found[13], found[14]) AS master_file_name
FROM spelled
