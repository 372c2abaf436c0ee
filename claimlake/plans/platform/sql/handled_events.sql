-- Kept platform events with the handler of their kind.
SELECT
    *,
    CASE
        WHEN event_type IN ('PROJECT_CREATED', 'PROJECT_MFN_ADDED') THEN 'project'
        WHEN event_type IN (
            'POLICYHOLDER_INVITED', 'POLICYHOLDER_JOINED', 'PROJECT_AUTO_XA_LINKING_UNSUCCESSFUL'
        ) THEN 'project_update'
        WHEN event_type = 'PROJECT_FILE_ADDED' THEN 'media'
        WHEN event_type IN ('CUSTOM_TASK_ASSIGNED', 'CUSTOM_TASK_COMPLETED') THEN 'task'
        WHEN event_type IN ('VIDEO_COLLABORATION_INVITE_SENT', 'VIDEO_COLLABORATION_COMPLETED')
            THEN 'video'
    END AS handler,
    if(handler = 'task', task_assignment_id, project_id) AS asked_id
FROM platform_event_ingest
