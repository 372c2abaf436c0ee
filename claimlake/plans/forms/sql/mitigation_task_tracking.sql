WITH completions AS (
    SELECT * FROM whole_task_events JOIN current_tasks USING (assignment_id)
    WHERE task_id IN ('25367', '24454') AND task_status = 'COMPLETED'
), mentions AS (
    SELECT DISTINCT assignment_id, unnest(answer.media_ids)::VARCHAR AS media_id, true AS is_named
    FROM raw_answers
), relevant AS (
    SELECT message_id, list({
        'media_id': media_id, 'name': field(item, 'mediaName'),
        'description': field(item, 'mediaDescription'), 'url': field(item, 'fullDownloadLink')
    } ORDER BY media_id) AS media
    FROM completions
    JOIN current_media USING (project_id)
    LEFT JOIN mentions USING (assignment_id, media_id)
    WHERE is_named OR field(item, 'mediaDescription') IN (
        'Water Mitigation Assignment', 'Fire/Smoke Mitigation Assignment'
    )
    GROUP BY message_id
)
SELECT
    message_id, event_id, assignment_id, project_id, task_id, task_name,
    task.date_assigned AS date_assigned, task.date_completed AS date_completed,
    project.mfn AS master_filename, project.type_of_loss AS type_of_loss,
    project.project_number AS claim_number, project.secondary_number AS policy_number,
    coalesce(media, []) AS media
FROM completions
LEFT JOIN current_projects USING (project_id)
LEFT JOIN relevant USING (message_id)
