WITH published AS (
    SELECT * FROM task_trigger_actions WHERE action_type = 'publish_to_topic'
), mentions AS (
    SELECT DISTINCT assignment_id, unnest(answer.media_ids)::VARCHAR AS media_id, true AS is_named
    FROM raw_answers
), relevant AS (
    SELECT partition_id, msg_offset, count(*) AS files
    FROM published
    JOIN current_media USING (project_id)
    LEFT JOIN mentions USING (assignment_id, media_id)
    WHERE is_named OR field(item, 'mediaDescription') IN (
        'Water Mitigation Assignment', 'Fire/Smoke Mitigation Assignment'
    )
    GROUP BY ALL
), described AS (
    SELECT project_id, {
        'project_number': clean(project.project_number), 'master_file_name': clean(project.mfn),
        'status': clean(project.status), 'type_of_loss': clean(project.type_of_loss)
    } AS summary
    FROM current_projects
)
SELECT
    partition_id, msg_offset, trace_id, target AS topic, project_id, assignment_id, task_status,
    summary AS project,
    CASE
        WHEN task_name IS NULL OR task_status IS NULL THEN 'rejected'
        WHEN target = 'mitigation-pending'
            THEN if(task_status = 'COMPLETED', 'submitted', 'rejected')
        WHEN task_status NOT IN ('ASSIGNED', 'IN_PROGRESS', 'COMPLETED') THEN 'rejected'
        ELSE if(images IS NULL, 'tracked', 'exported')
    END AS outcome,
    CASE outcome WHEN 'exported' THEN len(images) WHEN 'submitted' THEN coalesce(files, 0)
    END::INTEGER AS media_count
FROM published
LEFT JOIN described USING (project_id)
LEFT JOIN relevant USING (partition_id, msg_offset)
LEFT JOIN cabinet_vendor_export USING (assignment_id)
