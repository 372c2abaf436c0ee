WITH owners AS (
    SELECT project_id, clean(project.project_number) AS claim_number FROM current_projects
), facts (claim_number, kind, id, seen_at) AS (
    SELECT claim_number, 'estimate event', assignment_id, enqueued_at FROM estimate_claims
    UNION ALL
    SELECT claim_number, 'estimate file', media_id, NULL
    FROM estimate_claims JOIN estimate_attachment_inventory USING (trace_id)
    UNION ALL
    SELECT claim_number, 'project', project_id, NULL FROM owners
    UNION ALL
    SELECT claim_number, 'platform event', trace_id, enqueued_at
    FROM owners JOIN platform_event_ingest USING (project_id)
    UNION ALL
    SELECT claim_number, 'platform file', media_id, NULL
    FROM owners JOIN platform_attachment_upsert USING (project_id)
    UNION ALL
    SELECT claim_number, 'task', status, NULL FROM owners JOIN task_table_upsert USING (project_id)
)
SELECT
    claim_number,
    count(*) FILTER (kind = 'estimate event') AS estimate_events,
    count(DISTINCT id) FILTER (kind = 'estimate event') AS assignments,
    count(DISTINCT id) FILTER (kind = 'estimate file') AS estimate_files,
    count(*) FILTER (kind = 'project') AS projects,
    count(*) FILTER (kind = 'platform event') AS platform_events,
    count(*) FILTER (kind = 'platform file') AS platform_files,
    count(*) FILTER (kind = 'task') AS tasks,
    count(*) FILTER (kind = 'task' AND id = 'COMPLETED') AS tasks_completed,
    min(seen_at) AS first_event_at, max(seen_at) AS last_event_at
FROM facts
WHERE claim_number IS NOT NULL
GROUP BY claim_number
