WITH first_claims AS (
    SELECT trace_id, first(claim_number ORDER BY arrival) AS claim_number
    FROM estimate_claims GROUP BY trace_id
), owners AS (
    SELECT clean(project.project_number) AS claim_number, min(project_id) AS project_id
    FROM current_projects GROUP BY ALL
), firings (rule_name, source_id, trace_id, project_id, template, title, sender) AS (
    SELECT 'enrichment_complete', partition_id || ':' || msg_offset, trace_id, project_id,
        456, 'Review Enriched Data', NULL
    FROM platform_event_enrichment WHERE outcome = 'succeeded'
    UNION ALL
    SELECT 'upload_complete', attempt_id::VARCHAR, trace_id, project_id,
        789, 'Review Estimate', 'Estimate System'
    FROM estimate_attachment_inventory
    LEFT JOIN first_claims USING (trace_id)
    LEFT JOIN owners USING (claim_number)
)
SELECT
    rule_name, source_id, trace_id, project_id,
    if(project_id IS NULL, 'no_project', 'requested') AS outcome,
    CASE WHEN project_id IS NOT NULL THEN {
        'projectId': project_id, 'usePrimaryContactAsSender': true, 'senderUserName': sender,
        'type': 'CUSTOM_TASK_ASSIGN_EXTERNAL_LINK',
        'data': {
            'customTaskId': template, 'customTaskName': title,
            'notificationType': 'COPY_EXTERNAL_LINK_URL'
        }
    } END AS request
FROM firings
