WITH packages AS (
    SELECT
        partition_id, msg_offset, trace_id,
        clean(field(payload, 'adm.coverageLoss.claimNumber')) AS claim_number
    FROM kept_estimates
    WHERE string_split(trimmed(field(doc, 'type')), '.')[-1] = 'estimatePackageReceived'
), matched AS (
    SELECT packages.*, min(project_id) AS project_id
    FROM packages LEFT JOIN current_projects ON claim_number = clean(project.project_number)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN claim_number IS NULL THEN 'no_claim_number'
        WHEN project_id IS NULL THEN 'project_not_found'
        ELSE 'requested'
    END AS outcome,
    CASE WHEN outcome = 'requested' THEN to_json({
        'projectId': project_id,
        'usePrimaryContactAsSender': true,
        'type': 'CUSTOM_TASK_ASSIGN_EXTERNAL_LINK',
        'data': {'customTaskId': 789, 'customTaskName': 'Review Estimate'}
    })::VARCHAR END AS request
FROM matched
